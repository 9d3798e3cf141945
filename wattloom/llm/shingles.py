"""Compute word shingles as 64-bit hashes, one batch of texts at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattloom.llm.batches import lengths_to_offsets, sorted_distinct

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every ASCII-lowercased word, in order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    text_indices = pc.list_parent_indices(tokens).filter(is_word)
    return hashes[encoded.indices.to_numpy()], text_indices.to_numpy()


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted, signed hashes.

    A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
    """
    hashes, text_indices = _word_hashes(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad after each text so that a short text still fills one window.
    padded = np.zeros(len(hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + width * text_indices] = hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes ^ padded[offset : offset + len(window_hashes)]
        ) * _MULTIPLIER
        window_hashes ^= window_hashes >> 32
    starts = lengths_to_offsets(word_counts + width).tolist()
    lengths = np.maximum(word_counts - width + 1, word_counts > 0).tolist()
    signed_hashes = window_hashes.view(np.int64)
    return [
        sorted_distinct(signed_hashes[start : start + n])
        for start, n in zip(starts, lengths)
    ]


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """Return a 128-bit digest of a shingle set as two signed integers."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(shingles), np.int64).tolist())


def intersection_sizes(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Count the shingles that ``query`` shares with each candidate. All sets must be non-empty."""
    flattened = np.concatenate(candidates)
    is_shared = query.take(np.searchsorted(query, flattened), mode="clip") == flattened
    return np.add.reduceat(
        is_shared, lengths_to_offsets([len(c) for c in candidates])[:-1], dtype=np.int64
    )
