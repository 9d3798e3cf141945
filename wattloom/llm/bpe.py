"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Text is pre-tokenized into pieces with a regex. Within a piece, the lowest-ranked adjacent pair is
merged, leftmost first, until no merges remain. A segment tree finds that pair, so an n-byte piece
takes O(n log n), even for a megabyte without whitespace. No shuffle is required.
"""

import base64
import hashlib
from array import array
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wattloom.llm.batches import batched_udf, lengths_to_offsets, broadcast_model
from wattloom.llm.expressions import null_to_empty

# The pre-tokenization pattern that the byte-level 50k vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and digits assigned after Unicode 16.0. The reference encoder treats
# them as unassigned, and token ids must not depend on the installed Unicode tables.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_NEWER_UNICODE_PATTERN = "[{}]".format(
    "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in _NEWER_UNICODE_RANGES)
)
_NONCHARACTER = "\uffff"

_NO_RANK = 1 << 31
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32
# Lists are faster than packed arrays, but take five times the memory.
_MAX_LIST_PIECE_LENGTH = 4_096


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids.

    Leaf ``i`` of the segment tree holds ``rank * size + i`` for the token pair starting at byte
    ``i``. Each internal node holds the minimum of its children, so the root is the leftmost
    lowest-ranked pair. A merge updates three leaves: those of the pair's two tokens and that of
    the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    no_pair = _NO_RANK * size
    int_sequence = list if size <= _MAX_LIST_PIECE_LENGTH else partial(array, "q")
    tree = int_sequence([no_pair]) * size
    tree.extend(
        get_rank(piece[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)
    )
    tree.append(no_pair)
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_leaf(position: int, key: int) -> None:
        node = size + position
        while node and tree[node] != key:
            tree[node] = key
            if tree[node ^ 1] < key:
                key = tree[node ^ 1]
            node >>= 1

    next_starts = int_sequence(range(1, size + 1))
    prev_starts = int_sequence(range(-1, size))
    while tree[1] < no_pair:
        start = tree[1] % size
        right_start = next_starts[start]
        prev_start = prev_starts[start]
        end = next_starts[start] = next_starts[right_start]
        prev_starts[end] = start
        update_leaf(right_start, no_pair)
        if prev_start >= 0:
            update_leaf(
                prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * size + prev_start,
            )
        if end < size:
            update_leaf(
                start,
                get_rank(piece[start : next_starts[end]], _NO_RANK) * size + start,
            )
        else:
            update_leaf(start, no_pair)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_starts[start]]])
        start = next_starts[start]
    return ids


class _PieceCache(dict):
    """Bounded cache of packed token ids, keyed by piece and cleared when full."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", merge_piece(piece.encode(), self._ranks)).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self) >= _MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class BytePairCodec:
    """BPE tokenizer in which a token's id is its merge rank. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._splitter = regex.compile(pattern)
        self._pieces = _PieceCache(dict(ranks))

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a file with one base64 token and its rank per line. Executors do not need the file."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _split(self, text: str, has_newer_unicode: bool) -> list[str]:
        """Split text into the pattern's full matches, using Unicode 16.0 character classes."""
        if not has_newer_unicode and not self._splitter.groups:
            return self._splitter.findall(text, concurrent=False)
        masked_text = pc.replace_substring_regex(
            text, _NEWER_UNICODE_PATTERN, _NONCHARACTER
        ).as_py()
        return [
            text[match.start() : match.end()]
            for match in self._splitter.finditer(masked_text)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. ``texts`` must not contain nulls."""
        newer_unicode_flags = pc.match_substring_regex(
            texts, _NEWER_UNICODE_PATTERN
        ).to_pylist()
        packed = [
            b"".join(map(self._pieces.__getitem__, pieces))
            for pieces in map(self._split, texts.to_pylist(), newer_unicode_flags)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = lengths_to_offsets([len(row) // ids.itemsize for row in packed])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list to bytes, or to null if it is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, b"")


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, two checksums and ``token_ids``.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes the
    decoded bytes, so it matches the digest of the text if the round trip is lossless. Null text is
    treated as empty and has no tokens. Text is never truncated, and special token strings are
    encoded as ordinary text. Null and duplicate document ids are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode(texts: pa.Array) -> pa.StructArray:
        id_lists = broadcast_codec.value.encode(texts)
        id_arrays = np.split(
            id_lists.values.to_numpy().astype("<u4"), id_lists.offsets.to_numpy()[1:-1]
        )
        decoded = broadcast_codec.value.decode(id_lists).to_pylist()
        columns = {
            "n_tokens": id_lists.value_lengths().cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(row).hexdigest() for row in id_arrays],
            "decoded_sha256": [hashlib.sha256(row).hexdigest() for row in decoded],
            "token_ids": id_lists,
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    encoded = batched_udf(encode, return_type)(make_valid_utf8(null_to_empty("text")))
    return docs.select("doc_id", encoded.alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the ``token_ids`` of each row, returning ``doc_id`` and ``decoded``.

    ``decoded`` is binary because a truncated id list may end in the middle of a character. It is
    null if the list is null or contains a null or unknown id.
    """
    broadcast_codec = broadcast_model(encoded.sparkSession, codec)
    decode_udf = batched_udf(
        lambda id_lists: broadcast_codec.value.decode(id_lists), "binary"
    )
    return encoded.select("doc_id", decode_udf(col("token_ids")).alias("decoded"))
