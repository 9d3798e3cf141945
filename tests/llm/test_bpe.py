import base64
import hashlib
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import make_documents_df, generate_text, make_df, sort_rows
from wattloom.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
    merge_piece,
)
from wattloom.llm.queries import VOCABULARY_FILE, load_multilingual_codec

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return load_multilingual_codec(tokenizer_dir)


@pytest.fixture(scope="module")
def standard(tokenizer_dir):
    lines = Path(tokenizer_dir, VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(
    st.text("ab", min_size=6, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=5)),
)
@settings(deadline=None, max_examples=300)
def test_merges_leftmost_lowest_rank_pair_first(piece, merges):
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(merges)
    }
    assert merge_piece(piece.encode(), ranks) == naive_bpe_merge(piece.encode(), ranks)


@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\u00a0\u2028'sdltae09é٣漢😀\u0301\0.<|>"), max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tiktoken_and_round_trip(codec, standard, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [standard.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"(\p{N})(\p{N})"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    ids = BytePairCodec(BYTE_RANKS, pattern).encode(pa.array([text, "a 12"]))
    assert ids.to_pylist() == reference.encode_ordinary_batch([text, "a 12"])


def test_recently_added_unicode_letters_do_not_extend_words(codec, standard):
    text = "the\U000323b0's \U0003d000'll 1\U00011de0. \u088f't"
    assert codec.encode(pa.array([text])).to_pylist() == [
        standard.encode_ordinary(text)
    ]


def test_encodes_edge_case_documents_without_truncation(spark, codec, standard):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "ab" * 20_000,
        " " * 5_000 + "x",
        generate_text(1, 150_000, "east"),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]

    def expected_row(doc_id, text):
        ids = standard.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, text.encode())]
        return doc_id, len(ids), *digests, ids

    encoded_df = encode_documents(make_documents_df(spark, rows), codec)
    assert sort_rows(encoded_df.collect()) == sort_rows(
        expected_row(i, text or "") for i, text in rows
    )


def test_unknown_ids_decode_to_null(spark):
    rows = enumerate([[104, 105], [], None, [104, None], [256], [-1], [195]], start=1)
    encoded_df = make_df(spark, rows, "doc_id long, token_ids array<int>")
    decoded = dict(decode_documents(encoded_df, BytePairCodec(BYTE_RANKS)).collect())
    assert decoded == {1: b"hi", 2: b"", 3: None, 4: None, 5: None, 6: None, 7: b"\xc3"}


def test_empty_input_returns_no_token_ids(spark):
    assert (
        encode_documents(
            make_documents_df(spark, []), BytePairCodec(BYTE_RANKS)
        ).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
