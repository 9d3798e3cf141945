import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import replace_random_words, generate_text, make_df
from wattloom.storage.workspace import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = ["north", "south"] * 30
    clean = [
        (n, generate_text(n, 80, lang), lang, "ab"[n < 15])
        for n, lang in enumerate(languages)
    ]
    clean += [
        (None, generate_text(70, 80), None, None),
        (71, generate_text(71, 3_000), "south", "a"),
    ]
    # Synthetic rows to be dropped: low-quality text, text in an unlabeled script, exact and
    # near-duplicate texts, and a duplicate row.
    low_quality = [
        (100, None, None, None),
        (101, "", "north", "a"),
        (102, "spam " * 99, "north", "a"),
    ]
    unknown_language = [(110, generate_text(1, 80, "east"), None, "a")]
    duplicates = [
        (120, *clean[3][1:]),
        (121, replace_random_words(clean[4][1], 1, 0), "north", "b"),
        clean[5],
    ]
    docs_df = input_df = make_df(
        spark, clean + low_quality + unknown_language + duplicates, SCHEMA
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in clean + unknown_language + duplicates
    )
    assert ids_by_stage["language_id"] == Counter(row[0] for row in clean + duplicates)
    assert ids_by_stage["near_duplicates"] == Counter(row[0] for row in clean)
    assert {ids_by_stage["source_mix"][n] for n in [*range(15), None]} == {3}
    assert ids_by_stage["source_mix"].keys() < ids_by_stage["near_duplicates"].keys()
    assert ids_by_stage["byte_bpe"] == ids_by_stage["source_mix"]
    digests = {row[0]: hashlib.sha256(row[1].encode()).hexdigest() for row in clean}
    assert all(row.decoded_sha256 == digests[row.doc_id] for row in docs_df.collect())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
