"""From raw documents to a weighted, deduplicated stream of token ids.

Each stage consumes the full output of the previous one. That output is checkpointed as Parquet on
the cluster's shared storage and read back, so losing an executor recomputes at most the current
stage. A stage's intermediate tables are released when it finishes.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.bpe import encode_documents
from wattloom.llm.jaccard import JaccardSelfJoin
from wattloom.llm.language import fit_language_model, filter_by_language
from wattloom.llm.mixing import mix_documents
from wattloom.llm.quality import filter_documents
from wattloom.llm.queries import (
    MIX_CONFIG,
    is_held_out,
    load_multilingual_codec,
    read_corpus_table,
)
from wattloom.session import build_session
from wattloom.storage.workspace import new_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return filter_documents(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is not in one of the corpus's labelled languages.

    Filtering uses the predicted language, not the document's own label, which may be null.
    """
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each group of exact and near duplicates."""
    return JaccardSelfJoin(docs).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target."""
    return mix_documents(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded text."""
    return encode_documents(docs, load_multilingual_codec())


# Every stage but the last preserves its input columns, including extra ones, and row values.
STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_folder(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
