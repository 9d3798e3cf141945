"""Queries that run the corpus operators with production settings on tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, greatest

from wattloom.llm.bpe import BytePairCodec, encode_documents
from wattloom.llm.embeddings import find_near_duplicate_vectors
from wattloom.llm.jaccard import JaccardSelfJoin
from wattloom.llm.language import fit_language_model, identify_languages
from wattloom.llm.licenses import scan_licenses
from wattloom.llm.mixing import MixConfig, cyclic_weights, plan_mix
from wattloom.llm.quality import BASE_RULES, evaluate_documents
from wattloom.llm.templates import extract_main_text

MIX_CONFIG = MixConfig(cyclic_weights(1, 2, 3), max_epochs=3)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_file(Path(vocab_dir, VOCABULARY_FILE))


def is_held_out() -> Column:
    """Flag a deterministic 25% of document IDs as held out from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of each notice."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic measures per document, with flags for base rule failure and overall pass."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"), report=report
    )
    base_failed = greatest(*[rule.rejects(evaluated_df) for rule in BASE_RULES])
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine >= 0.95), its group and its keep flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components by 5-word shingle Jaccard similarity >= 0.8."""
    return JaccardSelfJoin(read_corpus_table(spark, data_dir, "documents")).components()


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using its host's template."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(docs, load_multilingual_codec(tokenizer_dir)).drop(
        "token_ids"
    )
