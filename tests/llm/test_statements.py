"""Compare the corpus queries with their SQL equivalents on sample documents and edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.llm.samples import replace_random_words, generate_text
from wattloom.llm import queries, statements


@pytest.fixture(scope="module")
def corpus_dir(sample_root, tmp_path_factory):
    base_text = generate_text(1, 120)
    # Synthetic edge cases: empty, short, repetitive and near-duplicate texts.
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É b",
        "é b",
        "a " * 9,
        "#\n#\r\n#\n\n\n😀",
    ]
    texts += [
        base_text,
        replace_random_words(base_text, 1, 0),
        replace_random_words(base_text, 9, 0),
    ]
    texts += [base_text.replace("\n", "…\n"), base_text * 2]
    rows = [*enumerate(texts, 10**6), (None, base_text), (-1, "twice"), (-1, "twice")]
    sample_docs = pq.read_table(
        sample_root / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    )
    edge_cases = pa.table(list(zip(*rows)), sample_docs.column_names)
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.concat_tables([sample_docs.cast(edge_cases.schema), edge_cases]),
        data_dir / "documents.parquet",
    )
    return data_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, statements.QUALITY_VERDICTS),
        (queries.shingle_components, statements.SHINGLE_COMPONENTS),
    ],
    ids=["quality_verdicts", "shingle_components"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(str(corpus_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(query(spark, str(corpus_dir)), expected)
