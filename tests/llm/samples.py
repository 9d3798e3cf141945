"""Synthetic text and small DataFrames for the corpus tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka lu mi nen ssa tt ää ko vi ja".split(),
    "south": "ci one la mo pe zz ri gli te do".split(),
    "east": "ра но ски де ва ол ть же ми пу".split(),
}

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = """row row_key size count set digest node root cell kept score prediction position ticket
target copies findings tokens host classes shingles shard task encoded rendering _salt""".split()


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate text from synthetic words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame in up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
