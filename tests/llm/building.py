"""Helpers for building small test corpora. All test texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plain_sql import get_statement
from tests.building import make_df
from tests.comparing import assert_rows_equal, rows_of

SYLLABLES = {
    "north": ["ka", "vik", "sto", "rum", "hei", "ø", "lag", "en"],
    "south": ["la", "mi", "ción", "do", "que", "ña", "os", "te"],
    "east": ["zh", "ou", "xi", "ang", "wu", "ji", "qü", "ei"],
}

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB  Cd\u00a0e\u2003f\x1cg\x00h",
    "😀 語",
    "12 34",
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def create_corpus_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its `doc_id`."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def add_dirty_data(df: DataFrame, *conflicting_columns: str) -> DataFrame:
    """Add a duplicate and a null-ID copy of each row, plus dummy columns with conflicting names."""
    null_id_df = df.withColumn(df.columns[0], F.lit(None).cast("bigint"))
    extra_columns = {
        name: F.create_map(F.lit("not"), F.lit("yours")) for name in conflicting_columns
    }
    return df.union(null_id_df).union(df).withColumns(extra_columns).repartition(3)


def read_parquet_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def assert_matches_sql(result_df: DataFrame, data_dir: Path, query_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_statement(query_name)).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, rows_of(expected))
