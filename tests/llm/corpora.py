"""Small synthetic corpora and related test helpers."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import sql
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row node digest key block bit content spans score shard slot place first slice pool
    label home seed word toxic lot text_hash listed_key candidate_block candidates_0 original_text
    licenses length piece ids""".split()

EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (None, "a text without an id"),
    (-4, "a row that comes twice"),
    (-4, "a row that comes twice"),
    (-5, "one text of a shared id"),
    (-5, "Another TEXT, İ with ß, \0 and 😀"),
]


def make_documents(spark: SparkSession, rows, with_conflicts: bool = True) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, optionally adding `CONFLICTING_COLUMNS`."""
    df = make_df(spark, rows, "doc_id long, text string")
    return (
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if with_conflicts
        else df
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert list(result.select(*CONFLICTING_COLUMNS).first()) == CONFLICTING_COLUMNS


def random_words(seed, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed, count: int, vocab_size: int = 5000) -> str:
    return " ".join(random_words(seed, count, vocab_size))


def reference_tokenize(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0d]+", lowered)


def run_sql_statement(folder: str, name: str, **tables: pa.Table) -> list[tuple]:
    """Run a named SQL statement in DuckDB on a corpus and extra tables, returning sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        for table, arrow_table in tables.items():
            connection.register(table, arrow_table)
        return sorted(connection.sql(sql.render_statement(name)).fetchall())


def sorted_rows(result: DataFrame) -> list[tuple]:
    return sorted(map(tuple, result.collect()))
