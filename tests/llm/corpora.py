"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from msgscan.llm.tables import SCHEMAS
from msgscan.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "row",
    "draw",
    "salt",
    "_salt",
    "start",
    "found",
    "content",
    "fingerprint",
    "score",
    "col",
)


def generate_text(num_words: int, seed: int, vocabulary: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words",
    "  Leading, and trailing!\n\n",
    "ÉCOLE école İi ΟΔΟΣ 한국어 문장 😀 é ́x",
    "no break   wide 　space\x85 \x1c separators \x00 nul",
    "it's  <|endoftext|> they'll\n <|startoftext|>x<|ENDOFTEXT|> 12345 \n\n\n end",
    "x" * 5_000,
    "again " * 300,
    generate_text(30_000, seed=1),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, with extra columns that collide with operator internals."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(start_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row, an ID with two different texts, and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start_id))
    return [
        *rows,
        rows[4],
        (start_id + 3, generate_text(25, seed=2)),
        (None, generate_text(25, seed=3)),
        (None, None),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order that depends only on their values."""
    return sort_rows(
        tuple(row.values())
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
