"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "score",
    "spans",
    "fingerprint",
    "label",
    "count",
    "length",
    "size",
    "shard",
    "kind",
    "rule",
    "token",
    "words",
    "row",
    "masked",
    "part",
    "odd.`name",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, Unicode, very long text, and duplicate texts, rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "one TWO",
        "İstanbul K ÉCOLE école e\u0301 \u0301x ΣΑΣ\u00a0nbsp\u2003em\x1cfs\x85nel",
        "😀 漢字 a\x00b it's <|endoftext|> 12,5 😀😀",
        generate_text(1),
        generate_text(1),
        generate_text(2, 30_000),
        "x" * 70_000,
        "again " * 3_000,
    ]
    duplicates = [
        (7, generate_text(1)),
        (40, generate_text(3)),
        (40, generate_text(4)),
        (None, generate_text(5)),
        (None, None),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (-(2**63), generate_text(6)),
        (2**63 - 1, generate_text(7)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), num_partitions
    )


def with_conflicting_columns(df: DataFrame, num_partitions: int = 3) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    )
    return df.repartition(num_partitions).selectExpr("*", *extra_columns)


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = create_arrow_table(
            schema | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string"),
            tables.get(name, []),
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
