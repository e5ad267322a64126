"""Synthetic test documents and pure Python text-processing helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_arrow_table, create_df
from wardhouse.llm.corpus import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count document fingerprint host ids kept n_words page path payload root row row_hash row_id "
    "rule score size spans tag"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of synthetic words unique to the seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def article(seed: int, lines: int = 6) -> str:
    """Generate a synthetic article with one sentence per line."""
    return "\n".join(
        f"{generate_text(seed * 1000 + line, 14).capitalize()}."
        for line in range(lines)
    )


def junk(seed: int, lines: int = 6) -> str:
    """Generate a low-quality article with symbol noise or all caps and exclamation marks."""
    text = article(seed, lines)
    return text.replace(" ", "$$$ ") if seed % 2 else text.upper().replace(" ", "!! ")


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ÄÖ straße 李𝒜 a\u00a0b\u2028c \x00 \x1c ▁ <s> A\r\n\r\nZ "),
    (6, generate_text(6, 60)),
    (6, generate_text(6, 60)),
    (7, generate_text(70, 50)),
    (7, generate_text(71, 50)),
    (None, generate_text(8, 50)),
    (None, None),
    (-(2**63), generate_text(9, 30_000)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each missing column in ``CONFLICTING_COLUMNS``, using its name as the value."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort expected rows in the same order as ``collect_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def read_table_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without Spark."""
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
