"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarjetero.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\v\f\r\n",
    "one",
    "Two  Words",
    "ÉCOLE école İstanbul ΣΑΣ  no-break　wide \x1cseparator\x00nul 😀😀",
    " leading and trailing white space stays where it is \r\n",
]

# Column names that the operators use internally, plus some that need escaping.
CLASHING_COLUMNS = (
    "key _key facts facts_key result id version node root lines path size sorted_at first "
    "row count vector family cell part spans numbers a.b `quoted`"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of ``text``."""
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with ``num_words`` words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return create_small_df(spark, list(rows), "doc_id BIGINT, text STRING").repartition(
        3
    )


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    names = [
        name for name in (*CLASHING_COLUMNS, *output_columns) if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the clashing columns are unchanged and all column names are unique."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    table = result_df.toArrow()
    assert len(table) and all(
        set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
