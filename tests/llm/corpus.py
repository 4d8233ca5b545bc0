"""Builders for small test corpora and brute-force reference helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "12 34 !?",
    "\x00 nul \x00\x1c\x1f",
    "ÄÖÜ İstanbul ǅ ẞ Straße ﬁn",
    "no  break   line　 wide\u0085 next ",
    "日本語のテキスト 👩‍👩‍👧 \U0010ffff",
    "it's  they'LL   we've\n\n\n  indented\r\n",
    "<|endoftext|> <unk> ▁marker",
    "x" * 3000,
]


def generate_words(seed: object, n_words: int, vocab_size: int = 100_000) -> list[str]:
    """Generate a random word sequence that other seeds are unlikely to reproduce."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def documents(
    spark, rows: Iterable[tuple], extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with a constant column for each of ``extra_columns``."""
    docs = spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in extra_columns})


def make_rows_with_edge_cases(
    texts: list[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids from 0 to the texts and edge cases, then add a duplicate and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0])]


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def compute_expected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
