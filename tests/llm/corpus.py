"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_df

# Column names that the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "best blob blocks content count digest due findings first group host id key kind listed name offset path payload"
    " row rule score shard size text_key toxic width word words"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def make_random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


# Nulls in each column, blank and very long texts, a duplicate row, and a duplicate id with different text.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (None, None),
    (None, make_random_text("no id", 30)),
    (903, make_random_text("twice", 30)),
    (903, make_random_text("twice", 30)),
    (903, make_random_text("same id", 30)),
    (904, "İstanbul 😀 straße\u00a0ÉTÉ\x0bnext\r\nline"),
    (905, make_random_text("long", 40_000)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame from the rows, adding any `CONFLICTING_COLUMNS` missing from the schema."""
    df = make_df(spark, schema, rows).repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
