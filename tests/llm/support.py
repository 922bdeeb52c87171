"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.rows import constant_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï cödé 中文 🙂",
    "a b\x0bc\x0cd\re",
    "nul\x00byte",
]

# Column names that the operators use internally for temporary columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "lot",
    "kind",
    "count",
    "group",
    "words",
    "data",
    "_route",
    "_salt",
    "a.b",
)


def prose(seed: int, words: int) -> str:
    """Generate deterministic random text, with a different word sequence for each seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tus ve na or él shi pa du".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_df(spark, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    return constant_rows(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the internal columns and with `output_columns`."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
