"""Quality rules with thresholds derived from the corpus, per language and source.

Typical word lengths and symbol ratios vary by language and source. Each signal is therefore summarized per group
in a quantile sketch, and a document fails if it is an outlier within its group. The sketch is a DDSketch (Masson,
Rim and Lee, 2019) stored as rows of counts in logarithmic buckets. Summing counts merges sketches losslessly and
in any order, so the same merge works across tasks, groups and earlier crawls.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.llm.kernels.arrays import iter_text_blocks
from forgelake.llm.kernels.words import word_counts
from forgelake.llm.rows import join_results, text_bytes, unnest_row, nest_row
from forgelake.operators.joins import lookup
from forgelake.operators.rows import union_all
from forgelake.scratch import materialize, materialize_result

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_lines",
)

# Base rules, applied to every group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5

# Quantiles have at most 1% relative error. Zero is clamped to _EPSILON because its logarithm is undefined.
_GAMMA = 1.01 / 0.99
_EPSILON = 1e-9


class QualitySignal(NamedTuple):
    """A ratio of two counts. `margin` prevents overly tight thresholds in groups with low variance."""

    numerator: str
    denominator: str
    margin: float
    has_floor: bool = False

    def value(self, counts: Column) -> Column:
        return F.try_divide(counts[self.numerator], counts[self.denominator])


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 2.0, has_floor=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.2),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.3),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.15),
}


def add_text_metrics(documents: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, computed over each full text, and the `base_failed` flag.

    Texts are split into words on ASCII whitespace. `word_chars` counts the code points in words, `n_symbols` the
    characters `#*$%&|<>` and `n_capitals` A-Z. `n_lines` counts lines containing a word, and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts words covered by 5-grams that repeat within the text.
    A text fails the base rules if it has under 10 words or over 20% repeated words, so null and empty texts fail.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        blocks = [word_counts(block, REPEAT_WORDS) for block in iter_text_blocks(texts)]
        columns = [
            np.concatenate([block[name] for block in blocks]) for name in COUNT_COLUMNS
        ]
        return pa.StructArray.from_arrays(columns, COUNT_COLUMNS)

    counts = F.col("counts")
    base_failed = (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )
    with_counts = nest_row(documents, counts=compute_counts(text_bytes()))
    return unnest_row(
        with_counts,
        **{name: counts[name] for name in COUNT_COLUMNS},
        base_failed=base_failed,
    )


def sketch(metrics: DataFrame) -> DataFrame:
    """Build sketch rows `(lang, source, signal, bucket, count)` from the documents that pass the base rules."""
    buckets = (
        F.struct(
            F.lit(name).alias("signal"),
            _bucket(signal.value(F.struct(*COUNT_COLUMNS))).alias("bucket"),
        )
        for name, signal in SIGNALS.items()
    )
    values = metrics.filter(~F.col("base_failed")).select(
        "lang", "source", F.inline(F.array(*buckets))
    )
    return values.groupBy("lang", "source", "signal", "bucket").count()


def merge_sketches(
    *sketches: DataFrame, by: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Merge sketches into one per `by` group. The result is identical to sketching all documents together."""
    return (
        union_all(sketches)
        .groupBy(*by, "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )


def estimate_quantiles(
    sketches: DataFrame, by: tuple[str, ...], tail: float
) -> DataFrame:
    """Return the `documents` count and the `low` (`tail`) and `high` (`1 - tail`) quantiles per `by` group and signal.

    A sketch has at most a few thousand buckets, so window partitions stay small regardless of group size.
    """
    window = Window.partitionBy(*by, "signal")
    cumulative = merge_sketches(sketches, by=by).withColumns(
        {
            "seen": F.sum("count").over(window.orderBy("bucket")),
            "documents": F.sum("count").over(window),
        }
    )

    def quantile(probability: float) -> Column:
        bucket = F.min(
            F.when(F.col("seen") >= probability * F.col("documents"), F.col("bucket"))
        )
        return 2 * F.pow(F.lit(_GAMMA), bucket) / (_GAMMA + 1)

    return cumulative.groupBy(*by, "signal", "documents").agg(
        quantile(tail).alias("low"), quantile(1 - tail).alias("high")
    )


def compute_thresholds(
    sketches: DataFrame,
    tail: float = 0.1,
    multiplier: float = 2.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return outlier thresholds as `(lang, source, signal, lower, upper)`.

    Thresholds lie `multiplier` times the interquantile range beyond the `tail` and `1 - tail` quantiles. Unlike a
    percentile cutoff, they reject nothing in a group without outliers. A group with fewer than `min_documents`
    falls back to its language's merged sketch, then to the corpus-wide sketch. If that is also too small, the
    group gets no thresholds.
    """
    lang = F.col("lang")
    source = F.col("source")
    wildcard = F.lit(None)
    scopes = F.array(
        *(
            F.struct(
                F.lit(level).alias("breadth"),
                lang_key.alias("lang"),
                source_key.alias("source"),
            )
            for level, (lang_key, source_key) in enumerate(
                [(lang, source), (lang, wildcard), (wildcard, wildcard)]
            )
        )
    )
    scoped = sketches.withColumn("scope", F.explode(scopes))
    quantiles = estimate_quantiles(scoped, ("scope",), tail).filter(
        F.col("documents") >= min_documents
    )
    candidates = lookup(
        scoped.drop("bucket", "count").distinct(),
        quantiles,
        "scope",
        "signal",
        how="inner",
    )
    most_specific = F.min_by(F.struct("low", "high"), "scope.breadth").alias("bulk")
    group_quantiles = candidates.groupBy("lang", "source", "signal").agg(most_specific)

    margins = F.create_map(
        *(
            F.lit(value)
            for name, signal in SIGNALS.items()
            for value in (name, signal.margin)
        )
    )
    low, high = F.col("bulk.low"), F.col("bulk.high")
    distance = F.greatest(multiplier * (high - low), margins[F.col("signal")])
    has_lower_bound = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.has_floor]
    )
    lower = F.when(has_lower_bound, low - distance)
    upper = high + distance
    return group_quantiles.select(
        "lang", "source", "signal", lower.alias("lower"), upper.alias("upper")
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add `failed_signals` (signals outside the `thresholds` of the row's group) and `kept` (true if no rule failed).

    Bounds are inclusive. A group without thresholds is checked against the base rules only.
    """
    group = F.struct("lang", "source")
    limits = F.map_from_entries(
        F.collect_list(F.struct("signal", F.struct("lower", "upper")))
    ).alias("limits")
    joined = join_results(
        nest_row(metrics, group=group),
        materialize(thresholds.groupBy(group.alias("group")).agg(limits)),
        "group",
    )

    def check_signal(name: str, signal: QualitySignal) -> Column:
        value = signal.value(F.col("row"))
        limit = F.col("limits")[name]
        return F.when((value < limit["lower"]) | (value > limit["upper"]), F.lit(name))

    failures = F.array_compact(
        F.array(*(check_signal(name, signal) for name, signal in SIGNALS.items()))
    )
    return unnest_row(
        joined,
        kept=~F.col("row.base_failed") & (F.size(failures) == 0),
        failed_signals=failures,
    )


def evaluate_quality(
    documents: DataFrame,
    tail: float = 0.1,
    multiplier: float = 2.0,
    min_documents: int = 100,
) -> DataFrame:
    """Evaluate each document against thresholds derived from the same corpus.

    Returns `doc_id`, `lang`, `source` and the columns added by `add_text_metrics` and `apply_thresholds`. Texts are
    read once and never shuffled. A null language or source is treated as a regular group. Duplicate rows and rows
    with null ids are each counted and returned. Other columns are ignored, and empty input gives empty output.
    """
    metrics = materialize(
        add_text_metrics(documents.select("doc_id", "lang", "source", "text")).drop(
            "text"
        )
    )

    def build_thresholds() -> DataFrame:
        return compute_thresholds(
            materialize(sketch(metrics)), tail, multiplier, min_documents
        )

    return apply_thresholds(
        metrics, materialize_result(documents.sparkSession, build_thresholds)
    )


def _bucket(value: Column) -> Column:
    return F.ceil(F.log(F.greatest(value, F.lit(_EPSILON))) / math.log(_GAMMA))
