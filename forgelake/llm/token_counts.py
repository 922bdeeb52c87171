"""Incrementally maintained token totals by source, language and tokenizer version.

Changes are represented as signed deltas: an insert adds a document's counts, a delete subtracts them, and an update
does both. All measures are additive, so each batch is aggregated independently and added to the previous totals.
The cost depends on the batch size and the number of groups, not on the corpus size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelake.llm.kernels.arrays import iter_text_blocks
from forgelake.llm.kernels.tokens import CachingEncoder
from forgelake.llm.rows import text_bytes
from forgelake.llm.tokenization import BLOCK_BYTES, TokenizerFile
from forgelake.operators.rows import constant_rows, union_all
from forgelake.sources.tables import Table

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)


def count_tokens(
    documents: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Count tokens, returning one row per document and tokenizer.

    The output columns are `doc_id`, `source`, `lang`, `n_bytes`, `tokenizer_version` and `n_tokens`. Texts are
    tokenized without truncation or special tokens. Null text is treated as empty, and duplicate rows are counted
    separately. Other columns are ignored. Empty input produces empty output.
    """
    definitions = dict(tokenizers)

    @F.arrow_udf("array<long>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [CachingEncoder(definition) for definition in definitions.values()]
        for texts in batches:
            blocks = iter_text_blocks(texts, BLOCK_BYTES)
            token_counts = np.hstack(
                [
                    [np.diff(encoder.encode(block)[1]) for encoder in encoders]
                    for block in blocks
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(encoders), token_counts.T.ravel()
            )

    num_bytes = F.octet_length(text_bytes()).cast("long")
    projected_df = documents.select(
        "doc_id",
        "source",
        "lang",
        num_bytes,
        count_tokens_udf(text_bytes(F.make_valid_utf8("text"))),
    )
    counts_by_version = F.explode_outer(
        F.map_from_arrays(F.lit(list(definitions)), "counts")
    )
    counts_df = projected_df.toDF("doc_id", "source", "lang", "n_bytes", "counts")
    return counts_df.select(
        "*", counts_by_version.alias("tokenizer_version", "n_tokens")
    ).drop("counts")


def inserted(counts_df: DataFrame) -> DataFrame:
    """Return the insert delta for rows from `count_tokens`. Null counts are treated as zero."""
    return _apply_sign(counts_df, 1)


def deleted(counts_df: DataFrame) -> DataFrame:
    """Return the delete delta for the given rows. Counts must match those originally inserted."""
    return _apply_sign(counts_df, -1)


def compute_update_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the delta that replaces `before_df` with `after_df`. Both counts and groups may change."""
    return deleted(before_df).union(inserted(after_df))


def _apply_sign(counts_df: DataFrame, sign: int) -> DataFrame:
    measures = [F.lit(1), F.zeroifnull("n_tokens"), F.zeroifnull("n_bytes")]
    signed_measures = (
        (sign * measure.cast("long")).alias(name)
        for name, measure in zip(MEASURE_COLUMNS, measures)
    )
    return counts_df.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS), *signed_measures
    )


class TokenLedger:
    """A table of token totals with one version per committed batch. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def totals(self) -> DataFrame:
        """Return `MEASURE_COLUMNS` by `GROUP_COLUMNS` for non-empty groups. Null is a valid source or language."""
        return (
            self._table.read()
            if self._table.exists()
            else constant_rows(self._table.spark, [], _SCHEMA)
        )

    def rollup(self) -> DataFrame:
        """Return the totals per tokenizer version at every `level`: by source, language, both or neither."""
        level = F.element_at(
            F.lit(["source_lang", "source", "lang", "all"]),
            (F.grouping_id() + 1).cast("int"),
        )
        grouping_sets = [
            ["tokenizer_version", *columns]
            for columns in (["source", "lang"], ["source"], ["lang"], [])
        ]
        grouped = self.totals().groupingSets(
            grouping_sets, "tokenizer_version", "source", "lang"
        )
        return grouped.agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )

    def commit(self, batch_id: str, *deltas: DataFrame) -> bool:
        """Apply `deltas` atomically unless `batch_id` is already committed, and return whether they were applied.

        The new totals and the batch id are published in a single rename, so a job can be interrupted and retried at
        any point. A batch that subtracts more than a group contains fails and leaves the totals unchanged.
        """
        if self._table.has(batch_id):
            return False
        totals_df = (
            union_all([self.totals(), *deltas])
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
        )
        nonzero_df = totals_df.filter(F.greatest(*map(F.abs, MEASURE_COLUMNS)) > 0)
        is_valid = (F.least(*MEASURE_COLUMNS) >= 0) & (F.col("n_documents") > 0)
        validation_error = F.raise_error(
            F.concat_ws(
                " ",
                F.lit("The batch takes back what was never counted for"),
                *GROUP_COLUMNS,
            )
        )
        validated_df = nonzero_df.withColumn(
            "n_documents",
            F.when(is_valid, F.col("n_documents")).otherwise(validation_error),
        )
        self._table.replace(validated_df, batch_id)
        return True
