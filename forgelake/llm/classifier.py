"""Document quality classifier: a byte-level convolutional network over the full text, trained on labeled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.llm.kernels import convnet
from forgelake.llm.kernels.arrays import iter_text_blocks
from forgelake.llm.rows import document_key, text_bytes, unnest_row, nest_row
from forgelake.operators.joins import lookup
from forgelake.operators.rows import constant_rows

# Minimum score to accept a document. Set below 0.5 because dropping good text costs more than keeping bad text.
ACCEPT_THRESHOLD = 0.3


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 8192,
    max_bytes: int = 32 << 20,
    steps: int = 400,
    seed: int = 0,
) -> convnet.Network:
    """Train a network to predict the `label` column of `labels` (0 or 1 per `doc_id`) from document text alone.

    Whole texts are sampled in hash order, up to `max_examples` and `max_bytes`; any that exceed the remaining byte
    budget are skipped. The result is independent of row order and partitioning. Null or conflicting labels, null or
    unknown ids, and other columns are ignored, and duplicate rows count once. Unless both classes are present, the
    network predicts the smoothed class prior for every text, which is 0.5 when there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    texts = documents.select(
        document_key()["id"].alias("doc_id"), text_bytes().alias("text")
    )
    texts = texts.withColumn("lot", F.xxhash64("doc_id", "text", F.lit(seed)))
    sizes = texts.select(
        "doc_id", "lot", F.octet_length("text").alias("size")
    ).distinct()

    sampled_labels, remaining_bytes = {}, max_bytes
    for example in (
        lookup(sizes, consistent_labels, "doc_id", how="inner")
        .orderBy("lot")
        .take(max_examples)
    ):
        if example.size <= remaining_bytes:
            sampled_labels[example.lot] = example.label
            remaining_bytes -= example.size
    sample = F.broadcast(
        constant_rows(
            documents.sparkSession, sampled_labels.items(), "lot long, label double"
        )
    )
    examples = sorted(
        texts.join(sample, "lot").select("lot", "text", "label").distinct().collect()
    )
    return convnet.train(
        [row.text for row in examples],
        np.array([row.label for row in examples]),
        steps,
        seed,
    )


def score_documents(
    documents: DataFrame, network: convnet.Network, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1 to six decimals, and `predicted`, which is 1 if `score >= threshold`.

    Texts are scored without truncation or a shuffle. Null text is scored as empty, identical texts get identical
    scores, and empty input produces empty output.
    """
    scored = nest_row(documents, score=_make_scorer(network)(text_bytes()))
    return unnest_row(
        scored,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_rejected(
    documents: DataFrame, network: convnet.Network, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_documents` predicts as 1, preserving the input schema."""
    return documents.filter(_make_scorer(network)(text_bytes()) >= threshold)


def _make_scorer(network: convnet.Network):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            convnet.predict_proba(network, block) for block in iter_text_blocks(texts)
        ]
        return pa.array(np.concatenate(scores).round(6))

    return score
