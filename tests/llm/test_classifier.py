import numpy as np
import pyarrow as pa
import pytest

from forgelake.llm.classifier import drop_rejected, fit_classifier, score_documents
from forgelake.llm.kernels import convnet
from forgelake.llm.kernels.arrays import flatten_texts
from forgelake.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    make_df,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def shouted(seed: int, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (doc_id, (prose if doc_id % 4 else shouted)(doc_id, 20 + doc_id))
        for doc_id in range(80)
    ]
    return make_df(spark, rows), make_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def network(examples):
    return fit_classifier(*examples, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1, 0])
    texts = flatten_texts(pa.array([prose(1, 70), shouted(2, 30), "", "tiny"]))
    network = convnet.Network(
        *(
            param + rng.normal(0, 0.05, param.shape)
            for param in convnet.init_network(rng)
        )
    )

    def compute_loss(perturbed_network: convnet.Network) -> float:
        return -np.log(
            np.abs(1 - labels - convnet.predict_proba(perturbed_network, texts))
        ).mean()

    for name, gradient in (
        convnet.compute_gradients(network, texts, labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


@pytest.mark.parametrize("size", [5, 63, 64, 65, 127, 128, 129, 249])
def test_chunks_cover_every_convolution_window(size):
    chunks, _ = convnet.chunk_texts(flatten_texts(pa.array([bytes(range(size))])))
    windows = {
        tuple(chunk[start : start + convnet.KERNEL_WIDTH])
        for chunk in chunks
        for start in range(convnet.CHUNK_SIZE)
    }
    assert windows >= {
        tuple(range(start, start + convnet.KERNEL_WIDTH))
        for start in range(size - convnet.KERNEL_WIDTH + 1)
    }


def test_classifies_held_out_documents_accurately(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out_df = (
        quality_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.99
    assert acceptance_rates[0] < 0.05


def test_scores_edge_case_rows_without_shuffle(spark, network):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(500, 50)),
        *[(9, shouted(501, 50))] * 2,
    ]
    scored_df = score_documents(
        with_conflicting_columns(make_df(spark, rows), "SCORE"), network
    )
    assert (
        get_physical_plan(scored_df).count("Exchange")
        == get_physical_plan(scored_df).count("ArrowEvalPython")
        == 1
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        *INTERNAL_COLUMN_NAMES,
        "score",
        "predicted",
    ]
    scored_rows = scored_df.collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert scores[0] == scores[1]
    assert scores[9] < 0.3 < scores[None]


def test_end_of_long_text_affects_score(spark, network):
    clean_text = prose(600, 30_000)
    documents_df = make_df(
        spark, [(1, clean_text), (2, f"{clean_text} {shouted(601, 30_000)}")]
    )
    assert [row.doc_id for row in drop_rejected(documents_df, network).collect()] == [1]


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, network
):
    documents_df, labels_df = examples
    extra_documents_df = make_df(
        spark, [(200, "disputed"), (201, "unlabelled"), (None, "no id")]
    )
    invalid_labels_df = make_df(
        spark, [(200, 0), (200, 1), (201, None), (None, 1), (999, 0)], LABELS_SCHEMA
    )
    documents_df = documents_df.union(documents_df).union(extra_documents_df)
    labels_df = labels_df.union(labels_df).union(invalid_labels_df)
    retrained_network = fit_classifier(
        with_conflicting_columns(documents_df.repartition(5), "quality"),
        with_conflicting_columns(labels_df, "label"),
        steps=120,
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(network, retrained_network)
    )


def test_training_sample_respects_size_limits(examples, monkeypatch):
    monkeypatch.setattr(convnet, "train", lambda texts, *args: texts)
    assert len(fit_classifier(*examples, max_examples=7)) == 7
    assert 1500 < sum(map(len, fit_classifier(*examples, max_bytes=2000))) <= 2000


def test_untrained_classifier_scores_one_half(spark):
    untrained_network = fit_classifier(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_documents(make_df(spark, [(1, "anything")]), untrained_network)
        .first()
        .score
        == 0.5
    )
    assert score_documents(make_df(spark, []), untrained_network).collect() == []
