"""Training, persistence and evaluation of the linear models shared by the predictors."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.lake import Warehouse
from forgelake.operators.rows import constant_rows

log = logging.getLogger(__name__)

_CATEGORY_HASH_BUCKETS = 128
_REGULARIZATION = 0.02

# Fallback prediction per model family when there is not enough training data.
_DEFAULT_PREDICTIONS = {"binomial": 0.5, "gaussian": 0.0, "weibull": 1.0}


def fit(
    examples: DataFrame,
    family: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a model that adds a `prediction` of `label`, as a probability (`binomial`) or a number (`gaussian`).

    `weibull` instead fits `duration`, which is right-censored where `has_ended` is 0, and predicts the scale
    parameter of its distribution. The solvers make several passes over `examples`, so materialize it first.
    """
    if _lacks_training_data(examples, family):
        fallback_sql = (
            f"SELECT *, {_DEFAULT_PREDICTIONS[family]}D AS prediction FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=list(categorical_cols),
                outputCol="categories",
                numFeatures=_CATEGORY_HASH_BUCKETS,
            )
        )
        input_cols.append("categories")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    if family == "weibull":
        stages.append(
            AFTSurvivalRegression(
                labelCol="duration", censorCol="has_ended", maxIter=30, tol=1e-4
            )
        )
    else:
        stages.append(
            GeneralizedLinearRegression(
                family=family, regParam=_REGULARIZATION, tol=1e-3
            )
        )
    return Pipeline(stages=stages).fit(examples)


def _lacks_training_data(examples: DataFrame, family: str) -> bool:
    if family == "weibull":
        return (
            len(
                examples.filter(F.col("has_ended") == 1)
                .select("duration")
                .distinct()
                .take(2)
            )
            < 2
        )
    return examples.isEmpty()


def area_under_roc(predictions: DataFrame, label: str, score_col: str) -> float | None:
    """Return the area under the ROC curve, or `None` unless both classes are present."""
    labeled_scores = predictions.select(
        F.col(label).cast("double").alias("label"),
        F.col(score_col).alias("rawPrediction"),
    )
    if labeled_scores.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator().evaluate(labeled_scores)


class ModelStore:
    """Warehouse storage for one predictor's fitted models and evaluation metrics."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self._root = f"{warehouse.root}/models/{name}"
        self._current = warehouse.result(f"{name}_model")
        self._quality = warehouse.result(f"{name}_quality", "metric")

    def has_model(self) -> bool:
        return self._current.exists()

    def save(
        self, model: PipelineModel, tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Save a model and the `tables` needed for scoring. The version becomes current only once fully written."""
        version_id = uuid4().hex
        model.save(f"{self._root}/{version_id}/model")
        for name, df in (tables or {}).items():
            df.write.parquet(f"{self._root}/{version_id}/{name}")
        self._current.replace(
            constant_rows(self.spark, [(version_id,)], "folder string")
        )

    def load(self, *table_names: str) -> tuple[PipelineModel, dict[str, DataFrame]]:
        """Load the current model and the named tables saved with it."""
        version_dir = f"{self._root}/{self._current.read().first().folder}"
        tables = {
            name: self.spark.read.parquet(f"{version_dir}/{name}")
            for name in table_names
        }
        return PipelineModel.load(f"{version_dir}/model"), tables

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log and store the model's holdout metrics."""
        log.info("Quality of %s: %s", self.name, dict(metrics))
        self._quality.replace(
            constant_rows(self.spark, metrics.items(), "metric string, value double")
        )

    def quality(self) -> dict[str, float | None]:
        return dict(self._quality.read().collect())
