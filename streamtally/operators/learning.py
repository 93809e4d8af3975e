"""Train, save, apply and evaluate binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EvaluationResult(NamedTuple):
    """Predictions and their ROC AUC on held-out rows (``None`` if undefined)."""

    rows: DataFrame
    quality: float | None


def train_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> None:
    """Fit a logistic regression on the boolean ``label_col`` and save it to ``path``.

    ``path`` must not exist. If either class is missing, the saved model always predicts 0.5.
    """
    if _has_both_classes(train_df, label_col):
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-5),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", F.col(label_col).cast("int"))
        )
    else:
        model = PipelineModel(
            [
                SQLTransformer(statement="SELECT *, 0.5D AS half FROM __THIS__"),
                VectorAssembler(inputCols=["half", "half"], outputCol="probability"),
            ]
        )
    model.save(path)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def area_under_roc(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing."""
    if not _has_both_classes(scored_df, label_col):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return evaluator.evaluate(
        scored_df.withColumn("label", F.col(label_col).cast("int"))
    )


def _has_both_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.bool_or(label_col) & ~F.bool_and(label_col)).first()[0])
