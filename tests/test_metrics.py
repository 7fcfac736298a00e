"""Test metrics and feature selection against MLlib evaluators and hand-computed cases."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from churnlab.models import metrics, selection
from churnlab.sources.tables import create_local_df
from tests import brute_force


@pytest.mark.parametrize(
    "counts",
    [
        (3, 1, 2, 4),
        (0, 0, 2, 8),
        (0, 2, 2, 6),
        (2, 8, 0, 0),
        (0, 2, 0, 8),
        (3, 0, 2, 0),
    ],
)
def test_prediction_metrics_match_mllib(spark, counts):
    rows = [
        {"label": label, "prediction": prediction}
        for (label, prediction), count in zip(metrics.CONFUSION_CELLS.values(), counts)
        for _ in range(count)
    ]
    predictions_df = create_local_df(
        spark, rows, "label double, prediction double"
    ).coalesce(1)
    evaluators = [
        BinaryClassificationEvaluator(rawPredictionCol="prediction", metricName=name)
        for name in ("areaUnderROC", "areaUnderPR")
    ] + [
        MulticlassClassificationEvaluator(metricName=name)
        for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    ]
    expected = [
        *counts,
        *[evaluator.evaluate(predictions_df) for evaluator in evaluators],
    ]
    assert list(
        metrics.prediction_metrics(predictions_df, []).first()
    ) == pytest.approx(expected)


def test_roc_and_pr_auc_match_mllib_and_brute_force(spark, as_if_large):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    scores = [round(rng.gauss(label, 1), 1) for label in labels]
    rows = [{"label": label, "score": score} for label, score in zip(labels, scores)]
    scores_df = create_local_df(spark, rows, "label int, score double")

    auc = metrics.ranking_areas(scores_df, []).first()
    assert auc.score_roc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert auc.score_pr == pytest.approx(brute_force.pr_auc(labels, scores))

    # MLlib ranks 0.0 above -0.0 even though they are equal. Adding 0.0 normalizes negative zero.
    scores_df = scores_df.withColumn("score", scores_df.score + 0.0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert auc.score_roc == pytest.approx(evaluator.evaluate(scores_df))
    assert auc.score_pr == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(scores_df)
    )


def test_feature_selection(spark):
    cases = {
        "inclusive bound": {"a": 0.5, "b": 0.25, "c": 0.2421875, "d": 0.0078125},
        "ties by name": {"a": 0.5, "c": 0.25, "b": 0.25},
        "dominant feature": {"a": 0.875, "b": 0.125},
        "nothing matters": {"a": 0.0, "b": 0.0},
    }
    rows = [
        {"target": case, "feature": feature, "score": score}
        for case, scores in cases.items()
        for feature, score in scores.items()
    ]
    importances_df = create_local_df(
        spark, rows, "target string, feature string, score double"
    )
    assert selection.get_selected_features(importances_df) == {
        "inclusive bound": ["a", "b"],
        "ties by name": ["a", "b"],
        "dominant feature": ["a"],
    }
