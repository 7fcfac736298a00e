"""Tests that training on multi-partition datasets matches MLlib with fewer passes and tasks."""

import subprocess
import sys
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from churnlab import settings
from churnlab.models import boosting, classifiers, tuning
from churnlab.models.classifiers import TreeSettings
from churnlab.models.concurrency import map_concurrently
from churnlab.models.features import with_measure_vector
from churnlab.models.training_sets import FOLDS, TrainingSet, build_training_sets
from churnlab.plans import modelling
from churnlab.sources.tables import read_table
from tests import brute_force
from tests.builders import collect_by_key

GRID = (TreeSettings(max_bins=16, max_depth=2), TreeSettings(max_bins=32, max_depth=3))


def generate_users(spark, num_users):
    """Generate users with fractional, integer, zero and negative measures and predictive categoricals."""
    users_df = spark.range(num_users, numPartitions=4).select(
        F.col("id").cast("string").alias("user_id"),
        F.exp(F.randn(1)).alias("hours"),
        F.floor(F.rand(20) * 3).alias("add_friend"),
        F.lit(0).alias("add_to_playlist"),
        F.floor(F.exp(2 * F.randn(30))).alias("thumbs_down"),
        F.floor(F.rand(40) * 50).alias("thumbs_up"),
        (30 + 40 * F.randn(50)).alias("tenure_days"),
        F.when(F.rand(60) < 0.5, "M").alias("gender"),
        F.when(F.rand(70) < 0.3, "Linux").alias("os_version"),
        F.when(F.rand(80) < 0.9, F.floor(F.rand(90) * 6).cast("string")).alias("state"),
    )
    churn_risk = (
        0.4
        - F.col("tenure_days") / 300
        + F.when(F.col("state") == "2", 0.3).otherwise(0)
    )
    downgrade_risk = F.col("thumbs_up") / 200 + F.when(
        F.col("gender") == "M", 0.2
    ).otherwise(0)
    return users_df.withColumns(
        {
            "churn": (F.rand(100) < churn_risk + F.log1p("thumbs_down") / 20).cast(
                "int"
            ),
            "downgrade": (F.rand(110) < downgrade_risk).cast("int"),
        }
    )


@dataclass
class JobMetrics:
    jobs: int = 0
    tasks: int = 0


@contextmanager
def track_job_metrics(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = list(
        filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    )
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    metrics.jobs, metrics.tasks = len(jobs), sum(
        stage.numTasks for stage in stages if stage
    )


@pytest.fixture(scope="module")
def large(spark):
    """Return a four-partition training set large enough that MLlib samples to find split thresholds."""
    spark.conf.set(settings.USERS_PER_PARTITION.key, 10_000)
    try:
        return build_training_sets(generate_users(spark, 40_000), targets=["churn"])[1][
            0
        ]
    finally:
        spark.conf.unset(settings.USERS_PER_PARTITION.key)


def assert_scores_match_mllib(training_set, params, cv_result, fold):
    model = training_set.fit(classifiers.boosted_trees(params), without_fold=fold)
    expected = classifiers.score(model, training_set.rows.where(f"fold = {fold}")).drop(
        "features"
    )
    expected = expected.toPandas().set_index("user_id").sort_index()
    actual = (
        cv_result.scores.where(f"fold = {fold}")
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    assert actual.drop(columns="score").equals(expected.drop(columns="score"))
    assert (actual.score - expected.score).abs().max() < 1e-9
    assert cv_result.areas[fold] == pytest.approx(
        brute_force.pr_auc(expected.label, expected.score)
    )


def test_grid_search_shares_passes_and_matches_mllib_scores(spark, large):
    with track_job_metrics(spark) as metrics:
        (search,) = tuning.tune([large], GRID)
    assert 0 < metrics.jobs < 2 * classifiers.TREES * GRID[-1].max_depth

    cases = [
        (params, search.cells[params], fold) for params in GRID for fold in range(FOLDS)
    ]
    map_concurrently(spark, lambda args: assert_scores_match_mllib(large, *args), cases)


@pytest.mark.parametrize(
    "features", [["state=2"], ["tenure_days"], ["add_to_playlist"]]
)
def test_shared_training_handles_single_binary_continuous_or_constant_feature(
    large, features
):
    reduced_set = large.reduced_to(features)
    stump_params = TreeSettings(max_bins=16, max_depth=1)
    (search,) = tuning.tune([reduced_set], [stump_params])
    assert_scores_match_mllib(
        reduced_set, stump_params, search.cells[stump_params], fold=0
    )


def test_non_root_levels_aggregate_at_most_half_of_rows(large, monkeypatch):
    row_counter = large.spark.sparkContext.accumulator(0)
    original_level_sums = boosting._level_sums

    def spy_level_sums(*args):
        sums = original_level_sums(*args)
        row_counter.add(int(sum(model_sums[0, :, 0].sum() for model_sums in sums)))
        return sums

    monkeypatch.setattr(boosting, "_level_sums", spy_level_sums)
    boosting.out_of_fold_scores(large, [TreeSettings(max_bins=16, max_depth=2)])
    root_row_count = classifiers.TREES * sum(
        large.train_labels(fold).total() for fold in range(FOLDS)
    )
    assert root_row_count < row_counter.value <= 1.5 * root_row_count


def test_shared_training_processes_multiple_partitions_per_task(spark, large):
    with track_job_metrics(spark) as metrics:
        boosting.out_of_fold_scores(large, [TreeSettings(max_bins=16, max_depth=1)])
    assert 0 < metrics.tasks < classifiers.TREES * large.partitions


def test_fold_scoring_does_not_require_churnlab_on_executors(large, monkeypatch):
    payloads, original_dumps = [], cloudpickle.dumps

    def spy_dumps(*args):
        payloads.append(original_dumps(*args))
        return payloads[-1]

    monkeypatch.setattr(cloudpickle, "dumps", spy_dumps)
    boosting.out_of_fold_scores(large, [TreeSettings(max_bins=16, max_depth=1)])
    unpickle_script = "import pickle, sys; sys.modules['churnlab'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=payloads[-1], check=True
    )


def test_unsupported_estimators_and_single_class_data_fall_back_to_mllib(
    spark, large, configure
):
    assert (
        boosting.get_shared_training_settings(large, classifiers.boosted_trees())
        == TreeSettings()
    )
    assert (
        boosting.get_shared_training_settings(
            large, classifiers.boosted_trees().setStepSize(0.5)
        )
        is None
    )
    assert (
        boosting.get_shared_training_settings(large, classifiers.random_forest())
        is None
    )

    configure(settings.USERS_PER_PARTITION.key, 20)
    single_class_df = with_measure_vector(
        generate_users(spark, 200).withColumn("churn", F.lit(0))
    )
    training_set = TrainingSet.of(single_class_df, "churn")
    assert (
        boosting.get_shared_training_settings(training_set, classifiers.boosted_trees())
        is None
    )


@pytest.mark.parametrize("algorithm", ["logistic_regression", "linear_svc"])
def test_linear_fit_matches_mllib_coefficients_with_fewer_tasks(
    spark, large, algorithm
):
    estimator = classifiers.ALGORITHMS[algorithm]().setMaxIter(10)
    with track_job_metrics(spark) as baseline_metrics:
        expected = estimator.fit(large.part("train"))
    with track_job_metrics(spark) as metrics:
        model = large.fit(estimator)
    assert 0 < metrics.tasks <= 0.6 * baseline_metrics.tasks
    assert model.coefficients.toArray() == pytest.approx(
        expected.coefficients.toArray(), abs=1e-6
    )
    assert model.intercept == pytest.approx(expected.intercept, abs=1e-6)


@pytest.fixture
def single_fits(configure, monkeypatch):
    """Record the settings of each standalone GBT fit, with 1,200 users in three partitions."""
    configure(settings.USERS_PER_PARTITION.key, 500)
    fitted_params = []
    original_fit = GBTClassifier.fit

    def spy_fit(estimator, df):
        fitted_params.append(
            TreeSettings(estimator.getMaxBins(), estimator.getMaxDepth())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    return fitted_params


def test_study_runs_standalone_fits_only_for_saved_models(
    spark, planted_dir, tmp_path, single_fits
):
    log_path = str(tmp_path / "raw")
    out_dir = str(tmp_path / "study")
    read_table(spark, planted_dir, "log_lines").select("line").write.text(log_path)
    report = collect_by_key(
        modelling.churn_study(spark, log_path, out_dir), "target", "model", "split"
    )
    scores_pdf = modelling.score_with_study(spark, planted_dir, out_dir).toPandas()
    scores_by_model = scores_pdf.groupby(["target", "model"])
    assert len(single_fits) == len(scores_by_model) == 4
    for (target, model), group in scores_by_model:
        row = report[target, model, "test"]
        assert set(zip(group.max_depth, group.max_bins)) == {
            (row.max_depth, row.max_bins)
        }
        assert brute_force.roc_auc(group.label, group.score) >= 0.6


def test_tuning_job_runs_standalone_fits_only_for_best_params(
    spark, planted_dir, single_fits
):
    report = (
        modelling.tuned_model_test(spark, planted_dir).where("split = 'test'").collect()
    )
    best_params = [TreeSettings(row.max_bins, row.max_depth) for row in report]
    assert len(best_params) == 2
    assert sorted(single_fits) == sorted(best_params)
    assert all(row.score_roc >= 0.65 for row in report)
