"""Test cross-validation, hyperparameter tuning, feature elimination and the end-to-end study."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, MEASURES, TARGETS
from churnlab.functions import draws
from churnlab.incremental.event_store import EVENT_SOURCES
from churnlab.models import classifiers, study, tuning
from churnlab.models.classifiers import TreeSettings
from churnlab.models.evaluation import holdout_report
from churnlab.models.features import with_measure_vector
from churnlab.models.training_sets import TrainingSet, build_training_sets
from churnlab.operators.users import build_user_table
from churnlab.plans import modelling
from churnlab.sources.json_lines import read_events
from churnlab.sources.tables import read_member_events, read_table
from churnlab.sources.versioned import VersionedFolder
from tests import brute_force
from tests.builders import collect_by_key, event, write_tables

# Shallow trees keep grid searches fast; the model selection logic does not depend on tree depth.
SHALLOW_GRID = (
    TreeSettings(max_bins=4, max_depth=1),
    TreeSettings(max_bins=16, max_depth=2),
)


@pytest.fixture(scope="module")
def churn(spark, planted_dir):
    _, training_sets = build_training_sets(
        build_user_table(read_member_events(spark, planted_dir))
    )
    return training_sets[0]


def test_out_of_fold_scores_use_models_trained_on_other_folds(churn):
    report_pdf = tuning.build_out_of_fold_report(
        [churn], classifiers.random_forest()
    ).toPandas()
    assert len(report_pdf) == report_pdf.user_id.nunique() == churn.users
    assert (
        report_pdf[report_pdf.split != "train"][["fold", "score", "fold_area_pr"]]
        .isna()
        .all(axis=None)
    )

    train_pdf = report_pdf[report_pdf.split == "train"]
    pr_aucs = []
    for fold, fold_pdf in train_pdf.groupby("fold", dropna=False):
        # Folds are assigned independently per user, so expect a third within 3 standard deviations.
        for fold_count, total_count in (
            (len(fold_pdf), len(train_pdf)),
            (fold_pdf.label.sum(), train_pdf.label.sum()),
        ):
            assert fold_count == pytest.approx(
                total_count / 3, abs=(2 * total_count) ** 0.5
            )
        model = classifiers.fit(
            classifiers.random_forest(), churn.rows.where(f"fold != {fold}")
        )
        expected = collect_by_key(classifiers.score(model, churn.rows), "user_id")
        assert list(fold_pdf.score) == [
            expected[user_id].score for user_id in fold_pdf.user_id
        ]
        pr_aucs.append(brute_force.pr_auc(fold_pdf.label, fold_pdf.score))
        assert fold_pdf.fold_area_pr.to_numpy() == pytest.approx(pr_aucs[-1])
    assert report_pdf.mean_area_pr.to_numpy() == pytest.approx(fmean(pr_aucs))
    assert fmean(pr_aucs) >= report_pdf.label.mean() + 0.1


def test_cross_validated_boosted_trees_beat_random_baseline_on_realistic_log(
    spark, large_dir
):
    report_pdf = modelling.cross_validate(spark, large_dir).toPandas()
    assert set(report_pdf.target) == set(TARGETS)
    for _, target_pdf in report_pdf.groupby("target"):
        assert (target_pdf.mean_area_pr >= target_pdf.label.mean() + 0.1).all()


def test_cross_validation_refit_matches_standalone_fit_on_train_split(churn):
    (cv_result,) = tuning.cross_validate(
        [(churn, classifiers.random_forest())], refit=True
    )
    standalone_model = classifiers.fit(classifiers.random_forest(), churn.part("train"))
    actual_df, expected_df = (
        classifiers.score(model, churn.rows)
        for model in (cv_result.refitted, standalone_model)
    )
    assert collect_by_key(actual_df, "user_id") == collect_by_key(
        expected_df, "user_id"
    )
    assert cv_result.scores.count() == churn.split_sizes["train"]


def test_refits_with_best_params_and_evaluates_on_holdout_splits(churn):
    searches = tuning.tune([churn], SHALLOW_GRID)
    grid_results = tuning.build_tuning_table(searches).collect()
    for result in grid_results:
        assert result.mean_area_pr == fmean(
            [result.area_fold_0, result.area_fold_1, result.area_fold_2]
        )
    (best_result,) = [result for result in grid_results if result.best]
    assert best_result == max(grid_results, key=lambda result: result.mean_area_pr)

    (best_fit,) = tuning.refit_best(searches, "tuned")
    assert (best_fit.model.getMaxBins(), best_fit.model.getMaxDepth()) == (
        best_result.max_bins,
        best_result.max_depth,
    )
    scores_pdf = best_fit.scores(churn.rows).toPandas()
    for split, row in collect_by_key(
        holdout_report([best_fit], ["validation", "test"]), "split"
    ).items():
        split_pdf = scores_pdf[scores_pdf.split == split]
        confusion_counts = split_pdf.value_counts(["label", "prediction"])
        assert [row.tp, row.fp, row.fn, row.tn] == list(
            confusion_counts[[(1, 1), (0, 1), (1, 0), (0, 0)]]
        )
        assert row.score_roc == pytest.approx(
            brute_force.roc_auc(split_pdf.label, split_pdf.score)
        )
        assert row.score_pr == pytest.approx(
            brute_force.pr_auc(split_pdf.label, split_pdf.score)
        )
        assert (row.all_users, row.all_positives) == (
            len(scores_pdf),
            scores_pdf.label.sum(),
        )
        assert row.cv_area_pr == best_result.mean_area_pr


def test_all_algorithms_use_same_validation_split(churn):
    report = collect_by_key(study.compare_algorithms([churn]), "model")
    assert report.keys() == classifiers.ALGORITHMS.keys()
    for row in report.values():
        assert row.tp + row.fp + row.fn + row.tn == churn.split_sizes["validation"]
        assert row.prevalence == churn.positives / churn.users
        assert row.cv_area_pr > row.prevalence
        assert row.score_roc >= 0.6


def test_only_balanced_weights_flag_high_risk_segment_with_minority_churn(spark):
    row_id = F.col("id")
    is_high_risk = row_id < 300
    users_df = spark.range(1500).select(
        row_id.cast("string").alias("user_id"),
        F.when(is_high_risk, row_id % 10 < 3)
        .otherwise(row_id % 50 == 0)
        .cast("int")
        .alias("churn"),
        *[is_high_risk.cast("double").alias(name) for name in MEASURES],
    )
    training_set = TrainingSet.of(with_measure_vector(users_df), "churn")
    report = collect_by_key(study.compare_class_weights([training_set]), "model")
    predicted_positives = {name: row.tp + row.fp for name, row in report.items()}
    high_risk_count = (
        training_set.part("validation").where("int(user_id) < 300").count()
    )
    assert predicted_positives == {"unweighted": 0, "balanced": high_risk_count}


def test_balanced_weights_increase_recall_and_false_positives(spark, large_dir):
    _, training_sets = build_training_sets(
        build_user_table(read_member_events(spark, large_dir))
    )
    report = collect_by_key(study.compare_class_weights(training_sets[:1]), "model")
    unweighted = report["unweighted"]
    balanced = report["balanced"]
    assert balanced.tp + balanced.fn == unweighted.tp + unweighted.fn
    assert balanced.tp > unweighted.tp and balanced.fp > unweighted.fp
    assert balanced.score_roc >= 0.7


def test_recursive_feature_elimination_stops_when_pr_auc_drop_exceeds_tolerance(churn):
    steps = study.eliminate_features_recursively(
        [churn], tolerance=0.05, grid=SHALLOW_GRID[1:]
    )
    steps = steps.orderBy("step").collect()
    assert steps[0].features == churn.features
    for prev_step, next_step in zip(steps, steps[1:]):
        assert set() < set(next_step.features) < set(prev_step.features)
    accepted_steps = [
        step
        for index, step in enumerate(steps)
        if step.score_pr
        >= max(candidate.score_pr for candidate in steps[: index + 1]) - 0.05
    ]
    assert accepted_steps == steps[:-1] or (
        accepted_steps == steps and steps[-1].n_features == 1
    )
    assert [step for step in steps if step.chosen] == accepted_steps[-1:]


@pytest.fixture(scope="module")
def whole_study(spark, planted_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("study")
    log_path = str(base_dir / "raw")
    out_dir = str(base_dir / "study")
    read_table(spark, planted_dir, "log_lines").select("line").write.text(log_path)
    report_df = modelling.churn_study(spark, log_path, out_dir)
    return log_path, out_dir, collect_by_key(report_df, "target", "model", "split")


def test_study_end_to_end_from_raw_files(spark, whole_study):
    _, out_dir, report = whole_study
    assert len(report) == 8
    assert report["churn", "full", "test"].score_roc >= 0.6

    version_dir = VersionedFolder(spark, out_dir).latest()
    grid_results_df = spark.read.parquet(f"{version_dir}/grid_cells")
    best_results = collect_by_key(grid_results_df.where("best"), "target", "model")
    selected_pdf = (
        spark.read.parquet(f"{version_dir}/important_features")
        .where("selected")
        .toPandas()
    )
    assert grid_results_df.count() == 16
    for (target, model, split), row in report.items():
        full_model_row = report[target, "full", split]
        assert (row.tp + row.fn, row.fp + row.tn) == (
            full_model_row.tp + full_model_row.fn,
            full_model_row.fp + full_model_row.tn,
        )
        assert (row.max_bins, row.max_depth) == best_results[target, model][1:3]
        if model == "reduced":
            assert (
                row.n_features
                == (selected_pdf.target == target).sum()
                < full_model_row.n_features
            )

    for row in spark.read.parquet(f"{version_dir}/metrics").collect():
        retained_importance = (
            selected_pdf.score[selected_pdf.target == row.target].sum()
            if row.model == "reduced"
            else 1
        )
        assert row.importance_kept == pytest.approx(retained_importance)


def test_saved_models_reproduce_study_scores(spark, whole_study, tmp_path):
    log_path, out_dir, report = whole_study
    for table_name in EVENT_SOURCES:
        read_events(spark, log_path).write.parquet(f"{tmp_path}/{table_name}.parquet")
    scores = modelling.score_with_study(spark, str(tmp_path), out_dir)
    scores = scores.withColumn("split", draws.three_way_split()).toPandas()
    for key, group_pdf in scores[scores.split != "train"].groupby(
        ["target", "model", "split"]
    ):
        row = report[key]
        assert brute_force.roc_auc(group_pdf.label, group_pdf.score) == pytest.approx(
            row.score_roc
        )
        assert group_pdf.prediction.sum() == row.tp + row.fp
        model_params = set(
            zip(group_pdf.n_features, group_pdf.max_depth, group_pdf.max_bins)
        )
        assert model_params == {(row.n_features, row.max_depth, row.max_bins)}

    rescored_pdf = modelling.rescore_current_users(
        spark, str(tmp_path), out_dir
    ).toPandas()
    joined_pdf = rescored_pdf.merge(
        scores.query("target == 'churn' and model == 'full'"), on="user_id"
    )
    assert len(joined_pdf) == len(rescored_pdf) > 0
    assert joined_pdf.churn_score.equals(joined_pdf.score)


@pytest.mark.parametrize(
    ("job", "rows_per_target"),
    [
        (modelling.compare_models, 5),
        (modelling.class_weight_comparison, 2),
        (modelling.tuned_model_test, 2),
        (modelling.reduced_model_comparison, 2),
        (modelling.boosting_learning_curve, 20),
    ],
)
def test_reports_are_complete_for_single_user(spark, tmp_path, job, rows_per_target):
    data_dir = write_tables(tmp_path, activity_log=[event(1, "1", CANCELLATION)])
    report_pdf = job(spark, data_dir).toPandas()
    assert report_pdf.target.value_counts().to_dict() == dict.fromkeys(
        TARGETS, rows_per_target
    )
    assert (report_pdf.all_users == 1).all()
