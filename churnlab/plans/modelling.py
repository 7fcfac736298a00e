"""Jobs that fit, tune, evaluate, explain and apply churn and downgrade models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.functions.draws import TEST, VALIDATION
from churnlab.incremental.event_store import read_current_users
from churnlab.models import (
    classifiers,
    diagnostics,
    forecast,
    promotion,
    selection,
    study,
    tuning,
)
from churnlab.models.evaluation import fit_models, holdout_report
from churnlab.models.metrics import CONFUSION_CELLS, PREDICTION_METRICS
from churnlab.models.risk import RiskModel, explain_risk_scores
from churnlab.models.training_sets import TrainingSet, build_training_sets
from churnlab.operators.engagement import HABIT_FEATURES, compute_user_habits
from churnlab.operators.joins import union_all
from churnlab.operators.users import compute_user_measures, build_user_table
from churnlab.sources.scratch import materialize, new_scratch_path
from churnlab.sources.tables import read_member_events
from churnlab.sources.versioned import NO_VERSION, VersionedFolder, VersionedTable

_POPULATION = ("all_users", "all_positives")
_SETTINGS = ("max_depth", "max_bins")
_RESULTS = (*CONFUSION_CELLS, *PREDICTION_METRICS, "score_roc")

# Output subdirectories for the production models and the study's reduced models.
_MODEL_FOLDERS = {study.FULL: "model", study.REDUCED: "reduced_model"}


def churn_study(
    spark: SparkSession,
    log_path: str,
    out_dir: str | None = None,
    number_lines: bool = False,
) -> DataFrame:
    """Run the full study on raw JSON Lines logs: tune, evaluate, select features, re-evaluate."""
    out_dir = out_dir or new_scratch_path(spark, "study")
    report, models = study.run_study(spark, log_path, number_lines)
    for name, model in models.items():
        model.save(spark, _get_model_path(out_dir, name))
    return report.save(out_dir).metrics.select(
        "target", "model", "split", *_POPULATION, "n_features", *_SETTINGS, *_RESULTS
    )


def score_with_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score every user in a log with the full and reduced models saved by :func:`churn_study`."""
    models = {
        name: RiskModel.load(spark, _get_model_path(out_dir, name))
        for name in _MODEL_FOLDERS
    }
    scores = study.score_users(
        models, build_user_table(read_member_events(spark, data_dir))
    )
    return _publish(scores, f"{out_dir}/scores")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression for both targets, and score every user."""
    return _score_all_users(spark, data_dir, "logistic_regression")


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees for both targets, and score every user."""
    return _score_all_users(spark, data_dir, "gradient_boosted_trees")


def linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear support vector classifier for both targets, and score every user."""
    return _score_all_users(spark, data_dir, "linear_svc")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest for both targets, and score every user."""
    return _score_all_users(spark, data_dir, "random_forest")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes for both targets, and score every user."""
    return _score_all_users(spark, data_dir, "naive_bayes")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the five classifiers, and compare them on the validation set."""
    return study.compare_algorithms(_load_training_sets(spark, data_dir)).select(
        "target",
        F.col("model").alias("algorithm"),
        *_POPULATION,
        "prevalence",
        "cv_area_pr",
        *_RESULTS,
    )


def class_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of balanced class weights on recall and false positives."""
    return study.compare_class_weights(_load_training_sets(spark, data_dir)).select(
        "target", F.col("model").alias("weighting"), *_POPULATION, *_RESULTS, "score_pr"
    )


def habit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether habit features improve churn prediction over the six measures alone."""
    users = compute_user_habits(read_member_events(spark, data_dir))
    return study.compare_extra_features(users, "churn", HABIT_FEATURES).select(
        "target", "model", *_POPULATION, "features", *_RESULTS, "score_pr"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate boosted trees, and report each training user's out-of-fold score."""
    return tuning.build_out_of_fold_report(
        _load_training_sets(spark, data_dir), classifiers.boosted_trees()
    )


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and bin count by cross-validated area under the precision-recall curve."""
    return tuning.build_tuning_table(tuning.tune(_load_training_sets(spark, data_dir)))


def tuned_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees, refit the best models, and evaluate on the validation and test sets."""
    fitted_models = tuning.refit_best(
        tuning.tune(_load_training_sets(spark, data_dir)), study.FULL
    )
    return holdout_report(fitted_models, [VALIDATION, TEST]).select(
        "target", "split", *_POPULATION, *_SETTINGS, "cv_area_pr", *_RESULTS, "score_pr"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the boosted trees' feature importances for each target."""
    return selection.build_importance_table(
        study.fit_fixed_param_trees(_load_training_sets(spark, data_dir))
    )


def reduced_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retune on the top features covering 75% of importance, and test against the full model."""
    full_models = study.fit_fixed_param_trees(_load_training_sets(spark, data_dir))
    report, _ = study.evaluate_feature_selection(full_models, [TEST])
    return report.save(out_dir or new_scratch_path(spark, "reduction")).metrics.select(
        "target",
        "model",
        *_POPULATION,
        "features",
        "importance_kept",
        *_SETTINGS,
        *_RESULTS,
    )


def repeated_feature_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination with retuning until validation performance drops."""
    return study.eliminate_features_recursively(
        _load_training_sets(spark, data_dir)
    ).select(
        *["target", "step", "n_features", "features", *_SETTINGS, "cv_area_pr"],
        F.col("score_pr").alias("validation_area_pr"),
        F.col("score_roc").alias("validation_area_roc"),
        "chosen",
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and validation loss per boosting iteration to help choose the tree count."""
    fitted_models = fit_models(
        _load_training_sets(spark, data_dir), "gradient_boosted_trees"
    )
    return diagnostics.learning_curve(fitted_models)


def churn_odds_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the change in the log odds of churn per unit increase in each measure."""
    return diagnostics.log_odds_coefficients(
        compute_user_measures(read_member_events(spark, data_dir))
    )


def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of the last two weeks' cancellations using only earlier data."""
    return forecast.backtest(read_member_events(spark, data_dir))


def score_current_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit models on the log, save and reload them, and write the latest delivery's risk list."""
    out_dir = out_dir or new_scratch_path(spark, "risk")
    RiskModel.fit(build_user_table(read_member_events(spark, data_dir))).save(
        spark, _get_model_path(out_dir)
    )
    return rescore_current_users(spark, data_dir, out_dir)


def rescore_current_users(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Write a new risk list using previously saved models, without refitting."""
    model = RiskModel.load(spark, _get_model_path(out_dir))
    users = materialize(read_current_users(spark, data_dir))
    return _publish(model.risk_list(users), f"{out_dir}/risk_list")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain as of the latest delivery, and promote each challenger that beats its champion."""
    path = _get_model_path(out_dir or new_scratch_path(spark, "risk"))
    if VersionedFolder(spark, path).version() == NO_VERSION:
        RiskModel.fit(build_user_table(read_member_events(spark, data_dir))).save(
            spark, path
        )
    users = materialize(read_current_users(spark, data_dir))
    comparison = promotion.compare_for_promotion(
        RiskModel.load(spark, path), RiskModel.fit(users), users
    )
    comparison.winners.save(spark, path, decisions=comparison.decisions)
    return comparison.scores.join(F.broadcast(comparison.decisions), "target")


def churn_risk_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's contribution to the churn score of each non-churned user."""
    users = materialize(build_user_table(read_member_events(spark, data_dir)))
    return explain_risk_scores(RiskModel.fit(users, ["churn"]).scorers["churn"], users)


def _get_model_path(out_dir: str, name: str = study.FULL) -> str:
    return f"{out_dir}/{_MODEL_FOLDERS[name]}"


def _publish(rows: DataFrame, path: str) -> DataFrame:
    table = VersionedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def _load_training_sets(spark: SparkSession, data_dir: str) -> list[TrainingSet]:
    _, training_sets = build_training_sets(
        build_user_table(read_member_events(spark, data_dir))
    )
    return training_sets


def _score_all_users(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    fitted_models = fit_models(_load_training_sets(spark, data_dir), algorithm)
    return union_all([model.scores(model.data.rows) for model in fitted_models]).drop(
        "model"
    )
