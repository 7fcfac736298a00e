"""Jobs that evaluate the stored scores and feature importances of past model runs."""

from pyspark.sql import DataFrame, SparkSession

from churnlab.models import metrics, run_register, selection, significance
from churnlab.operators.users import build_user_table
from churnlab.sources.tables import read_member_events, read_table


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and six metrics for each run's binary predictions."""
    return metrics.prediction_metrics(
        read_table(spark, data_dir, "run_scores"), ["run_id"]
    )


def ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of each run's scores."""
    return metrics.ranking_areas(read_table(spark, data_dir, "run_scores"), ["run_id"])


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC and PR AUC without sorting its scores."""
    return metrics.approx_ranking_areas(
        read_table(spark, data_dir, "run_scores"), ["run_id"]
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's F1 for the positive (minority) class."""
    return metrics.best_f1_threshold(
        read_table(spark, data_dir, "run_scores"), ["run_id"]
    )


def score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of churners captured by each run's top deciles."""
    return metrics.cumulative_gains(
        read_table(spark, data_dir, "run_scores"), ["run_id"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve over ten equal-width probability bins."""
    return metrics.calibration(read_table(spark, data_dir, "run_scores"), ["run_id"])


def best_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best hyperparameters of each past grid search from its stored fold scores."""
    return run_register.select_best_params(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "run_scores"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each past study's algorithms by validation performance."""
    return run_register.build_leaderboard(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "run_scores"),
    )


def run_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored models' ROC AUCs pairwise on the same users, with the standard error."""
    return significance.compare_roc_auc(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "run_scores"),
    )


def important_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored tree model's features and flag those within 75% cumulative importance."""
    return selection.important_features(
        read_table(spark, data_dir, "run_importances"), ["run_id"]
    )


def reduced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce current training sets to the selected features of each target's latest test run."""
    features = run_register.get_latest_selected_features(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "run_importances"),
    )
    return run_register.build_reduced_training_rows(
        build_user_table(read_member_events(spark, data_dir)), features
    )
