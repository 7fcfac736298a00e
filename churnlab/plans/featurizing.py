"""Jobs for feature engineering, dataset splitting and feature analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.domain import TARGETS
from churnlab.functions import draws
from churnlab.incremental.event_store import read_current_users
from churnlab.models import features, screening, segments
from churnlab.models.features import FeatureEncoder
from churnlab.operators import engagement, labels, users
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import read_member_events


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's visits to every page."""
    return users.count_page_visits(read_member_events(spark, data_dir))


def user_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's listening hours, action counts and tenure."""
    return users.compute_user_measures(read_member_events(spark, data_dir)).drop(
        "churn"
    )


def user_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity frequency, session length, thumbs-down share and paid share."""
    habits = engagement.compute_user_habits(read_member_events(spark, data_dir))
    return habits.select("user_id", *engagement.HABIT_FEATURES)


def scaled_user_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the measures by their interquartile ranges, which are robust to outliers."""
    measures = materialize(user_measures(spark, data_dir))
    scaled_cols = features.scaled_measures(features.interquartile_ranges(measures))
    return measures.withColumns(scaled_cols).select("user_id", *scaled_cols)


def approx_scaler_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's approximate quartiles and scaling factor in one pass."""
    return features.approx_scaler_quartiles(user_measures(spark, data_dir))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name for each index of the churn feature vector."""
    return features.vocabulary_table(
        users.build_user_table(read_member_events(spark, data_dir))
    )


def categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each user's gender, operating system, state and end level as 0/1 values."""
    return features.categorical_features(_materialize_user_table(spark, data_dir))


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's churn label and features."""
    return _build_training_table(spark, data_dir, "churn")


def downgrade_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's downgrade label and features, excluding the end level."""
    return _build_training_table(spark, data_dir, "downgrade")


def named_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's labels and features as scalar columns with SQL-safe names."""
    user_table = _materialize_user_table(spark, data_dir)
    encoder = FeatureEncoder.fit(user_table)
    vectors = encoder.transform(user_table, "churn").select(
        "user_id", *TARGETS, "features"
    )
    return features.expand_feature_vector(vectors, encoder.categories)


def encode_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode a delivery's new users with the earlier log's encoder so its models can score them."""
    existing_users = _materialize_user_table(spark, data_dir)
    encoder = FeatureEncoder.fit(existing_users)
    incoming_users = users.build_user_table(
        read_member_events(spark, data_dir, "activity_updates")
    )
    unseen_flags = {
        f"unseen_{name}": features.is_unseen(c)
        for c, name in features.CATEGORIES.items()
    }
    new_users = incoming_users.join(existing_users, "user_id", "left_anti")
    encoded = encoder.with_columns(new_users, "churn").withColumns(unseen_flags)
    return encoded.select("user_id", *features.PLAIN_COLUMNS, *unseen_flags)


def segment_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and downgrade rates with 95% confidence intervals per feature bin or value."""
    return segments.compute_outcome_rates(
        users.build_user_table(read_member_events(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training users and the current non-churned users."""
    historical_users = users.build_user_table(read_member_events(spark, data_dir))
    train_users = historical_users.filter(draws.three_way_split() == draws.TRAIN)
    return segments.compute_feature_drift(
        train_users, read_current_users(spark, data_dir).filter(F.col("churn") == 0)
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every feature's correlation with each label to detect target leakage."""
    return screening.compute_label_correlations(
        _materialize_user_table(spark, data_dir)
    )


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users 60/20/20 into train, validation and test sets shared by both targets."""
    outcomes = labels.compute_outcomes(read_member_events(spark, data_dir))
    return outcomes.withColumn("split", draws.three_way_split())


def split_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users 60/40 into train and holdout sets, then split the holdout in half."""
    split = draws.two_stage_split()
    first_stage = F.when(split == draws.TRAIN, draws.TRAIN).otherwise("rest")
    user_ids = read_member_events(spark, data_dir).select("user_id").distinct()
    return user_ids.withColumns({"first_stage": first_stage, "split": split})


def _materialize_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(users.build_user_table(read_member_events(spark, data_dir)))


def _build_training_table(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    user_table = _materialize_user_table(spark, data_dir)
    encoded = FeatureEncoder.fit(user_table).with_columns(user_table, target)
    return encoded.select(
        "user_id", F.col(target).alias("label"), *features.PLAIN_COLUMNS
    )
