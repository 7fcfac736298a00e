"""Labelled feature vectors, split and materialized for reuse across model fits."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import settings
from churnlab.domain import SEED, TARGETS
from churnlab.functions import draws
from churnlab.models import classifiers
from churnlab.models.concurrency import map_concurrently
from churnlab.models.features import FeatureEncoder, select_features, get_feature_names
from churnlab.sources.scratch import materialize

FOLDS = 3

# Sentinel that matches no fold, so excluding it fits on the entire training split.
NO_FOLD = -1

# Minimum parallelism for a fit, regardless of dataset size.
MIN_PARTITIONS = 2

# Partitions coalesced into each task when fitting a linear model. These fits make hundreds of
# passes, and scanning a single partition costs less than launching its task.
LINEAR_PARTITIONS_PER_TASK = 10


@dataclass(frozen=True)
class TrainingSet:
    """One target's ``rows`` of ``user_id``, ``label``, ``split``, ``fold`` and ``features``.

    ``counts`` maps each (split, fold, label) to its user count.
    """

    target: str
    rows: DataFrame
    counts: Mapping[tuple[str, int | None, int], int]

    @classmethod
    def of(cls, vectors: DataFrame, target: str, seed: int = SEED) -> "TrainingSet":
        """Build from rows of ``user_id``, ``features`` and a 0/1 column named ``target``.

        Splits and folds are assigned independently per user, so they are stable when other users
        are added or removed. The partition count scales with the user count, and partitioning is
        independent of input order and cluster size, which keeps seeded fits reproducible.
        """
        split = draws.three_way_split(seed)
        fold = F.when(
            split == draws.TRAIN, (draws.uniform("fold", seed) * FOLDS).cast("int")
        )
        rows = vectors.withColumns(
            {"label": F.col(target), "split": split, "fold": fold}
        ).select("user_id", "label", "split", "features", "fold")
        count_rows = rows.groupBy("split", "fold", "label").count().collect()
        counts = {(row.split, row.fold, row.label): row["count"] for row in count_rows}
        required_partitions = sum(counts.values()) / settings.USERS_PER_PARTITION.get(
            rows.sparkSession
        )
        repartitioned = rows.repartition(
            max(MIN_PARTITIONS, math.ceil(required_partitions)), "user_id"
        )
        return cls(
            target, materialize(repartitioned.sortWithinPartitions("user_id")), counts
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def partitions(self) -> int:
        return self.rows.rdd.getNumPartitions()

    @property
    def users(self) -> int:
        return sum(self.counts.values())

    @property
    def positives(self) -> int:
        return sum(count * label for (_, _, label), count in self.counts.items())

    @property
    def split_sizes(self) -> Mapping[str, int]:
        sizes = Counter()
        for (split, _, _), count in self.counts.items():
            sizes[split] += count
        return sizes

    @property
    def features(self) -> list[str]:
        return get_feature_names(self.rows)

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(F.col("split").isin(*splits))

    def train_labels(self, without_fold: int = NO_FOLD) -> Counter[int]:
        """Count training users per label, optionally excluding one fold."""
        label_counts = Counter()
        for (_, fold, label), count in self.counts.items():
            if fold not in (None, without_fold):
                label_counts[label] += count
        return label_counts

    def fit(self, estimator: Estimator, without_fold: int = NO_FOLD) -> Transformer:
        """Fit on the training split, optionally excluding one fold.

        Tree models keep the stored partitioning because their seeded sampling depends on it.
        Linear models only sum over rows, so their input can be coalesced into fewer tasks.
        """
        train = self.rows.filter(F.col("fold") != without_fold)
        num_tasks = max(
            MIN_PARTITIONS, math.ceil(self.partitions / LINEAR_PARTITIONS_PER_TASK)
        )
        if (
            isinstance(estimator, (LinearSVC, LogisticRegression))
            and num_tasks < self.partitions
        ):
            train = train.coalesce(num_tasks)
        return classifiers.fit(estimator, train, self.train_labels(without_fold))

    def reduced_to(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with only the given features, preserving users, splits and folds."""
        return replace(self, rows=materialize(select_features(self.rows, features)))

    def describe(self) -> dict:
        """Return the target, user count and positive count for use in reports."""
        return {
            "target": self.target,
            "all_users": self.users,
            "all_positives": self.positives,
        }


def build_training_sets(
    users: DataFrame, seed: int = SEED, targets: Sequence[str] = TARGETS
) -> tuple[FeatureEncoder, list[TrainingSet]]:
    """Fit a feature encoder on a user table and use it to build a training set per target."""
    users = materialize(users)
    encoder = FeatureEncoder.fit(users)

    def build(target: str) -> TrainingSet:
        return TrainingSet.of(encoder.transform(users, target), target, seed)

    return encoder, map_concurrently(users.sparkSession, build, targets)
