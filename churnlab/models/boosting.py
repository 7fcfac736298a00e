"""Train gradient-boosted trees for all folds and settings of a grid search in shared data passes.

MLlib scans the rows once per level, tree and model, and visits every element of every feature
vector. Here one pass builds the residual histograms for the next level of all models, and visits
only the active binary flags. Only the smaller of two sibling nodes is aggregated; the other is
derived by histogram subtraction from their parent. Tasks process users in blocks, and only the
histograms are collected to the driver.

Thresholds, loss, gain and the resulting trees match ``GBTClassifier``, with one exception: ties
between splits go to the first candidate, whereas MLlib's choice depends on floating-point rounding.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import SEED
from churnlab.functions.draws import TRAIN
from churnlab.functions.values import flag
from churnlab.models.classifiers import STEP_SIZE, TREES, TreeSettings, boosted_trees
from churnlab.models.features import (
    get_numeric_feature_names,
    active_flag_indices,
    with_feature_values,
)
from churnlab.models.training_sets import FOLDS, MIN_PARTITIONS, TrainingSet

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of users that a task processes per block.
BLOCK_USERS = 25_000

# Partitions per task, until the task count reaches the core count. Aggregating one partition costs
# less than launching a task.
PARTITIONS_PER_TASK = 5

# Each pass holds a histogram for every possible node of a level, so trees must be shallow.
MAX_DEPTH = 8

# Minimum sample size that MLlib uses to find split thresholds.
THRESHOLD_SAMPLE = 10_000

# Number of task results merged per reducer in treeReduce.
FAN_IN = 32

# For each node of a level, the inclusive range of bins routed to the right child.
Level = tuple[np.ndarray, np.ndarray]

# For each model, the bin indices, labels (-1 or 1) and margins of a batch of its training users.
Block = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


class _Bins:
    """Global bin index: 0 is padding, then one bin per flag, then each numeric feature's bins."""

    def __init__(self, thresholds: Sequence[np.ndarray], num_features: int):
        self.thresholds = thresholds
        self.starts = np.cumsum(
            [1 + num_features, *[len(edges) + 1 for edges in thresholds]]
        )
        self.size = int(self.starts[-1])
        self.dtype = np.min_scalar_type(self.size)

    def of(self, numeric_values: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Map feature values to a matrix of bin indices with one column per user."""
        features = zip(self.starts, self.thresholds, numeric_values)
        binned = [
            start + np.searchsorted(edges, values) for start, edges, values in features
        ]
        return np.vstack([*binned, flags + 1]).astype(self.dtype, order="C")

    def splits(self) -> np.ndarray:
        """Return the inclusive range of bins routed right by each candidate split."""
        bin_ranges = zip(self.starts, self.starts[1:])
        numeric_splits = [
            (first, end - 1)
            for start, end in bin_ranges
            for first in range(start + 1, end)
        ]
        return np.array(
            [*numeric_splits, *[(i, i) for i in range(1, self.starts[0])]], self.dtype
        ).T


class _Model(NamedTuple):
    without_fold: int
    depth: int
    bins: _Bins


class _Tree(NamedTuple):
    levels: tuple[Level, ...] = ()
    leaves: np.ndarray | None = None


def get_shared_training_settings(
    data: TrainingSet, estimator: Estimator
) -> TreeSettings | None:
    """Return the estimator's settings if shared training applies, or None to fall back to MLlib.

    Small datasets use MLlib: they need few tasks, and their small nodes have many tied splits.
    """
    if not isinstance(estimator, GBTClassifier) or data.partitions <= MIN_PARTITIONS:
        return None
    settings = TreeSettings(estimator.getMaxBins(), estimator.getMaxDepth())
    params_match = _extract_params(estimator) == _extract_params(
        boosted_trees(settings)
    )
    has_both_labels = all(len(data.train_labels(fold)) > 1 for fold in range(FOLDS))
    return (
        settings
        if params_match and has_both_labels and 0 < settings.max_depth <= MAX_DEPTH
        else None
    )


def out_of_fold_scores(data: TrainingSet, grid: Sequence[TreeSettings]) -> DataFrame:
    """Return every training user's out-of-fold score for each ``cell`` (an index into ``grid``)."""
    train = with_feature_values(
        data.part(TRAIN), get_numeric_feature_names(data.rows), "amounts"
    )
    train = train.withColumn("flags", active_flag_indices(train)).drop("features")
    models = [
        model for fold in range(FOLDS) for model in _init_fold_models(data, grid, fold)
    ]
    num_tasks = max(MIN_PARTITIONS, math.ceil(data.partitions / PARTITIONS_PER_TASK))
    blocks = (
        train.select("label", "fold", "amounts", "flags")
        .coalesce(min(num_tasks, data.spark.sparkContext.defaultParallelism))
        .rdd.mapPartitions(partial(_bin_partition, models))
    )
    ensembles = _boost(blocks, models)
    grid_size = len(grid)

    @F.arrow_udf("array<double>")
    def score_batch(
        folds: pa.Array, numeric_values: pa.Array, flags: pa.Array
    ) -> pa.Array:
        numeric_values, flags = _to_feature_matrices(numeric_values, flags)
        margins = np.zeros((len(folds), grid_size))
        for model_idx, (model, trees) in enumerate(zip(models, ensembles)):
            held_out = folds.to_numpy() == model.without_fold
            bins = model.bins.of(numeric_values[:, held_out], flags[:, held_out])
            margins[held_out, model_idx % grid_size] = sum(
                _predict(tree, bins) for tree in trees
            )
        offsets = np.arange(0, margins.size + 1, grid_size, np.int32)
        return pa.ListArray.from_arrays(
            offsets, 1 - 1 / (1 + np.exp(2 * margins.ravel()))
        )

    cell_scores = F.posexplode(score_batch("fold", "amounts", "flags")).alias(
        "cell", "score"
    )
    scored = train.select("*", cell_scores).drop("amounts", "flags")
    return scored.withColumn("prediction", flag(F.col("score") > 0.5))


def _extract_params(estimator: Estimator) -> dict:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def _init_fold_models(
    data: TrainingSet, grid: Sequence[TreeSettings], without_fold: int
) -> list[_Model]:
    """Initialize one model per grid cell, computing thresholds without the held-out fold."""
    rows = data.rows.filter(F.col("fold") != without_fold).select("features")
    num_users = data.train_labels(without_fold).total()
    names = get_numeric_feature_names(rows)

    @cache
    def sample_features(fraction: float) -> np.ndarray:
        sample = (
            with_feature_values(
                _sample_for_thresholds(rows, fraction), names, "amounts"
            )
            .select("amounts")
            .collect()
        )
        return (
            np.array([row.amounts for row in sample]).reshape(len(sample), len(names)).T
        )

    @cache
    def build_bins(num_bins: int) -> _Bins:
        fraction = min(1.0, max(num_bins**2, THRESHOLD_SAMPLE) / num_users)
        thresholds = [
            _find_bin_thresholds(values, fraction * num_users, num_bins)
            for values in sample_features(fraction)
        ]
        return _Bins(thresholds, len(data.features))

    return [
        _Model(without_fold, cell.max_depth, build_bins(min(cell.max_bins, num_users)))
        for cell in grid
    ]


def _sample_for_thresholds(rows: DataFrame, fraction: float) -> DataFrame:
    """Reproduce MLlib's threshold sample. ``DataFrame.sample`` would select different rows."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(SEED).nextInt()
    sample = rows._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, rows._jdf.schema()), spark
    )


def _find_bin_thresholds(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return midpoints for equal-frequency bins, zero-padding to ``expected_size`` as in MLlib."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    if zero_count > 100 * sys.float_info.epsilon * counts.sum():
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= num_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts)
    target = stride = expected_size / num_bins
    for midpoint, prev_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(prev_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _to_feature_matrices(
    numeric_values: pa.ListArray, flags: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow lists to matrices with one column per user, padding flag lists with -1."""
    lengths = flags.value_lengths().to_numpy()
    padded = np.full((len(lengths), lengths.max()), -1)
    padded[np.arange(lengths.max()) < lengths[:, None]] = np.array(flags.flatten(), int)
    return (
        np.array(numeric_values.flatten(), float).reshape(len(numeric_values), -1).T,
        padded.T,
    )


def _bin_partition(models: Sequence[_Model], rows: Iterator[tuple]) -> Iterator[Block]:
    """Bin a partition's rows in blocks. Models that differ only in depth share their bins."""
    while batch := list(islice(rows, BLOCK_USERS)):
        labels, folds, *features = zip(*batch)
        signed_labels, folds = 2 * np.array(labels, np.int8) - 1, np.array(folds)
        numeric_values, flags = _to_feature_matrices(*map(pa.array, features))
        train_masks = {model.bins: folds != model.without_fold for model in models}
        binned = {
            bins: (
                bins.of(numeric_values[:, mask], flags[:, mask]),
                signed_labels[mask],
                np.zeros(mask.sum()),
            )
            for bins, mask in train_masks.items()
        }
        yield [binned[model.bins] for model in models]


def _boost(blocks: RDD, models: Sequence[_Model]) -> list[tuple[_Tree, ...]]:
    """Train each model's tree ensemble, caching the margins between boosting iterations."""
    stages, cached_rdds = [], []
    try:
        for stage in range(TREES):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            stages.append(_grow_trees(blocks, models, first=stage == 0))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(_update_margins, stages[-1]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return list(zip(*stages))


def _grow_trees(blocks: RDD, models: Sequence[_Model], first: bool) -> list[_Tree]:
    """Grow one tree per model, in one pass per level. The first tree has no shrinkage."""
    trees = [_Tree() for _ in models]
    node_masks = [np.array([True]) for _ in models]
    parents = {}
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    for depth in range(max(model.depth for model in models)):
        growing = {
            i: (m.bins.size, trees[i], node_masks[i])
            for i, m in enumerate(models)
            if depth < m.depth
        }
        histograms = blocks.map(partial(_level_sums, growing, first)).treeReduce(
            _merge_histograms, reduce_depth
        )
        for model_idx, histogram in zip(growing, histograms):
            if depth:
                histogram = _fill_sibling_histograms(
                    histogram, node_masks[model_idx], parents[model_idx]
                )
            level, child_totals = _find_best_splits(histogram, models[model_idx].bins)
            means = _mean(child_totals).ravel()
            leaves = means if first else STEP_SIZE * means
            trees[model_idx] = _Tree((*trees[model_idx].levels, level), leaves)
            node_masks[model_idx], parents[model_idx] = (
                _select_smaller_siblings(child_totals),
                histogram,
            )
    return trees


def _level_sums(
    growing: dict[int, tuple[int, _Tree, np.ndarray]], first: bool, block: Block
) -> list[np.ndarray]:
    """Return user counts and residual sums by model, selected node and bin. Bin 0 holds totals."""
    histograms = []
    for model_idx, (num_bins, tree, node_mask) in growing.items():
        bins, signed_labels, margins = block[model_idx]
        nodes = _node_indices(tree, bins)
        if tree.levels:
            user_indices = np.flatnonzero(node_mask.take(nodes))
            bins, signed_labels, margins, nodes = (
                a.take(user_indices, -1) for a in (bins, signed_labels, margins, nodes)
            )
        residuals = (
            signed_labels.astype(float)
            if first
            else 4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
        )
        offsets = (nodes // 2).astype(np.intp) * num_bins
        length = node_mask.sum() * num_bins
        histogram = np.zeros((2, length))
        for feature_bins in bins:
            flat_indices = offsets + feature_bins
            histogram[0] += np.bincount(flat_indices, minlength=length)
            histogram[1] += np.bincount(flat_indices, residuals, length)
        histogram[0, ::num_bins] = np.bincount(offsets, minlength=length)[::num_bins]
        histogram[1, ::num_bins] = np.bincount(offsets, residuals, length)[::num_bins]
        histograms.append(histogram.reshape(2, -1, num_bins))
    return histograms


def _select_smaller_siblings(child_totals: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes to aggregate next: the sibling with fewer users in each pair."""
    left, right = child_totals[0].T
    return np.column_stack([left <= right, left > right]).ravel()


def _fill_sibling_histograms(
    histogram: np.ndarray, node_mask: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Complete a level's histograms, deriving each skipped node as its parent minus its sibling."""
    return np.where(
        node_mask[:, None],
        histogram.repeat(2, axis=1),
        (parents - histogram).repeat(2, axis=1),
    )


def _merge_histograms(
    some: list[np.ndarray], others: list[np.ndarray]
) -> list[np.ndarray]:
    return [left + right for left, right in zip(some, others)]


def _find_best_splits(histogram: np.ndarray, bins: _Bins) -> tuple[Level, np.ndarray]:
    """Return each node's split with the largest variance reduction, and its children's totals.

    A node with no positive-gain split routes all its users to the left child.
    """
    first_bin, last_bin = bins.splits()
    totals = histogram[:, :, :1]
    cumulative = np.cumsum(histogram, axis=2)
    right = cumulative[:, :, last_bin] - cumulative[:, :, first_bin - 1]
    left = totals - right
    gains = (
        left[0]
        * right[0]
        * ((_mean(left) - _mean(right)) / np.maximum(totals[0], 1)) ** 2
    )
    max_gain = gains.max(axis=1)
    best_idx = np.argmax(gains >= max_gain[:, None] * (1 - 1e-10), axis=1)
    has_gain = max_gain > sys.float_info.epsilon
    right = right[:, np.arange(len(best_idx)), best_idx] * has_gain
    child_totals = np.stack([totals[:, :, 0] - right, right], axis=2)
    return (first_bin[best_idx], last_bin[best_idx] * has_gain), child_totals


def _mean(stats: np.ndarray) -> np.ndarray:
    return stats[1] / np.maximum(stats[0], 1)


def _node_indices(tree: _Tree, bins: np.ndarray) -> np.ndarray:
    """Return each user's leaf index in the tree grown so far."""

    def descend(nodes: np.ndarray, level: Level) -> np.ndarray:
        first_bin, last_bin = (bounds.take(nodes) for bounds in level)
        return 2 * nodes + ((bins >= first_bin) & (bins <= last_bin)).any(axis=0)

    roots = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(tree.levels)))
    return reduce(descend, tree.levels, roots)


def _predict(tree: _Tree, bins: np.ndarray) -> np.ndarray:
    return tree.leaves.take(_node_indices(tree, bins))


def _update_margins(trees: Sequence[_Tree], block: Block) -> Block:
    return [
        (bins, signed_labels, margins + _predict(tree, bins))
        for tree, (bins, signed_labels, margins) in zip(trees, block)
    ]
