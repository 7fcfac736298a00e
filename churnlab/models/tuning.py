"""Cross-validation and grid search on the training split, scored by precision-recall (PR) AUC.

MLlib's ``CrossValidator`` processes folds sequentially and discards their scores. Here all folds
of all candidates are fitted concurrently and evaluated together in one exact pass.
On large datasets, boosted tree folds also share their scans of the data.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import fmean

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.draws import TEST, VALIDATION
from churnlab.models import boosting, classifiers
from churnlab.models.classifiers import TreeSettings
from churnlab.models.concurrency import map_concurrently
from churnlab.models.evaluation import FittedModel, fit_boosted_trees
from churnlab.models.metrics import ranking_areas
from churnlab.models.training_sets import FOLDS, TrainingSet
from churnlab.operators.joins import union_all
from churnlab.sources.tables import create_local_df

logger = logging.getLogger(__name__)

GRID = tuple(TreeSettings(bins, depth) for bins in (16, 32) for depth in (4, 5))

Candidate = tuple[TrainingSet, Estimator]


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold scores for every training user, and the PR AUC of each fold."""

    scores: DataFrame
    areas: tuple[float, ...]
    refitted: Transformer | None = None

    @property
    def mean_area(self) -> float:
        return fmean(self.areas)


@dataclass(frozen=True)
class GridSearchResult:
    """The result of a grid search on one training set."""

    data: TrainingSet
    cells: Mapping[TreeSettings, CrossValidationResult]

    @property
    def best(self) -> TreeSettings:
        """The settings with the highest mean PR AUC. Ties go to the simplest settings."""
        return min(
            self.cells, key=lambda settings: (-self.cells[settings].mean_area, settings)
        )


def cross_validate(
    candidates: Sequence[Candidate], refit: bool = False
) -> list[CrossValidationResult]:
    """Cross-validate every candidate. A fold with no positives has a PR AUC of 0.

    With ``refit``, each candidate is also fitted on the entire training split, concurrently with
    its folds.
    """

    def fit_and_score_fold(index: int, fold: int) -> DataFrame:
        dataset, estimator = candidates[index]
        model = dataset.fit(estimator.copy(), without_fold=fold)
        logger.info(
            "Fitted candidate %d of %d without fold %d.",
            index + 1,
            len(candidates),
            fold,
        )
        scored = classifiers.score(model, dataset.rows.filter(F.col("fold") == fold))
        return scored.drop("features").withColumn("candidate", F.lit(index))

    def fit_and_score_batch(indices: list[int]) -> DataFrame:
        dataset, _ = candidates[indices[0]]
        scored = boosting.out_of_fold_scores(
            dataset, [shared_settings[index] for index in indices]
        )
        logger.info(
            "Fitted all folds of %d candidates for %s.", len(indices), dataset.target
        )
        return scored.withColumn("candidate", F.get(F.lit(indices), "cell")).drop(
            "cell"
        )

    def get_candidate_scores(index: int) -> DataFrame:
        score_dfs = [
            scored for (indices, _), scored in zip(cv_jobs, scores) if index in indices
        ]
        return (
            union_all(score_dfs).filter(F.col("candidate") == index).drop("candidate")
        )

    shared_settings = [
        boosting.get_shared_training_settings(*candidate) for candidate in candidates
    ]
    batches_by_dataset: dict[int, list[int]] = {}
    single_fold_jobs = []
    for index, (dataset, _) in enumerate(candidates):
        if shared_settings[index]:
            batches_by_dataset.setdefault(id(dataset), []).append(index)
        else:
            single_fold_jobs += [
                ([index], partial(fit_and_score_fold, index, fold))
                for fold in range(FOLDS)
            ]
    cv_jobs = [
        (indices, partial(fit_and_score_batch, indices))
        for indices in batches_by_dataset.values()
    ] + single_fold_jobs
    actions = [action for _, action in cv_jobs]
    if refit:
        actions += [
            partial(dataset.fit, estimator.copy()) for dataset, estimator in candidates
        ]
    results = map_concurrently(candidates[0][0].spark, lambda action: action(), actions)
    scores = results[: len(cv_jobs)]
    models = results[len(cv_jobs) :]
    fold_metrics = ranking_areas(union_all(scores), ["candidate", "fold"])
    pr_aucs = {
        (row.candidate, row.fold): row.score_pr for row in fold_metrics.collect()
    }
    return [
        CrossValidationResult(
            scores=get_candidate_scores(index),
            areas=tuple(pr_aucs.get((index, fold), 0.0) for fold in range(FOLDS)),
            refitted=models[index] if refit else None,
        )
        for index in range(len(candidates))
    ]


def build_out_of_fold_report(
    datasets: Sequence[TrainingSet], estimator: Estimator
) -> DataFrame:
    """Return all users per dataset, with the out-of-fold score and PR AUC for training users."""
    reports = []
    for dataset, result in zip(
        datasets, cross_validate([(dataset, estimator) for dataset in datasets])
    ):
        users = result.scores.unionByName(
            dataset.part(VALIDATION, TEST).drop("features"), allowMissingColumns=True
        )
        reports.append(
            users.select(
                F.lit(dataset.target).alias("target"),
                *["user_id", "label", "split", "fold", "score"],
                F.get(F.lit(list(result.areas)), "fold").alias("fold_area_pr"),
                F.lit(result.mean_area).alias("mean_area_pr"),
            )
        )
    return union_all(reports)


def tune(
    datasets: Sequence[TrainingSet], grid: Sequence[TreeSettings] = GRID
) -> list[GridSearchResult]:
    """Run a boosted tree grid search on each dataset, using the same folds for all settings."""
    candidates = [
        (dataset, classifiers.boosted_trees(settings))
        for dataset in datasets
        for settings in grid
    ]
    results = iter(cross_validate(candidates))
    return [
        GridSearchResult(dataset, {settings: next(results) for settings in grid})
        for dataset in datasets
    ]


def refit_best(
    searches: Sequence[GridSearchResult], model_name: str
) -> list[FittedModel]:
    """Refit on the entire training split with each search's best settings."""

    def refit(search: GridSearchResult) -> FittedModel:
        return fit_boosted_trees(
            model_name, search.data, search.best, search.cells[search.best].mean_area
        )

    return map_concurrently(searches[0].data.spark, refit, searches)


def build_tuning_table(searches: Sequence[GridSearchResult]) -> DataFrame:
    """Return one row per target and parameter combination, with PR AUCs and a ``best`` flag."""
    auc_columns = [f"area_fold_{fold}" for fold in range(FOLDS)]
    records = [
        {
            **search.data.describe(),
            **asdict(settings),
            **dict(zip(auc_columns, result.areas)),
            "mean_area_pr": result.mean_area,
            "best": settings == search.best,
        }
        for search in searches
        for settings, result in search.cells.items()
    ]
    auc_ddl = ", ".join(f"{name} double" for name in (*auc_columns, "mean_area_pr"))
    return create_local_df(
        searches[0].data.spark,
        records,
        "target string, max_bins int, max_depth int, all_users bigint, all_positives bigint, "
        f"{auc_ddl}, best boolean",
    )
