"""The modelling study: algorithm comparison, hyperparameter tuning and feature selection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.functions.draws import TEST, TRAIN, VALIDATION
from churnlab.functions.events import is_logged_in
from churnlab.functions.values import flag
from churnlab.models import classifiers, selection, tuning
from churnlab.models.classifiers import TreeSettings
from churnlab.models.concurrency import map_concurrently
from churnlab.models.evaluation import FittedModel, fit_boosted_trees, holdout_report
from churnlab.models.features import with_measure_vector
from churnlab.models.risk import RiskModel
from churnlab.models.training_sets import TrainingSet, build_training_sets
from churnlab.operators.joins import union_all
from churnlab.operators.users import build_user_table
from churnlab.sources import json_lines
from churnlab.sources.scratch import materialize
from churnlab.sources.versioned import VersionedFolder

# Per-target hyperparameters for explanation and feature selection jobs that skip the grid search.
DEFAULT_TREE_SETTINGS = {
    "churn": TreeSettings(max_bins=16, max_depth=4),
    "downgrade": TreeSettings(max_bins=32, max_depth=5),
}

FULL = "full"
REDUCED = "reduced"


@dataclass(frozen=True)
class StudyReport:
    """Grid search results, the full models' important features, and holdout metrics."""

    grid_cells: DataFrame
    important_features: DataFrame
    metrics: DataFrame

    def save(self, path: str) -> "StudyReport":
        """Write the three tables as the next version at ``path``, and return the stored report."""
        spark, tables = self.metrics.sparkSession, vars(self)
        with VersionedFolder(spark, path).writing() as folder:
            for name, table in tables.items():
                table.write.parquet(f"{folder}/{name}")
        return StudyReport(
            **{name: spark.read.parquet(f"{folder}/{name}") for name in tables}
        )


def run_study(
    spark: SparkSession, log_path: str, number_lines: bool = False
) -> tuple[StudyReport, dict[str, RiskModel]]:
    """Tune and evaluate full and reduced models for both targets from JSON Lines log files.

    Returns the report, and the ``FULL`` and ``REDUCED`` models. Fails if every line is rejected.
    """
    lines = json_lines.parse_lines(json_lines.read_lines(spark, log_path, number_lines))
    events = json_lines.get_accepted_events(lines).filter(is_logged_in())
    encoder, datasets = build_training_sets(
        build_user_table(events, tie_breakers=["page"])
    )
    if not datasets[0].users:
        json_lines.require_accepted(lines)
    searches = tuning.tune(datasets)
    full_models = tuning.refit_best(searches, FULL)
    report, reduced_models = evaluate_feature_selection(full_models, [VALIDATION, TEST])
    grid_results = _build_grid_results(searches, FULL).unionByName(report.grid_cells)
    models = {
        FULL: RiskModel.of(encoder, full_models),
        REDUCED: RiskModel.of(encoder, reduced_models),
    }
    return replace(report, grid_cells=grid_results), models


def score_users(models: Mapping[str, RiskModel], users: DataFrame) -> DataFrame:
    """Return each user's label, score and prediction for every model and target."""
    users = materialize(users)
    predictions = [
        scorer.score(users).select(
            F.lit(target).alias("target"),
            F.lit(name).alias("model"),
            "user_id",
            F.col(target).alias("label"),
            F.lit(len(scorer.features)).alias("n_features"),
            F.lit(scorer.settings.max_depth).alias("max_depth"),
            F.lit(scorer.settings.max_bins).alias("max_bins"),
            "score",
            flag(F.col("score") > 0.5).alias("prediction"),
        )
        for name, model in models.items()
        for target, scorer in model.scorers.items()
    ]
    return union_all(predictions)


def compare_algorithms(datasets: Sequence[TrainingSet]) -> DataFrame:
    """Cross-validate and refit every algorithm, then evaluate it on the validation split."""
    experiments = [
        (dataset, name) for name in classifiers.ALGORITHMS for dataset in datasets
    ]
    candidates = [
        (dataset, classifiers.ALGORITHMS[name]()) for dataset, name in experiments
    ]
    models = [
        FittedModel(name, dataset, result.refitted, cv_area_pr=result.mean_area)
        for (dataset, name), result in zip(
            experiments, tuning.cross_validate(candidates, refit=True)
        )
    ]
    report = holdout_report(models, [VALIDATION])
    return report.withColumn("prevalence", F.try_divide("all_positives", "all_users"))


def compare_class_weights(datasets: Sequence[TrainingSet]) -> DataFrame:
    """Compare boosted trees with and without balanced class weights on the validation split.

    Positives are rare, so an unweighted model seldom predicts them. Class weights correct the
    imbalance without undersampling.
    """

    def fit(experiment: tuple[TrainingSet, str]) -> FittedModel:
        dataset, name = experiment
        train = dataset.part(TRAIN)
        estimator = classifiers.boosted_trees()
        if name == "balanced":
            positive_rate = F.lit(train.agg(F.avg("label")).first()[0])
            class_frequency = F.when(F.col("label") == 1, positive_rate).otherwise(
                1 - positive_rate
            )
            train = train.withColumn("weight", 0.5 / class_frequency)
            estimator.setWeightCol("weight")
        return FittedModel(name, dataset, classifiers.fit(estimator, train))

    experiments = [
        (dataset, name) for dataset in datasets for name in ("unweighted", "balanced")
    ]
    return holdout_report(
        map_concurrently(datasets[0].spark, fit, experiments), [VALIDATION]
    )


def compare_extra_features(
    users: DataFrame, target: str, extra_features: Sequence[str]
) -> DataFrame:
    """Compare boosted trees on the six measures with and without ``extra_features``.

    Both models use the same training and validation splits.
    """
    extended = TrainingSet.of(
        with_measure_vector(materialize(users), extra_features), target
    )
    datasets = {"measures": extended.reduced_to(MEASURES), "extended": extended}
    models = map_concurrently(
        extended.spark,
        lambda name: fit_boosted_trees(name, datasets[name], TreeSettings()),
        list(datasets),
    )
    return holdout_report(models, [VALIDATION])


def fit_fixed_param_trees(
    datasets: Sequence[TrainingSet],
    settings: Mapping[str, TreeSettings] = DEFAULT_TREE_SETTINGS,
) -> list[FittedModel]:
    """Fit each target's full model with fixed hyperparameters."""
    return map_concurrently(
        datasets[0].spark,
        lambda dataset: fit_boosted_trees(FULL, dataset, settings[dataset.target]),
        datasets,
    )


def evaluate_feature_selection(
    full_models: Sequence[FittedModel], splits: Sequence[str]
) -> tuple[StudyReport, list[FittedModel]]:
    """Tune new models on the full models' selected features, and evaluate both on the same splits.

    Returns the report and the reduced models. ``importance_kept`` is the share of the full
    model's feature importance that a model's features retain.
    """
    importances = selection.build_importance_table(full_models)
    searches = tuning.tune(selection.reduce_training_sets(full_models))
    reduced_models = tuning.refit_best(searches, REDUCED)
    holdout_metrics = materialize(
        holdout_report([*full_models, *reduced_models], splits)
    )
    keys = ["target", "model", "split"]
    retained_importance = (
        holdout_metrics.select(*keys, F.explode("features").alias("feature"))
        .join(importances, ["target", "feature"])
        .groupBy(*keys)
        .agg(F.sum("score").alias("importance_kept"))
    )
    report = StudyReport(
        grid_cells=_build_grid_results(searches, REDUCED),
        important_features=selection.important_features(importances, ["target"]),
        metrics=holdout_metrics.join(retained_importance, keys),
    )
    return report, reduced_models


def eliminate_features_recursively(
    datasets: Sequence[TrainingSet],
    tolerance: float = 0.02,
    grid: Sequence[TreeSettings] = tuning.GRID,
) -> DataFrame:
    """Repeat feature selection and tuning until validation performance degrades.

    Step 0 is the full model. A target stops at a single feature, or at the first step whose
    validation ``score_pr`` is more than ``tolerance`` below its best so far. Its last step within
    tolerance is marked ``chosen``. Every step drops a feature, so the search always terminates.
    The test split is not scored.
    """
    models = fit_fixed_param_trees(datasets)
    reports: list[DataFrame] = []
    best_pr_auc: dict[str, float] = {}
    chosen_step: dict[str, int] = {}
    while True:
        report = materialize(holdout_report(models, [VALIDATION]))
        step = len(reports)
        reports.append(report.withColumn("step", F.lit(step)))
        for target, pr_auc in report.select("target", "score_pr").collect():
            best_pr_auc[target] = max(pr_auc, best_pr_auc.get(target, 0.0))
            if pr_auc >= best_pr_auc[target] - tolerance:
                chosen_step[target] = step
        within_tolerance = [
            model for model in models if chosen_step[model.data.target] == step
        ]
        reducible = [
            model for model in within_tolerance if len(model.data.features) > 1
        ]
        if not reducible:
            break
        models = tuning.refit_best(
            tuning.tune(selection.reduce_training_sets(reducible), grid), REDUCED
        )

    chosen_step_map = F.create_map(
        *[F.lit(item) for entry in chosen_step.items() for item in entry]
    )
    return union_all(reports).withColumn(
        "chosen", F.col("step") == chosen_step_map[F.col("target")]
    )


def _build_grid_results(
    searches: Sequence[tuning.GridSearchResult], model_name: str
) -> DataFrame:
    return tuning.build_tuning_table(searches).withColumn("model", F.lit(model_name))
