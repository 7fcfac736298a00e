"""Tests for individual classifiers: holdout metrics, invariants and degenerate training sets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.domain import CANCELLATION, MEASURES, TARGETS
from churnlab.functions import draws
from churnlab.functions.times import DAY_MS
from churnlab.models import classifiers, diagnostics, forecast, promotion, selection
from churnlab.models.classifiers import TreeSettings
from churnlab.models.evaluation import fit_models
from churnlab.models.risk import RiskModel, explain_risk_scores
from churnlab.models.training_sets import build_training_sets
from churnlab.operators.users import compute_user_measures, build_user_table
from churnlab.plans import modelling, modelling_sql
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import read_member_events
from tests import brute_force
from tests.builders import collect_by_key
from tests.comparison import query_duckdb


@pytest.fixture(scope="module")
def users(spark, planted_dir):
    return materialize(build_user_table(read_member_events(spark, planted_dir)))


@pytest.fixture(scope="module")
def encoder_and_sets(users):
    return build_training_sets(users)


@pytest.fixture(scope="module")
def sets(encoder_and_sets):
    return encoder_and_sets[1]


@pytest.fixture(scope="module")
def boosted(sets):
    return fit_models(sets, "gradient_boosted_trees")


def score_all_users(fit):
    return fit.scores(fit.data.rows).toPandas()


def holdout_roc_auc(scores) -> float:
    holdout = scores[scores.split != "train"]
    return brute_force.roc_auc(holdout.label, holdout.score)


def assert_probabilities(scores) -> None:
    assert scores.score.between(0, 1).all()
    assert (scores.prediction == (scores.score > 0.5)).all()


def test_boosted_trees(boosted):
    for scores in map(score_all_users, boosted):
        assert_probabilities(scores)
        assert holdout_roc_auc(scores) >= 0.7


def test_random_forest(sets):
    for scores in map(score_all_users, fit_models(sets, "random_forest")):
        assert_probabilities(scores)
        assert holdout_roc_auc(scores) >= 0.65


def test_logistic_regression(sets):
    for scores in map(score_all_users, fit_models(sets, "logistic_regression")):
        train = scores[scores.split == "train"]
        assert_probabilities(scores)
        assert train.score.mean() == pytest.approx(train.label.mean(), abs=0.02)
        assert holdout_roc_auc(scores) >= 0.6


def test_linear_svc(sets):
    churn, downgrade = map(score_all_users, fit_models(sets, "linear_svc"))
    assert holdout_roc_auc(churn) >= 0.55
    for scores in (churn, downgrade):
        train = scores[scores.split == "train"]
        hinge_loss = np.maximum(0, 1 - (2 * train.label - 1) * train.score).mean()
        assert hinge_loss <= 0.05 + 2 * train.label.mean()
        assert (scores.prediction == (scores.score > 0)).all()


@pytest.mark.parametrize(
    "trained_on", ["split = 'train'", "label = 1", "label = 0", "false"]
)
def test_naive_bayes_matches_reference_log_odds(sets, trained_on):
    df = sets[0].rows.withColumn("trained_on", F.expr(trained_on))
    pdf = df.toPandas().set_index("user_id")
    vectors = np.array([vector.toArray() for vector in pdf.features])
    assert vectors.min() < 0
    train_mask = pdf.trained_on.to_numpy()
    expected = brute_force.naive_bayes_log_odds(
        vectors[train_mask], pdf.label[train_mask], vectors
    )

    model = classifiers.fit(classifiers.naive_bayes(), df.where("trained_on"))
    scores = (
        classifiers.score(model, df).drop("features").toPandas().set_index("user_id")
    )
    assert scores.score[pdf.index].to_numpy() == pytest.approx(expected)
    assert (scores.prediction == (scores.score > 0)).all()


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize(
    "algorithm", sorted(classifiers.ALGORITHMS.keys() - {"naive_bayes"})
)
def test_model_trained_on_single_class_predicts_that_class(sets, algorithm, label):
    df = sets[0].rows
    model = classifiers.fit(
        classifiers.ALGORITHMS[algorithm](), df.where(f"label = {label}")
    )
    assert classifiers.score(model, df).select("prediction").distinct().collect() == [
        (label,)
    ]


def test_model_is_independent_of_holdout_labels_and_row_order(users, sets):
    churn = F.col("churn")
    flipped_label = F.when(draws.three_way_split() == "train", churn).otherwise(
        1 - churn
    )
    _, flipped_sets = build_training_sets(
        users.withColumn("churn", flipped_label).repartition(5)
    )
    original_scores, flipped_scores = (
        score_all_users(fit_models(s[:1], "random_forest")[0])
        for s in (sets, flipped_sets)
    )
    assert (original_scores.label != flipped_scores.label).any()
    assert original_scores.drop(columns="label").equals(
        flipped_scores.drop(columns="label")
    )


def test_feature_importances_are_ranked_and_normalized(boosted):
    importances = selection.build_importance_table(boosted).collect()
    for fit in boosted:
        rows = sorted(
            (row for row in importances if row.target == fit.data.target),
            key=lambda r: r.rank,
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.feature))
        assert sorted((row.idx, row.feature) for row in rows) == list(
            enumerate(fit.data.features)
        )
        assert sum(row.score for row in rows) == pytest.approx(1)
        assert rows[0].feature in MEASURES


def test_learning_curve_ends_at_full_model_loss(boosted):
    curve = collect_by_key(diagnostics.learning_curve(boosted), "target", "trees")
    for fit in boosted:
        points = [curve[fit.data.target, num_trees] for num_trees in range(1, 21)]
        scores = score_all_users(fit)
        loss = -np.log(scores.score.where(scores.label == 1, 1 - scores.score))
        for split in ("train", "validation"):
            assert points[-1][f"{split}_loss"] == pytest.approx(
                loss[scores.split == split].mean()
            )
        assert points[19].train_loss < points[9].train_loss < points[0].train_loss
        assert [p for p in points if p.best] == [
            min(points, key=lambda p: p.validation_loss)
        ]


def build_risk_model(encoder, fits, **model_overrides) -> RiskModel:
    models = {fit.data.target: fit.model for fit in fits} | model_overrides
    selected_fits = [
        replace(f, model=models[f.data.target], settings=TreeSettings()) for f in fits
    ]
    return RiskModel.of(encoder, selected_fits)


def test_promotes_only_strictly_better_model(users, encoder_and_sets, boosted):
    constant_model = classifiers.fit(
        classifiers.boosted_trees(), boosted[0].data.rows.where("label = 0")
    )
    champion = build_risk_model(encoder_and_sets[0], boosted, churn=constant_model)
    challenger = build_risk_model(encoder_and_sets[0], boosted)
    comparison = promotion.compare_for_promotion(champion, challenger, users)
    decisions = collect_by_key(comparison.decisions, "target")
    assert (decisions["churn"].promoted, decisions["downgrade"].promoted) == (
        True,
        False,
    )
    assert comparison.winners.scorers["churn"] is challenger.scorers["churn"]
    assert comparison.winners.scorers["downgrade"] is champion.scorers["downgrade"]


def test_rescoring_uses_models_selected_by_promotion(spark, planted_dir, tmp_path):
    report = modelling.retrain_and_promote(spark, planted_dir, str(tmp_path)).toPandas()
    rescored = modelling.rescore_current_users(
        spark, planted_dir, str(tmp_path)
    ).toPandas()
    for target, rows in report.groupby("target"):
        holdout = rows[rows.split == "validation"]
        model_scores = holdout.old_score, holdout.new_score
        pr_aucs = [brute_force.pr_auc(holdout.label, scores) for scores in model_scores]
        (decision,) = set(zip(rows.old_area_pr, rows.new_area_pr, rows.promoted))
        assert decision == pytest.approx((*pr_aucs, pr_aucs[1] > pr_aucs[0]))
        joined = rows.merge(rescored, on="user_id")
        assert len(joined) == len(rescored)
        assert joined[f"{target}_score"].equals(
            joined.new_score.where(joined.promoted, joined.old_score)
        )


def test_risk_explanations_perturb_one_measure_at_a_time(
    users, encoder_and_sets, boosted
):
    scorer = build_risk_model(encoder_and_sets[0], boosted).scorers["churn"]
    explanations = explain_risk_scores(scorer, users).toPandas()
    users_pdf = users.toPandas()
    original_scores = collect_by_key(scorer.score(users), "user_id")
    assert len(explanations) == 6 * (users_pdf.churn == 0).sum()
    for measure, rows in explanations.groupby("measure"):
        median = float(np.quantile(users_pdf[measure], 0.5, method="inverted_cdf"))
        perturbed_scores = collect_by_key(
            scorer.score(users.withColumn(measure, F.lit(median))), "user_id"
        )
        assert (rows.typical == median).all()
        assert list(rows.effect) == [
            original_scores[user_id].score - perturbed_scores[user_id].score
            for user_id in rows.user_id
        ]
    ranked = explanations.sort_values(
        ["user_id", "effect", "measure"], ascending=[True, False, True]
    )
    assert list(ranked["rank"]) == [1, 2, 3, 4, 5, 6] * (len(explanations) // 6)


def test_risk_model_save_and_load_preserves_scores(
    spark, users, encoder_and_sets, boosted, tmp_path
):
    constant_model = classifiers.fit(
        classifiers.boosted_trees(), boosted[1].data.rows.where("label = 0")
    )
    build_risk_model(encoder_and_sets[0], boosted, downgrade=constant_model).save(
        spark, str(tmp_path)
    )
    scores = collect_by_key(
        RiskModel.load(spark, str(tmp_path)).score(users), "user_id"
    )
    for before in score_all_users(boosted[0]).itertuples():
        after = scores[before.user_id]
        assert (after.churn_score, after.downgrade_score) == (before.score, 0.0)


def test_risk_ranking_includes_all_non_churned_users(spark, planted_dir):
    current_users = query_duckdb(planted_dir, modelling_sql.CURRENT_USERS).to_pandas()
    ranked = modelling.score_current_users(spark, planted_dir).toPandas()
    joined = ranked.merge(
        current_users, on=["user_id", "events"], validate="one_to_one"
    )
    assert len(joined) == len(ranked) == len(current_users)
    sorted_by_risk = ranked.sort_values(
        ["churn_score", "user_id"], ascending=[False, True]
    )
    assert list(sorted_by_risk.risk_rank) == list(range(1, len(ranked) + 1))
    assert all(ranked[f"{target}_score"].between(0, 1).all() for target in TARGETS)
    assert brute_force.roc_auc(joined.downgrade, joined.downgrade_score) >= 0.65


@pytest.mark.parametrize("folder", ["planted_dir", "awkward_dir"])
def test_odds_coefficients_minimize_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    measures = (
        compute_user_measures(read_member_events(spark, data_dir))
        .toPandas()
        .assign(intercept=1)
    )
    terms = collect_by_key(modelling.churn_odds_coefficients(spark, data_dir), "term")
    design_matrix = measures[list(terms)].to_numpy(float)
    labels = measures.churn.to_numpy()
    loss = brute_force.log_loss(
        design_matrix, labels, [row.coefficient for row in terms.values()]
    )
    assert terms["intercept"][2:] == pytest.approx((loss, len(labels), labels.sum()))
    assert loss <= brute_force.min_log_loss(design_matrix, labels) + 1e-4


def test_odds_coefficients_are_finite_without_churned_users(users):
    terms = diagnostics.log_odds_coefficients(users.where("churn = 0")).toPandas()
    assert np.isfinite(terms.coefficient).all()
    assert (terms.log_loss < 1e-4).all()


def test_backtest_does_not_leak_future_events(spark, planted_dir):
    events = read_member_events(spark, planted_dir)
    is_historical = F.col("ts") <= events.agg(F.max("ts")).first()[0] - 14 * DAY_MS
    active_at_cutoff = collect_by_key(
        compute_user_measures(events.where(is_historical)).where("churn = 0"), "user_id"
    )
    churned_after_cutoff = collect_by_key(
        compute_user_measures(events.where(~is_historical)).where("churn = 1"),
        "user_id",
    )

    result = collect_by_key(forecast.backtest(events), "user_id")
    assert result.keys() == active_at_cutoff.keys()
    for user_id, row in result.items():
        assert row[1:8] == pytest.approx(
            (*active_at_cutoff[user_id][1:7], int(user_id in churned_after_cutoff))
        )
    labels, scores = zip(*[(row.label, row.score) for row in result.values()])
    assert brute_force.roc_auc(labels, scores) >= 0.6

    modified_events = events.withColumn(
        "page", F.when(is_historical, F.col("page")).otherwise(CANCELLATION)
    )
    modified_result = collect_by_key(forecast.backtest(modified_events), "user_id")
    assert [modified_result[user_id].score for user_id in result] == pytest.approx(
        scores
    )
