"""Champion/challenger evaluation of retrained models against those in production."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import TARGETS
from churnlab.functions import draws
from churnlab.models.metrics import ranking_areas
from churnlab.models.risk import RiskModel
from churnlab.operators.joins import union_all
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import create_local_df

_DECISIONS_SCHEMA = (
    "target string, old_area_pr double, new_area_pr double, promoted boolean"
)


@dataclass(frozen=True)
class PromotionResult:
    """User ``scores`` from both models, with promotion ``decisions`` and ``winners`` per target."""

    scores: DataFrame
    decisions: DataFrame
    winners: RiskModel


def compare_for_promotion(
    champion: RiskModel, challenger: RiskModel, users: DataFrame
) -> PromotionResult:
    """Compare the PR AUC of two models on the same validation users.

    The challenger is promoted for a target only if it is strictly better. Split assignment is
    deterministic per user, so neither model was trained on a validation user.
    """

    def score_with_both_models(target: str) -> DataFrame:
        scored = champion.scorers[target].score(users, "old_score")
        return (
            challenger.scorers[target]
            .score(scored, "new_score")
            .select(
                F.lit(target).alias("target"),
                "user_id",
                F.col(target).alias("label"),
                draws.three_way_split().alias("split"),
                "old_score",
                "new_score",
            )
        )

    scores = materialize(
        union_all([score_with_both_models(target) for target in TARGETS])
    )
    validation_scores = scores.filter(F.col("split") == draws.VALIDATION).unpivot(
        ["target", "label"], ["old_score", "new_score"], "model", "score"
    )
    auc_rows = ranking_areas(validation_scores, ["target", "model"]).collect()
    pr_aucs = {(row.target, row.model): row.score_pr for row in auc_rows}

    decisions, winners = [], {}
    for target in TARGETS:
        old_auc, new_auc = (
            pr_aucs.get((target, model), 0.0) for model in ("old_score", "new_score")
        )
        decisions.append(
            dict(
                target=target,
                old_area_pr=old_auc,
                new_area_pr=new_auc,
                promoted=new_auc > old_auc,
            )
        )
        winners[target] = (challenger if new_auc > old_auc else champion).scorers[
            target
        ]
    decisions_df = create_local_df(users.sparkSession, decisions, _DECISIONS_SCHEMA)
    return PromotionResult(scores, decisions_df, RiskModel(winners))
