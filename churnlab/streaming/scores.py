"""Incremental churn scoring over the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from churnlab.domain import ACTION_PAGES
from churnlab.functions.events import is_logged_in
from churnlab.incremental.summary_store import SummaryStore, user_view
from churnlab.models import classifiers
from churnlab.models.features import with_measure_vector
from churnlab.models.training_sets import TrainingSet
from churnlab.operators.joins import Lookup
from churnlab.sources.schemas import build_schema
from churnlab.sources.scratch import materialize
from churnlab.sources.versioned import NO_VERSION, VersionedFolder, VersionedTable
from churnlab.streaming.sinks import create_checkpointed_writer

_SCHEMA = build_schema(
    user_id=StringType(),
    hours=DoubleType(),
    **{action: LongType() for action in ACTION_PAGES},
    tenure_days=DoubleType(),
    cancelled=IntegerType(),
    churn_score=DoubleType(),
)


class StreamingChurnScores:
    """Maintains a saved model, running user aggregates, and scores for users seen in the stream.

    The aggregates are kept in a :class:`SummaryStore` rather than in streaming state, so they can
    be bootstrapped from historical data of any size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._users = SummaryStore(spark, path)
        self._model = VersionedFolder(spark, f"{path}/model")
        self._scores = VersionedTable(
            spark, f"{path}/scores", _SCHEMA, keys=("user_id",)
        )

    def prepare(self, log: DataFrame) -> None:
        """Backfill user aggregates from the historical log and fit the model, unless one exists."""
        if self._model.version() != NO_VERSION:
            return
        self._users.apply(log, "history")
        data = TrainingSet.of(
            with_measure_vector(user_view(self._users.table.read())), "churn"
        )
        with self._model.writing() as folder:
            classifiers.save(
                classifiers.fit(classifiers.boosted_trees(), data.rows), folder
            )

    def start(self, log: DataFrame, every: str | None = None) -> StreamingQuery:
        """Aggregate each micro-batch's new events and rescore all users in the batch."""
        model = classifiers.load(self._model.latest())

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            events = self._users.apply(materialize(batch_df), f"batch {batch_id}")
            affected_users = events.filter(is_logged_in()).select("user_id").distinct()
            features_df = with_measure_vector(
                user_view(self._users.of(Lookup(affected_users)))
            )
            scores = classifiers.score(model, features_df).withColumnsRenamed(
                {"churn": "cancelled", "score": "churn_score"}
            )
            self._scores.upsert(scores, batch_id)

        writer = create_checkpointed_writer(
            log.select(*self._users.ledger.columns), self._path, every
        )
        return writer.foreachBatch(process_batch).start()

    def read(self) -> DataFrame:
        return self._scores.read()
