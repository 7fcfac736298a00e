"""Tests that approximate jobs match exact results within their documented error bounds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.domain import MEASURES
from churnlab.models import metrics
from churnlab.operators import frequencies, listening
from churnlab.plans import exploration, featurizing, past_runs, quality, quality_sql
from churnlab.sources.scratch import materialize
from churnlab.sources.tables import read_member_events, create_local_df
from tests.builders import collect_by_key
from tests.comparison import query_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query_duckdb(data_dir, quality_sql.EXACT_DAILY_DISTINCTS).to_pylist()
    estimates = collect_by_key(
        quality.approx_daily_distincts(spark, data_dir), "period"
    )
    assert len(estimates) == len(exact)
    for expected in exact:
        estimate = estimates[expected["period"]]
        assert estimate.events == expected["events"]
        for name in ("users", "sessions", "songs"):
            assert estimate[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_song_length_box_plot_is_exact_given_approx_quartiles(spark, data_dir):
    lengths = (
        exploration.song_plays(spark, data_dir).select("length").toArrow()[0].to_numpy()
    )
    lengths = lengths[~np.isnan(lengths)]
    box = exploration.approx_song_length_box(spark, data_dir).first()
    for estimate, quantile in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
        assert_near_quantile(lengths, estimate, quantile)
    iqr_margin = 1.5 * (box.q3 - box.q1)
    inliers = lengths[
        (lengths >= box.q1 - iqr_margin) & (lengths <= box.q3 + iqr_margin)
    ]
    assert (box.n, box.minimum, box.maximum) == (
        len(lengths),
        lengths.min(),
        lengths.max(),
    )
    assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
    assert box.outliers == len(lengths) - len(inliers)


def test_scaler_quartiles_are_within_rank_error_bound(spark, data_dir):
    measures = featurizing.user_measures(spark, data_dir).toPandas()
    report = collect_by_key(
        featurizing.approx_scaler_quartiles(spark, data_dir), "feature"
    )
    assert list(report) == list(MEASURES)
    for name, row in report.items():
        values = measures[name].to_numpy(float)
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_near_quantile(values, row.q1, 0.25)
        assert_near_quantile(values, row.q3, 0.75)
        assert row.factor == (1 / (row.q3 - row.q1) if row.q3 > row.q1 else 0)


def assert_top_songs_within(events, k: int, relative_error: float) -> None:
    exact_counts = Counter(events.select("song").dropna().toArrow()[0].to_pylist())
    tolerance = exact_counts.total() * relative_error
    top_songs = sorted(
        listening.get_approx_top_songs(events, k, relative_error).collect()
    )
    assert [row.rank for row in top_songs] == list(
        range(1, min(k, len(exact_counts)) + 1)
    )
    assert top_songs == sorted(top_songs, key=lambda row: (-row.plays, row.song))
    assert {row.total_plays for row in top_songs} == {exact_counts.total()}
    assert all(
        0 <= exact_counts[row.song] - row.plays <= tolerance for row in top_songs
    )
    max_omitted_count = max(
        (
            exact_counts[song]
            for song in exact_counts.keys() - {row.song for row in top_songs}
        ),
        default=0,
    )
    assert (
        max_omitted_count
        <= min(exact_counts[row.song] for row in top_songs) + tolerance
    )


def test_top_songs_are_within_error_bound(spark, data_dir):
    assert_top_songs_within(
        read_member_events(spark, data_dir), 750, listening.PLAY_COUNT_ERROR
    )


def test_top_songs_are_within_error_bound_when_long_tail_is_pruned(spark):
    title = F.floor(F.pow(F.lit(20_000), F.rand(1))).cast("string")
    events = spark.range(0, 45_000, numPartitions=5).select(title.alias("song"))
    assert_top_songs_within(events, 20, 0.005)
    assert (
        frequencies.count_frequent_values(events, 45_000, 20, 0.005).count() == 20 + 200
    )


def test_top_songs_returns_k_rows_when_sample_has_few_titles(spark):
    title = F.when(F.col("id") < 30, F.col("id")).otherwise(-1).cast("string")
    assert_top_songs_within(spark.range(100_000).select(title.alias("song")), 20, 0.05)


def assert_aucs_close(estimates, exact) -> None:
    assert estimates.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimates[key][:3] == expected[:3]
        is_single_class = expected.positives in (0, expected.n)
        assert estimates[key][3:] == pytest.approx(
            expected[3:], abs=0 if is_single_class else 0.01
        )


def test_approx_aucs_are_within_tolerance_for_stored_runs(spark, data_dir):
    assert_aucs_close(
        collect_by_key(past_runs.approx_ranking_areas(spark, data_dir), "run_id"),
        collect_by_key(past_runs.ranking_areas(spark, data_dir), "run_id"),
    )


def test_approx_aucs_are_within_tolerance_across_score_distributions(spark):
    rng = random.Random(11)
    score_transforms = {
        "narrow": lambda signal: 0.5 + signal * 1e-12,
        "heavy tails": lambda signal: signal**15,
        "mostly tied": lambda signal: max(signal, 1.5),
        "constant": lambda signal: 3.0,
        "infinite": lambda signal: float("inf") if signal > 2 else signal,
    }
    labels = [int(rng.random() < 0.4) for _ in range(20_000)]
    rows = [
        {"shape": name, "label": label, "score": transform(rng.gauss(label, 1))}
        for name, transform in score_transforms.items()
        for label in labels
    ]
    scores = materialize(
        create_local_df(spark, rows, "shape string, label int, score double")
    )
    assert_aucs_close(
        collect_by_key(metrics.approx_ranking_areas(scores, ["shape"]), "shape"),
        collect_by_key(metrics.ranking_areas(scores, ["shape"]), "shape"),
    )


def test_handles_empty_input(spark, empty_dir):
    assert quality.approx_daily_distincts(spark, empty_dir).count() == 0
    assert exploration.approx_top_songs(spark, empty_dir).count() == 0
    assert past_runs.approx_ranking_areas(spark, empty_dir).count() == 0
    assert exploration.approx_song_length_box(spark, empty_dir).collect() == [
        (0, *[None] * 7, 0)
    ]
    assert featurizing.approx_scaler_quartiles(spark, empty_dir).collect() == [
        (name, 0, *[None] * 5) for name in MEASURES
    ]
