"""Song play counts, listening time and activity over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.domain import PLAY
from churnlab.functions import times
from churnlab.functions.events import listening_hours, on_page
from churnlab.operators.frequencies import (
    count_frequent_values,
    count_derived_values,
    get_top_k,
)

TOP_SONGS = 750

# The approximate ranking may omit a title with up to twice this fraction of all plays.
PLAY_COUNT_ERROR = 1 / 50_000

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def plays(events: DataFrame) -> DataFrame:
    """Filter to song play events."""
    return events.filter(on_page(PLAY))


def count_song_plays(events: DataFrame) -> DataFrame:
    """Count ``plays`` per title, regardless of page or artist."""
    return (
        events.filter(F.col("song").isNotNull())
        .groupBy("song")
        .agg(F.count("*").alias("plays"))
    )


def get_top_songs(events: DataFrame, k: int = TOP_SONGS) -> DataFrame:
    """Rank the ``k`` most played titles, breaking ties by title."""
    return get_top_k(count_song_plays(events), [F.desc("plays"), "song"], k)


def get_approx_top_songs(
    events: DataFrame, k: int = TOP_SONGS, error: float = PLAY_COUNT_ERROR
) -> DataFrame:
    """Approximate :func:`get_top_songs` without shuffling rare titles. ``total_plays`` is exact."""
    titles = events.select("song").dropna()
    total_plays = titles.count()
    counts = count_frequent_values(titles, total_plays, k, error).toDF("song", "plays")
    ranked = get_top_k(counts, [F.desc("plays"), "song"], k)
    return ranked.withColumn("total_plays", F.lit(total_plays).cast("long"))


def compute_session_hours(events: DataFrame) -> DataFrame:
    """Compute play counts and listening hours per user and session."""
    sessions = plays(events).groupBy("user_id", "session_id")
    return sessions.agg(F.count("*").alias("plays"), listening_hours().alias("hours"))


def count_activity_by_time(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Count events per month, date, weekday and hour, with a chronological ``sort_order``."""
    hour_ms = F.col("hour_ms")
    local_ms = times.to_local_ms(F.col("ts"), zone)
    counts = count_derived_values(
        events.select(times.floor_to(local_ms, times.HOUR_MS).alias("hour_ms")),
        sources=["hour_ms"],
        dimensions={
            "month": times.year_month(hour_ms),
            "date": times.format_date(hour_ms),
            "weekday": times.weekday_abbr(hour_ms),
            "hour": times.hour_of_day(hour_ms),
        },
    )
    dimension = F.col("dimension")
    value = F.col("value")
    year = F.regexp_extract(value, r"^-?\d+", 0).try_cast("long")
    sort_order = (
        F.when(dimension == "weekday", F.array_position(F.lit(WEEKDAYS), value))
        .when(dimension == "hour", value.try_cast("int"))
        .otherwise(
            F.row_number().over(Window.partitionBy(dimension).orderBy(year, value))
        )
    )
    return counts.select(
        dimension,
        value,
        sort_order.cast("int").alias("sort_order"),
        F.col("count").alias("events"),
    )
