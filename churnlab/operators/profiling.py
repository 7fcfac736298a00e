"""Event log profiling: value frequencies, cardinalities and parsing of raw strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import PLAY
from churnlab.functions import devices, places, times
from churnlab.functions.events import is_logged_in, on_page
from churnlab.operators.frequencies import (
    as_dimensions,
    count_values,
    unpivot_dimensions,
    get_top_k,
    with_shares,
)
from churnlab.operators.joins import join_lookup
from churnlab.operators.ordered import RangePartitionedWindow
from churnlab.sources.scratch import materialize

# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def get_earliest_events(log: DataFrame, k: int) -> DataFrame:
    """Rank the earliest ``k`` events. Scan ``ts`` first for a cutoff that prunes the wide scan."""
    cutoff = log.select("ts").orderBy("ts").limit(k).agg(F.max("ts")).first()[0]
    return get_top_k(log.filter(F.col("ts") <= F.lit(cutoff)), ["ts", "event_id"], k)


def audit_cleaning(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value of ``columns`` before and after dropping guest events."""
    unpivoted = unpivot_dimensions(
        log.withColumn("kept", is_logged_in()), as_dimensions(columns), ["kept"]
    )
    return (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy(F.col("dimension").alias("column_name"), "value")
        .agg(F.count("*").alias("rows_before"), F.count_if("kept").alias("rows_after"))
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
    )


def value_counts(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the event count and share of each non-null value of ``columns``."""
    return with_shares(count_values(log, as_dimensions(columns)), ["dimension"]).select(
        F.col("dimension").alias("column_name"),
        "value",
        F.col("count").alias("events"),
        "share",
    )


def rank_rarest_values(events: DataFrame) -> DataFrame:
    """Rank platforms, locations, states and genders by ascending frequency, including nulls."""
    dimensions = {
        "platform": devices.extract_platform(F.col("user_agent")),
        "state": places.extract_state(F.col("location")),
        **as_dimensions(["location", "gender"]),
    }
    profiles = events.groupBy("user_agent", "location", "gender").count()
    counts = count_values(profiles, dimensions, weight="count", keep_null=True)
    ranked = RangePartitionedWindow(counts, ["dimension"], ["count", "value"]).ranked(
        "rank"
    )
    return ranked.select("dimension", "rank", "value", F.col("count").alias("events"))


def compute_distinct_counts(events: DataFrame) -> DataFrame:
    """Compute exact counts of events, users, sessions, plays and songs."""
    counts = events.agg(
        F.count("*").alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
        F.count_if(on_page(PLAY)).alias("plays"),
        F.count("song").alias("song_rows"),
        F.count_distinct("song").alias("songs"),
    )
    has_null_song = (F.col("song_rows") < F.col("events")).cast("long")
    return counts.withColumn("songs_with_null", F.col("songs") + has_null_song)


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct users, sessions and songs per day, per month and overall.

    Daily HyperLogLog sketches are built in one pass, then merged for longer periods.
    """
    session, song = F.col("session_id"), F.col("song")
    hashed_keys = {
        "users": F.xxhash64("user_id"),
        "sessions": F.when(session.isNotNull(), F.xxhash64("user_id", session)),
        "songs": F.when(song.isNotNull(), F.xxhash64(song)),
    }
    daily_sketches = events.groupBy(
        times.floor_to(F.col("ts"), times.DAY_MS).alias("day")
    ).agg(
        F.count("*").alias("events"),
        *[
            F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in hashed_keys.items()
        ],
    )
    day = F.col("day")
    periods = F.array(
        times.to_date(day).cast("string"), times.year_month(day), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("events").alias("events"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ],
        )
    )


def find_attribute_variants(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each user's distinct values per attribute, with the distinct count as ``variants``."""
    profiles = events.select("user_id", *attributes).distinct()
    counts = count_values(profiles, as_dimensions(attributes), ["user_id"])
    values = materialize(counts.drop("count"))
    multi_valued = (
        values.groupBy("user_id", "dimension").count().filter(F.col("count") > 1)
    )
    return join_lookup(values, multi_valued, ["user_id", "dimension"], "left").select(
        "user_id",
        F.col("dimension").alias("attribute"),
        "value",
        F.coalesce("count", F.lit(1)).alias("variants"),
    )


def parse_os_by_lookup(events: DataFrame) -> DataFrame:
    """Parse each user agent's operating system with the token lookup used by the models."""
    user_agents = _count_user_agents(events).withColumn(
        "os_token", devices.os_token(F.col("platform"))
    )
    return user_agents.select(
        "user_agent",
        "platform",
        "os_token",
        devices.lookup_os_family(F.col("os_token")).alias("os_family"),
        devices.lookup_os_version(F.col("os_token")).alias("os_version"),
        "events",
    )


def parse_os_by_pattern(events: DataFrame) -> DataFrame:
    """Parse each user agent's operating system with the patterns used by the reports."""
    return _count_user_agents(events).select(
        "user_agent",
        "platform",
        devices.classify_os_family(F.col("platform")).alias("os_family"),
        devices.classify_os_version(F.col("platform")).alias("os_version"),
        "events",
    )


def parse_location_states(events: DataFrame) -> DataFrame:
    """Parse each location into ``state`` and ``last_field``, with its event and user counts."""
    location = F.col("location")
    return (
        events.filter(location.isNotNull())
        .groupBy(location)
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .select(
            location,
            places.extract_state(location).alias("state"),
            places.last_field(location).alias("last_field"),
            "events",
            "users",
        )
    )


def _count_user_agents(events: DataFrame) -> DataFrame:
    agent = F.col("user_agent")
    counts = (
        events.filter(agent.isNotNull())
        .groupBy(agent)
        .agg(F.count("*").alias("events"))
    )
    return counts.withColumn("platform", devices.extract_platform(agent))
