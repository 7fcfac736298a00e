"""Enrich events with calendar fields, device, state and user labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.domain import TARGETS
from churnlab.functions import devices, places, times
from churnlab.operators import labels


def enrich_for_modelling(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add calendar fields, labels and the models' device and state fields, keeping all columns."""
    local_ms = times.to_local_ms(F.col("ts"), zone)
    labelled = labels.with_labels(events, events).withColumn(
        "os_token", devices.os_token(devices.extract_platform(F.col("user_agent")))
    )
    return labelled.select(
        *events.columns,
        times.to_date(local_ms).alias("event_date"),
        times.year_month(local_ms).alias("year_month"),
        times.hour_of_day(local_ms).alias("event_hour"),
        F.dayofmonth(times.to_date(local_ms)).alias("day_of_month"),
        times.weekday_number(local_ms).alias("week_day"),
        devices.lookup_os_family(F.col("os_token")).alias("os_family"),
        devices.lookup_os_version(F.col("os_token")).alias("os_version"),
        places.extract_state(F.col("location")).alias("state"),
        *TARGETS,
        labels.end_level(),
    )


def enrich_for_exploration(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add readable times, device, state and labels, dropping user names and unparsed strings."""
    local_ms = times.to_local_ms(F.col("ts"), zone)
    parsed = events.withColumns(
        {
            "platform": devices.extract_platform(F.col("user_agent")),
            "state": places.last_field(F.col("location")),
        }
    )
    return labels.with_labels(parsed, events).select(
        *["event_id", "user_id", "page", "level", "gender", "artist", "song", "length"],
        times.to_timestamp(F.col("ts")).alias("act_time"),
        times.to_timestamp(F.col("registration")).alias("regis_time"),
        times.to_date(local_ms).alias("act_date"),
        times.year_month(local_ms).alias("act_year_month"),
        times.hour_of_day(local_ms).alias("act_hour"),
        times.weekday_name(local_ms).alias("act_weekday"),
        times.weekday_abbr(local_ms).alias("act_weekday_abbr"),
        devices.classify_os_family(F.col("platform")).alias("os_family"),
        devices.classify_os_version(F.col("platform")).alias("os_version"),
        "state",
        *TARGETS,
        F.coalesce("chosen_level", "level").alias("end_level"),
    )
