"""Parse the state from locations such as ``Town, ST`` or ``Town-Town, ST-ST``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_state(location: Column) -> Column:
    """Extract the state for models: the second comma-separated field, or null if there is none."""
    return F.trim(F.get(F.split(location, ",", 3), 1))


def last_field(location: Column) -> Column:
    """Extract the state for reports: the text after the last comma, or else the whole string."""
    return F.trim(F.substring_index(location, ",", -1))
