"""Column expressions for reading a run's Spark settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    lit,
    lower,
    position,
    regexp_extract,
    trim,
    try_element_at,
    when,
)


def setting_value(settings: Column | str, name: Column | str) -> Column:
    """Return the value of the last entry for a setting, or null if it is not set."""
    entries = F.filter(settings, lambda entry: entry["setting"] == name)
    return try_element_at(entries, lit(-1))["setting_value"]


def parse_memory_bytes(size: Column) -> Column:
    """Parse a memory size such as ``8g`` or ``512mb`` into bytes, or null if invalid. The default unit is MiB."""
    number, unit = (
        regexp_extract(lower(trim(size)), r"^([0-9]+)([kmgtp]b?|b)?$", group)
        for group in (1, 2)
    )
    exponent = when(unit == "", 2).otherwise(position(left(unit, lit(1)), lit("kmgtp")))
    return number.try_cast("double") * F.pow(lit(1024), exponent)
