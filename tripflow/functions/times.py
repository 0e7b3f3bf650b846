"""Column expressions for wall-clock times and epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, substring_index


def format_wall_clock(timestamp_col: str) -> Column:
    """Format a wall-clock time as ``2024-03-09 17:05:00``, without fractional seconds.

    Avoids ``date_format``, which applies the session time zone and shifts times in a daylight-saving gap.
    """
    return substring_index(col(timestamp_col).cast("string"), ".", 1)


def floor_ms(epoch_ms_col: str, interval_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_ms``, the start of their time bucket."""
    return col(epoch_ms_col) - pmod(col(epoch_ms_col), lit(interval_ms))
