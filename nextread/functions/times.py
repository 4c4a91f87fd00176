"""Parsing and bucketing of time columns, passed by name. Always uses UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

# Epochs strictly above this are milliseconds; all others are seconds.
EPOCH_MILLIS_THRESHOLD = 10**12
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def floor_div(dividend: str, divisor: int) -> Column:
    """Divide a SQL expression by an integer, rounding toward negative infinity."""
    return F.expr(f"({dividend} - pmod({dividend}, {divisor})) div {divisor}")


def epoch_to_timestamp(col_name: str, clamp: bool = False) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp with second precision.

    Values outside the years 1 to 9999 become null or, with ``clamp``, are clamped to that range.
    """
    epoch = f"try_cast({col_name} AS BIGINT)"
    seconds = f"if({epoch} > {EPOCH_MILLIS_THRESHOLD}, {epoch} div 1000, {epoch})"
    underflow_value, overflow_value = (
        (FIRST_SECOND, LAST_SECOND) if clamp else ("NULL", "NULL")
    )
    return F.expr(f"""timestamp_seconds(
        CASE WHEN {seconds} < {FIRST_SECOND} THEN {underflow_value} WHEN {seconds} > {LAST_SECOND} THEN {overflow_value}
             ELSE {seconds} END)""")


def as_utc_timestamp(field: StructField) -> Column:
    """Cast a column to a timestamp, interpreting DATE and TIMESTAMP_NTZ values as UTC."""
    if isinstance(field.dataType, (TimestampNTZType, DateType)):
        epoch_micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({field.name} AS TIMESTAMP_NTZ))"
        return F.timestamp_micros(F.expr(epoch_micros))
    return F.expr(f"try_cast({field.name} AS TIMESTAMP)")


def parse_order_time(field: StructField, clamp: bool = False) -> Column:
    """Parse the order time from an epoch, date or timestamp column, truncated to seconds."""
    if isinstance(field.dataType, (TimestampType, TimestampNTZType, DateType)):
        return F.timestamp_seconds(F.unix_seconds(as_utc_timestamp(field)))
    return epoch_to_timestamp(field.name, clamp)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def is_in_time_range(
    col_name: str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether a timestamp is in ``[start, end)``. Nulls are treated as earlier than any start."""
    start_filter = (
        F.lit(True) if start is None else F.col(col_name) >= timestamp_literal(start)
    )
    return (
        start_filter
        if end is None
        else start_filter
        & (F.isnull(col_name) | (F.col(col_name) < timestamp_literal(end)))
    )


def utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(f"unix_seconds({col_name})", SECONDS_PER_DAY).cast("int")
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        floor_div(f"unix_seconds({col_name})", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
