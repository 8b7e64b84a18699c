"""Month indexes: month 1 is January 2021, counted on without gaps."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .columns import as_column

FIRST_YEAR = 2021


def month_end(month: str | Column, without_zone: bool = True) -> Column:
    """First instant of the calendar month after the given month index.

    ``without_zone`` gives a TIMESTAMP_NTZ wall-clock value (load times stored
    without a zone are UTC); otherwise a TIMESTAMP at that UTC instant.
    """
    m = as_column(month).cast("bigint")
    year = (F.lit(FIRST_YEAR) + F.floor(m / 12)).cast("int")
    mon = (F.pmod(m, F.lit(12)) + 1).cast("int")
    sec = F.lit(0).cast("decimal(16,6)")
    if without_zone:
        return F.make_timestamp_ntz(year, mon, F.lit(1), F.lit(0), F.lit(0), sec)
    return F.make_timestamp(year, mon, F.lit(1), F.lit(0), F.lit(0), sec, F.lit("UTC"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in days, as a double; both of the same timestamp type."""
    micros = F.timestamp_diff("MICROSECOND", as_column(earlier), as_column(later))
    return micros.cast("double") / F.lit(86400.0 * 1e6)


def lag_days(df_schema, ts_col: str, month_col: str) -> Column:
    """Days from the end of the row's month to its load time."""
    from pyspark.sql.types import TimestampNTZType
    ntz = isinstance(df_schema[ts_col].dataType, TimestampNTZType)
    return days_between(F.col(ts_col), month_end(F.col(month_col), without_zone=ntz))
