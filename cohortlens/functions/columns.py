"""Generic column helpers: missing values and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, FloatType


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """NaN is a missing value: turn it into NULL (other values unchanged)."""
    col = as_column(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    col = as_column(c)
    return col.isNull() | F.isnan(col)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns."""
    cols = float_columns(df) if columns is None else list(columns)
    if not cols:
        return df
    return df.withColumns({c: missing_as_null(c) for c in cols})


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator).cast("double"))


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail before any Spark job if the schema lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {missing}")


def fail_if_null(c: str, message: str) -> Column:
    """The column itself, or a runtime error when a row holds NULL."""
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(c))
