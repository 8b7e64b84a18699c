"""Headed CSV files: exact text fields, types inferred from the text, and typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from .csv_feed import field_value

WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
BOOLEAN = r"^(?i:true|false)$"


def _has_line_breaks(spark: SparkSession, paths) -> bool:
    """Whether a quoted field goes on in the next line: some line then has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return bool(spark.read.text(paths).where(quotes % 2 == 1).take(1))


def read_text_fields(spark: SparkSession, paths) -> DataFrame:
    """All fields as text, missing ones null, others with their exact blanks and line breaks.

    Each file starts with the header.  Files are split across tasks; only
    where a quoted field holds a line break is each file read as a whole,
    as a task that starts in its middle couldn't tell rows from fields.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("multiLine", _has_line_breaks(spark, paths)).csv(paths))
    return raw.select(*[field_value(F.col(f"`{c}`")).alias(c) for c in raw.columns])


def infer_types(fields: DataFrame) -> DataFrame:
    """Type and counts of each text column: position, column_name, column_type, n_rows, n_missing.

    bigint if all values are whole numbers of 64 bits, else double if all are
    numbers, else boolean, else string; double without any value.  All
    columns are judged in one pass by counts that add up over partitions.
    """
    tests: list[Column] = []
    for i, name in enumerate(fields.columns):
        c = F.col(f"`{name}`")
        for test, holds in {"n": c.isNotNull(), "whole": c.rlike(WHOLE) & c.try_cast("bigint").isNotNull(),
                            "number": c.rlike(NUMBER), "boolean": c.rlike(BOOLEAN)}.items():
            tests.append(F.count(F.when(holds, 1)).alias(f"{test}_{i}"))
    counts = fields.agg(F.count(F.lit(1)).alias("n_rows"), *tests)

    def judged(i: int, name: str) -> Column:
        n = F.col(f"n_{i}")
        kind = (F.when(n == 0, "double").when(F.col(f"whole_{i}") == n, "bigint").when(F.col(f"number_{i}") == n, "double")
                .when(F.col(f"boolean_{i}") == n, "boolean").otherwise("string"))
        return F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), kind.alias("column_type"), "n_rows", (F.col("n_rows") - n).alias("n_missing"))

    return counts.select(F.inline(F.array(*[judged(i, name) for i, name in enumerate(fields.columns)])))


def with_types(fields: DataFrame, types: dict[str, str]) -> DataFrame:
    return fields.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in fields.columns])


def read_csv_files(spark: SparkSession, paths, schema: str | StructType | None = None) -> DataFrame:
    """Headed CSV files as text fields, missing tokens nulled, then typed.

    Reading as strings first keeps one stray token from turning a numeric
    column into text; ``schema`` (a DDL string or a StructType) then casts
    each column, so a NaN field also reads as missing.
    """
    fields = read_text_fields(spark, paths)
    if schema is None:
        return fields
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return fields.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
