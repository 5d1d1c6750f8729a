"""Data quality checks: count failures in a single pass over a table, or list the failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.functions.sphere import LATITUDE_RANGE, LONGITUDE_RANGE


@dataclass(frozen=True, eq=False)
class Check:
    """A row-level check. ``number`` or ``text`` names the column holding the invalid value."""

    name: str
    fails: Column
    number: str | None = None
    text: str | None = None


def check_not_null(column: str) -> Check:
    """Build a check that the column is not null."""
    return Check(f"{column}_not_null", F.col(column).isNull())


def check_range(column: str, min_value: float, max_value: float) -> Check:
    """Build a check that the column is within an inclusive range. Nulls pass."""
    return Check(
        f"{column}_range", ~F.col(column).between(min_value, max_value), number=column
    )


def check_accepted_values(column: str, values: Sequence[str]) -> Check:
    """Build a check that the column exactly matches one of ``values``. Nulls pass."""
    return Check(f"{column}_accepted", ~F.col(column).isin(*values), text=column)


def check_coordinates() -> Check:
    """Build a check that latitude and longitude are both in range. Nulls pass."""
    lat_check = check_range("latitude", *LATITUDE_RANGE)
    lon_check = check_range("longitude", *LONGITUDE_RANGE)
    return Check("coordinates_valid", lat_check.fails | lon_check.fails)


def count_failures(
    df: DataFrame, checks: Sequence[Check], unique: str | None = None
) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``failures``, even for an empty table.

    ``unique`` adds a uniqueness check that counts that column's duplicated values in the same pass.
    """
    failure_counts = {check.name: F.count_if(check.fails) for check in checks}
    row_count = F.count("*")
    if unique:
        per_value_counts = (count.alias(name) for name, count in failure_counts.items())
        df = df.groupBy(unique).agg(row_count.alias("_copies"), *per_value_counts)
        row_count = or_zero(F.sum("_copies"))
        failure_counts = {name: or_zero(F.sum(name)) for name in failure_counts}
        failure_counts[f"{unique}_unique"] = F.count_if(
            F.col(unique).isNotNull() & (F.col("_copies") > 1)
        )
    totals_df = df.agg(
        row_count.alias("rows_checked"),
        *(n.alias(name) for name, n in failure_counts.items()),
    )
    return totals_df.unpivot(
        "rows_checked", list(failure_counts), "check_name", "failures"
    )


def find_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with ``check_name``, ``bad_number`` and ``bad_text``."""

    def build_failure(check: Check) -> Column:
        number, text = (
            F.col(name) if name else F.lit(None) for name in (check.number, check.text)
        )
        details = F.struct(
            F.lit(check.name).alias("check_name"),
            number.cast("double").alias("bad_number"),
            text.cast("string").alias("bad_text"),
        )
        return F.when(check.fails, details)

    invalid_df = df.filter(reduce(or_, (check.fails for check in checks)))
    failures_df = invalid_df.withColumn(
        "_finding", F.explode(F.array(*map(build_failure, checks)))
    )
    return failures_df.filter(F.col("_finding").isNotNull()).select(
        *df.columns, "_finding.*"
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, each with its ``row_count``."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)
