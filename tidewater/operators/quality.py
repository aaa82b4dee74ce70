"""Data quality checks. A check returns offending rows and passes when it returns none.

Summaries compute every rule in a single aggregation pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


class GateClosed(RuntimeError):
    """A pre-build check found rows, so the build must not run."""


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: NULL count and whether it is zero (one scan)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot([], columns, "column_name", "null_rows")
    return long.select("column_name", F.col("null_rows").cast("bigint"),
                       (F.col("null_rows") == 0).alias("passed"))


def repeated_keys(df: DataFrame, keys: list[str], count_col: str = "occurrences") -> DataFrame:
    """Non-NULL keys that occur more than once, with their row count."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            nulls_fail: bool = True) -> DataFrame:
    """Child rows whose key has no parent; NULL keys fail only when ``nulls_fail``."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    missing = child.join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti")
    return missing if nulls_fail else missing.where(F.col(child_col).isNotNull())


def not_accepted(df: DataFrame, col: str, accepted: list[str], count_col: str = "rows") -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact comparison) with their row counts."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(accepted))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def rule_summary(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """Row count and violations per rule with OK or WARNING, from one aggregation."""
    names = list(violations)
    agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                 *[F.count_if(F.coalesce(v, F.lit(False))).alias(n) for n, v in violations.items()])
    long = agg.unpivot(["row_count"], names, "rule", "violations")
    return long.select("rule", F.col("row_count").cast("bigint"), F.col("violations").cast("bigint"),
                       F.when(F.col("violations") == 0, "OK").otherwise("WARNING").alias("status"))


def with_reasons(df: DataFrame, rules: list[tuple[str, Column]], col: str = "reasons") -> DataFrame:
    """Add an array of the names of the rules each row breaks, in rule order."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return df.withColumn(col, F.array_compact(F.array(*flags)))


def split_quarantine(df: DataFrame, rules: list[tuple[str, Column]],
                     col: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Valid rows (no reason) and quarantined rows (with all their reasons)."""
    tagged = with_reasons(df, rules, col)
    valid = tagged.where(F.size(col) == 0).drop(col)
    faulty = tagged.where(F.size(col) > 0)
    return valid, faulty


def schema_matches(df: DataFrame, expected: StructType) -> bool:
    """True when names and types are exactly ``expected``, in order (nullability ignored)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return got == want


def multiset_difference_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``differences``: rows of either side missing from the other (with repeats)."""
    left = a.exceptAll(b).select(F.lit(1).alias("_d"))
    right = b.exceptAll(a).select(F.lit(1).alias("_d"))
    return left.unionByName(right).agg(F.count(F.lit(1)).alias("differences"))


def gate(check_rows: DataFrame, message: str) -> None:
    """Raise ``GateClosed`` when the check returned any row."""
    if not check_rows.isEmpty():
        raise GateClosed(message)
