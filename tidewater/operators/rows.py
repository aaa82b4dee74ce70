"""Row selection: latest or first row per key, top-n per group, neighbour values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.operators.keys import dense_keys


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Runs as a partial plus final aggregation (``max_by`` over a struct), so a hot
    key is pre-reduced on every partition before the shuffle.
    """
    cols = columns or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in cols]))


def first_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    cols = columns or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*cols), ordering).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in cols]))


def top_n_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (ties get different numbers)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def neighbour_values(df: DataFrame, groups: list[str], time_col: str, tie_col: str,
                     value_col: str, prev_col: str = "prev_value",
                     next_col: str = "next_value") -> DataFrame:
    """Previous and next ``value_col`` within each group, in (time, tie) order.

    Equal to ``lag``/``lead`` over a window partitioned by ``groups``, but a
    plain window would sort a whole group (a busy day, even a busy instant) in
    one task. Here the rows take dense keys in (groups, time, tie) order, and
    the range sort behind them splits any hot group or instant across tasks.
    Each row is then sent to its own key, to the next key (as that row's
    previous value) and to the previous key (as its next value); grouping by
    key brings at most three records together. A neighbour from another group
    is discarded.
    """
    keyed = dense_keys(df, [*groups, time_col, tie_col], "_seq", key_type="bigint")
    row = F.struct(*[F.col(c) for c in df.columns])
    side = F.struct(F.struct(*[F.col(g) for g in groups]).alias("g"), F.col(value_col).alias("v"))
    row_type = keyed.select(row.alias("r")).schema["r"].dataType
    side_type = keyed.select(side.alias("s")).schema["s"].dataType
    no_row, no_side = F.lit(None).cast(row_type), F.lit(None).cast(side_type)
    mine = keyed.select("_seq", row.alias("_row"), no_side.alias("_p"), no_side.alias("_n"))
    as_prev = keyed.select((F.col("_seq") + 1).alias("_seq"), no_row.alias("_row"), side.alias("_p"),
                           no_side.alias("_n"))
    as_next = keyed.select((F.col("_seq") - 1).alias("_seq"), no_row.alias("_row"), no_side.alias("_p"),
                           side.alias("_n"))
    records = mine.unionByName(as_prev).unionByName(as_next)
    met = (records.groupBy("_seq")
           .agg(F.max("_row").alias("_row"), F.max("_p").alias("_p"), F.max("_n").alias("_n"))
           .where(F.col("_row").isNotNull()))
    own = F.struct(*[F.col(f"_row.{g}") for g in groups])
    return met.select(
        *[F.col(f"_row.{c}").alias(c) for c in df.columns],
        F.when(F.col("_p.g").eqNullSafe(own), F.col("_p.v")).alias(prev_col),
        F.when(F.col("_n.g").eqNullSafe(own), F.col("_n.v")).alias(next_col))
