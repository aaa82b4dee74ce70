"""Dimensional modelling: calendar and time-of-day dimensions, history versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.functions.dates import (PARTS_OF_DAY, date_key, day_name, iso_weekday,
                                       month_name, part_of_day)


def date_dimension(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, with calendar attributes.

    ``bounds`` holds one row (for example the MIN and MAX of a fact's dates),
    so the calendar is generated on an executor and never passes the driver.
    """
    days = bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("full_date"))
    d = F.col("full_date")
    weekend = F.weekday(d) >= 5
    return days.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"), iso_weekday(d).alias("iso_weekday"),
        day_name(d).alias("day_name"), month_name(d).alias("month_name"),
        weekend.alias("is_weekend"), (~weekend).alias("is_workday"))


def time_dimension(spark: SparkSession, business_start: int = 8, business_end: int = 17) -> DataFrame:
    """24 hours keyed hour + 1, with part of day and a business-hours flag."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.select((F.col("hour") + 1).alias("time_key"), "hour",
                        part_of_day(F.col("hour")).alias("part_of_day"),
                        F.col("hour").between(business_start, business_end).alias("is_business_hours"))


def history_versions(df: DataFrame, key: str, order_col: str, tracked: list[str],
                     valid_from: str = "valid_from", valid_to: str = "valid_to",
                     open_end: dt.date | dt.datetime = dt.date(9999, 12, 31),
                     inclusive: bool = True) -> DataFrame:
    """Collapse a time-ordered change feed into history versions.

    ``df`` must hold at most one row per (key, order value). A row opens a
    version when any tracked column differs from the previous row of the key
    (NULLs compare equal); the first row always opens one. ``valid_to`` is the
    next version's start, minus one day when ``inclusive`` (date ranges), or
    ``open_end`` for the current version. The window per key is bounded by the
    number of distinct order values of that key (days or extracts), not by the
    size of the feed.
    """
    w = Window.partitionBy(key).orderBy(order_col)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else (same & eq)
    first = F.lag(F.lit(1)).over(w).isNull()
    starts = df.withColumn("_opens", first | ~same).where(F.col("_opens")).drop("_opens")
    nxt = F.lead(order_col).over(w)
    end = F.date_sub(nxt, 1) if inclusive else nxt
    open_lit = F.lit(open_end)
    return (starts.withColumn(valid_from, F.col(order_col))
            .withColumn(valid_to, F.coalesce(end, open_lit).cast(
                "date" if inclusive else "timestamp")))


def bind_versions(fact: DataFrame, versions: DataFrame, key: str, at_col: str,
                  valid_from: str = "valid_from", valid_to: str = "valid_to",
                  out_col: str = "version_valid_from") -> DataFrame:
    """Attach to each fact row the ``valid_from`` of the version valid at ``at_col``.

    An equi-join on the key plus a range predicate; rows with no valid version
    keep NULL. Versions per key are bounded (one per change day).
    """
    v = versions.select(F.col(key).alias("_vk"), F.col(valid_from).alias(out_col),
                        F.col(valid_to).alias("_vto"))
    cond = ((F.col(key) == F.col("_vk")) & (F.col(at_col) >= F.col(out_col))
            & (F.col(at_col) <= F.col("_vto")))
    return fact.join(v, cond, "left").drop("_vk", "_vto")


__all__ = ["date_dimension", "time_dimension", "history_versions", "bind_versions", "PARTS_OF_DAY"]
