"""Surrogate keys.

Dense keys (1, 2, 3, ... in a sort order) are assigned without a global
``row_number``, which would move every row into one task. The rows are sorted
once (range-partitioned, so partition i holds smaller keys than partition
i + 1), tagged with ``monotonically_increasing_id`` (partition index in the
upper bits, position in the lower 33 bits) and checkpointed so the tags are
stable. A table with one row per partition gives each partition its offset;
that table is as small as the partition count, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def dense_keys(df: DataFrame, order: list[Column | str], key_col: str = "key",
               start: int = 1, key_type: str = "int") -> DataFrame:
    """Add ``key_col`` numbering the rows ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order over the rows for the keys to be
    reproducible. Ties get distinct, arbitrary numbers.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_kid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_kid"), _POSITION_BITS)
    sizes = tagged.groupBy(part.alias("_kpart")).agg(F.count(F.lit(1)).alias("_kn"))
    offsets = sizes.select(
        "_kpart",
        (F.sum("_kn").over(Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_koff"))
    keyed = tagged.join(F.broadcast(offsets), part == F.col("_kpart"))
    key = (F.lit(start) + F.coalesce(F.col("_koff"), F.lit(0))
           + F.col("_kid").bitwiseAND(F.lit(_POSITION_MASK)))
    return keyed.select(key.cast(key_type).alias(key_col), *[F.col(c) for c in df.columns])


def extend_keys(existing: DataFrame, candidates: DataFrame, id_col: str,
                key_col: str = "key", key_type: str = "bigint") -> DataFrame:
    """Keys for ids not yet keyed, continuing above the current maximum in id order.

    Existing ids keep their keys; the result holds existing and new rows.
    """
    new_ids = (candidates.select(id_col).where(F.col(id_col).isNotNull()).distinct()
               .join(existing.select(id_col), id_col, "left_anti"))
    current_max = existing.agg(F.max(key_col)).first()[0] or 0
    fresh = dense_keys(new_ids, [id_col], key_col, start=int(current_max) + 1, key_type=key_type)
    return existing.select(id_col, key_col).unionByName(fresh.select(id_col, key_col))


def numbered_within(df: DataFrame, groups: list[str], order: list[Column | str],
                    col: str = "row_no") -> DataFrame:
    """Number the rows 1, 2, 3, ... within each group in ``order``.

    Equal to ``row_number`` over a window partitioned by ``groups``, but a
    large group is not moved into one task: the rows take dense keys in the
    order (groups, then ``order``), where the range sort splits a hot group
    across partitions, and each group's first key, a partially aggregated
    minimum, is subtracted. NULL group values form a group of their own.
    """
    keyed = dense_keys(df, [*groups, *order], "_seq", key_type="bigint")
    starts = keyed.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(F.min("_seq").alias("_start"))
    cond = None
    for g in groups:
        eq = keyed[g].eqNullSafe(starts[f"_g_{g}"])
        cond = eq if cond is None else (cond & eq)
    joined = keyed.join(starts, cond)
    return joined.select(*[keyed[c] for c in df.columns],
                         (F.col("_seq") - F.col("_start") + 1).cast("int").alias(col))
