"""A stored type 2 customer history into which updates are merged as they come, late ones included.

A version depends on the updates before it, also on those that changed nothing when
they came: after a late update they may. So the cleaned updates are stored beside the
versions. A merge rebuilds the versions of the customers that it touches and replaces
those that differ; all others, and the surrogate keys of all versions that stay, are
left as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators.buckets import BucketTable
from tidewater.operators.dimensional import history_versions
from tidewater.operators.keys import dense_keys
from tidewater.operators.rows import latest_per_key

TRACKED = ["first_name", "last_name", "segment", "city"]
VERSION = ["customer_id", *TRACKED, "valid_from", "valid_to"]
RECEIVED = ["received_at", "update_id"]


def clean_updates(updates: DataFrame) -> DataFrame:
    """One update per customer and effective date, attributes trimmed: the last received."""
    trimmed = updates.dropDuplicates(["update_id"]).select(
        "update_id", "customer_id", "effective_date", "received_at",
        *[F.trim(F.col(c)).alias(c) for c in TRACKED])
    return latest_per_key(trimmed, ["customer_id", "effective_date"], RECEIVED)


def versions_of(cleaned: DataFrame) -> DataFrame:
    """Type 2 versions of cleaned updates; valid_to is inclusive, and 9999-12-31 for the current version."""
    return history_versions(cleaned, "customer_id", "effective_date", TRACKED).select(*VERSION)


class CustomerHistory:
    """Cleaned updates, versions with their keys, and the last merge's changes, below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.updates = BucketTable(spark, f"{path}/updates", ["customer_id"])
        self.versions = BucketTable(spark, f"{path}/versions", ["customer_id"])

    def merge(self, updates: DataFrame) -> DataFrame:
        """Merge updates in; returns the versions of all customers that they name, each with its ``change``.

        A version is 'added', 'removed', 'changed' (its attributes or its end) or 'kept'.
        Added ones get keys above all stored ones. The same updates again change nothing.
        """
        day = ["customer_id", "effective_date"]
        arrived = self.updates.change(clean_updates(updates), lambda stored, new: (
            new if stored is None else latest_per_key(stored.unionByName(new), day, RECEIVED)))
        named = arrived.select("customer_id").distinct()
        rebuilt = versions_of(self.updates.read().join(named, "customer_id", "left_semi"))
        stored = self.versions.read()
        if stored is None:
            stored = rebuilt.limit(0).select(F.lit(None).cast("bigint").alias("customer_key"), "*")
        highest = stored.agg(F.max("customer_key")).first()[0] or 0
        compared = self._compare(stored.join(named, "customer_id", "left_semi"), rebuilt)
        compared.write.mode("overwrite").parquet(f"{self.path}/compared")
        compared = self.spark.read.parquet(f"{self.path}/compared")
        added = dense_keys(compared.where("change = 'added'").drop("customer_key"), ["customer_id", "valid_from"],
                           "customer_key", start=highest + 1, key_type="bigint")
        compared.where("change != 'added'").unionByName(added).write.mode("overwrite").parquet(f"{self.path}/changes")
        changes = self.spark.read.parquet(f"{self.path}/changes")
        differing = changes.where("change != 'kept'").select("customer_id").distinct()
        self.versions.change(
            changes.where("change != 'removed'").join(differing, "customer_id", "left_semi").drop("change"),
            lambda old, new: new if old is None else old.join(
                new.select("customer_id").distinct(), "customer_id", "left_anti").unionByName(new))
        return changes

    @staticmethod
    def _compare(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
        s, r = stored.alias("s"), rebuilt.alias("r")
        same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*TRACKED, "valid_to"]])
        gone = F.col("r.customer_id").isNull()
        change = (F.when(gone, "removed").when(F.col("s.customer_id").isNull(), "added")
                  .when(same, "kept").otherwise("changed"))
        at = (F.col("s.customer_id") == F.col("r.customer_id")) & (F.col("s.valid_from") == F.col("r.valid_from"))
        return s.join(r, at, "full_outer").select(
            "s.customer_key", *[F.when(gone, F.col(f"s.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in VERSION],
            change.alias("change"))

    def read(self) -> DataFrame:
        """All versions: customer_key, then the columns of a version."""
        return self.versions.read().select("customer_key", *VERSION)
