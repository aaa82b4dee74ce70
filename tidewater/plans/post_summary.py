"""A stored summary of each user's posts, merged with every new load of profiles and posts.

Both inputs can change a summary: a new or renamed user without any post, a first
post, or a post that had already been delivered. So the latest record of each user
and the first delivery of each post are stored too. A merge summarises the users
anew that either input touches, from all their stored posts, and leaves the rest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater.operators.buckets import BucketTable
from tidewater.operators.rows import latest_per_key
from tidewater.plans.users import build_dim_users, build_user_post_summary, stage_posts, stage_users
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# Extracts from this instant on are merged into the summary stored before it.
DEFAULT_SINCE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

SUMMARY = ["user_key", "first_name", "last_name", "total_posts", "avg_post_length", "last_post_loaded_at"]


def equal_rows(a: str, b: str, columns: list[str]) -> Column:
    """Whether two joined rows agree in all ``columns``; NULLs are equal."""
    return reduce(lambda x, y: x & y, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


class PostSummary:
    """Profile records, posts and the summary, in hash buckets below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.profiles = BucketTable(spark, f"{path}/profiles", ["uuid"])
        self.posts = BucketTable(spark, f"{path}/posts", ["post_id"])
        self.summary = BucketTable(spark, f"{path}/summary", ["user_key"])

    def _keep(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def merge(self, profiles: DataFrame, posts: DataFrame) -> DataFrame:
        """Merge a load in; returns the new summary of every user that it touches.

        total_posts_before is the stored number, and ``change`` says whether the row was
        'inserted', 'updated' or is 'unchanged'. The same load again changes nothing.
        """
        records = self.profiles.change(
            profiles.where("login.uuid is not null").withColumn("uuid", F.col("login.uuid")),
            lambda stored, new: latest_per_key(new if stored is None else stored.unionByName(new), ["uuid"],
                                               ["extracted_at", "record_id"]))
        delivered, known = stage_posts(posts), self.posts.read()
        authors = delivered.select("user_id")
        if known is not None:  # an earlier delivery may name another author, so the stored one counts too
            authors = authors.union(known.join(delivered.select("post_id"), "post_id", "left_semi").select("user_id"))
        authors = self._keep(authors.distinct(), "authors")
        self.posts.change(delivered, lambda stored, new: new if stored is None else stage_posts(
            stored.unionByName(new).withColumnRenamed("loaded_at", "extracted_at")))

        users = build_dim_users(stage_users(self.profiles.read()))
        keys = records.select(F.col("uuid").alias("user_key")).union(
            users.join(authors, "user_id", "left_semi").select("user_key")).distinct()
        touched = users.join(keys, "user_key", "left_semi")
        rebuilt = build_user_post_summary(
            touched, self.posts.read().join(touched.select("user_id").distinct(), "user_id", "left_semi"))
        stored = self.summary.read()
        before = (rebuilt.limit(0) if stored is None else stored).alias("b")
        change = (F.when(F.col("b.user_key").isNull(), "inserted")
                  .when(equal_rows("b", "n", SUMMARY), "unchanged").otherwise("updated"))
        changes = self._keep(rebuilt.alias("n").join(before, F.col("n.user_key") == F.col("b.user_key"), "left").select(
            "n.*", F.col("b.total_posts").alias("total_posts_before"), change.alias("change")), "changes")
        self.summary.change(
            changes.where("change != 'unchanged'").select(*SUMMARY),
            lambda old, new: new if old is None else old.join(new.select("user_key"), "user_key", "left_anti").unionByName(new))
        return changes


def user_post_summary_incremental(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """The summary of everything extracted before ``since``, after the later extracts were merged in.

    Each row says what the merge changed, and whether it equals that of a full build.
    """
    profiles, posts = read_source(spark, root, "user_profiles"), read_source(spark, root, "user_posts")
    late = F.col("extracted_at") >= F.lit(since)
    stored = PostSummary(spark, work_dir(spark, "post-summary"))
    stored.merge(profiles.where(~late), posts.where(~late))
    changes = stored.merge(profiles.where(late), posts.where(late))
    others = stored.summary.read().join(changes.select("user_key"), "user_key", "left_anti")
    merged = changes.unionByName(others.select("*", F.col("total_posts").alias("total_posts_before"),
                                               F.lit("unchanged").alias("change")))
    full = build_user_post_summary(build_dim_users(stage_users(profiles)), stage_posts(posts))
    return merged.alias("m").join(full.alias("f"), F.col("m.user_key") == F.col("f.user_key"), "full_outer").select(
        F.coalesce("m.user_key", "f.user_key").alias("user_key"), *[f"m.{c}" for c in SUMMARY[1:]],
        "m.total_posts_before", "m.change", equal_rows("m", "f", SUMMARY).alias("same_as_full"))
