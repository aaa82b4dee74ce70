"""The right to erasure: remove users whose accounts are all closed from every table that knows them.

A user is tied to account statuses by email, through every address that any of their
profile records had, and to posts by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.text import normalize_key
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

TABLES = ["user_profiles", "user_posts", "account_status"]


def user_addresses(profiles: DataFrame) -> DataFrame:
    """The different normalised addresses of each user."""
    return profiles.select("user_id", normalize_key("email").alias("address")).dropna().distinct()


def closed_users(profiles: DataFrame, statuses: DataFrame) -> DataFrame:
    """user_id and status_rows of each user with a status, if it is 'closed' in all their status rows."""
    closed = F.coalesce(normalize_key("account_status") == "closed", F.lit(False))
    per_address = statuses.groupBy(normalize_key("email").alias("address")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(closed).alias("closed"))
    return (user_addresses(profiles).join(per_address, "address").groupBy("user_id")
            .agg(F.sum("n").alias("status_rows"), F.sum("closed").alias("closed"))
            .where("closed = status_rows").select("user_id", "status_rows"))


def erase_closed_accounts(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the three tables without the erased users below ``path``, and the record of what was removed.

    The record is written first, so a run that ends early can be repeated from the same
    tables and says the same. Returns it: one row per erased user.
    """
    profiles, posts, statuses = (tables[name] for name in TABLES)
    erased = closed_users(profiles, statuses)
    rows_of = lambda table, name: table.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
    record = erased.join(rows_of(profiles, "profile_rows"), "user_id").join(rows_of(posts, "post_rows"), "user_id", "left")
    record.select("user_id", "profile_rows", F.coalesce("post_rows", F.lit(0)).cast("bigint").alias("post_rows"),
                  "status_rows").write.mode("overwrite").parquet(f"{path}/erased_users")
    record = spark.read.parquet(f"{path}/erased_users")
    users = record.select("user_id")
    addresses = user_addresses(profiles).join(users, "user_id", "left_semi").select("address").distinct()
    kept = {
        "user_profiles": profiles.join(users, "user_id", "left_anti"),
        "user_posts": posts.join(users, "user_id", "left_anti"),
        "account_status": statuses.join(addresses, normalize_key(statuses["email"]) == addresses["address"], "left_anti"),
    }
    for name, rows in kept.items():
        rows.select(*tables[name].columns).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return record


def closed_account_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Erased users and the rows removed for each of them."""
    return erase_closed_accounts(spark, {name: read_source(spark, root, name) for name in TABLES}, work_dir(spark, "erasure"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLOSED_ACCOUNT_ERASURE_SQL = """
WITH a AS (SELECT DISTINCT user_id, lower(trim(email, ' ')) AS e FROM user_profiles WHERE email IS NOT NULL),
s AS (SELECT user_id, count(*) AS n, bool_and(coalesce(lower(trim(account_status, ' ')) = 'closed', false)) AS closed
      FROM a JOIN account_status ON e = lower(trim(account_status.email, ' ')) GROUP BY user_id)
SELECT user_id, (SELECT count(*) FROM user_profiles p WHERE p.user_id = s.user_id) AS profile_rows,
       (SELECT count(*) FROM user_posts p WHERE p.user_id = s.user_id) AS post_rows, n AS status_rows
FROM s WHERE closed
"""
