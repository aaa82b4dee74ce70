"""User ELT: staged users and posts from the API extracts, the user dimension,
post fact, marts, an address snapshot (timestamped history) and tests.

Extracts arrive weekly. Staging keeps the latest record per user uuid and
the first delivery of each post. The snapshot versions a user only when an
address column changes; a record per extract bounds each user's history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.functions.dates import utc_date
from tidewater.functions.privacy import (EMAIL_PATTERN, PERSONAL_CODE_PATTERN, PHONE_PATTERN,
                                         count_matches, mask_email, mask_phone)
from tidewater.functions.text import full_name, normalize_key
from tidewater.operators.cleaning import standardize
from tidewater.operators.dimensional import history_versions
from tidewater.operators.incremental import refresh_from_boundary
from tidewater.operators.layers import drop_layer, publish
from tidewater.operators.quality import not_accepted, null_counts, orphans, repeated_keys
from tidewater.operators.rows import first_per_key, latest_per_key
from tidewater.session import work_dir
from tidewater.sources.tables import read_source

# Open end of a snapshot version.
OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)
# Account status values the integration accepts.
ACCEPTED_STATUSES = ["active", "suspended", "closed", "pending"]
SNAPSHOT_CHECKED = ["city", "street", "state", "country"]


def street_text() -> Column:
    """Street number, a space and the street name; NULL when either is NULL."""
    return F.concat(F.col("location.street.number").cast("string"), F.lit(" "),
                    F.col("location.street.name"))


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Nested profile records as flat columns (the uuid may be NULL here)."""
    return profiles.select(
        F.col("login.uuid").alias("uuid"), "record_id", "user_id", "extracted_at",
        F.col("name.first").alias("first_name"), F.col("name.last").alias("last_name"),
        "email", "phone",
        F.col("location.city").alias("city"), F.col("location.state").alias("state"),
        F.col("location.country").alias("country"), street_text().alias("street"),
        F.col("location.postcode").cast("string").alias("postcode"),
        F.try_to_timestamp(F.col("registered.date")).alias("registered_date"))


def stage_users(profiles: DataFrame) -> DataFrame:
    """Latest record per uuid (ties: higher record_id)."""
    flat = flatten_profiles(profiles).where(F.col("uuid").isNotNull())
    latest = latest_per_key(flat, ["uuid"], ["extracted_at", "record_id"])
    return latest.select("uuid", "user_id", "first_name", "last_name", "email", "phone", "city",
                         "state", "country", "street", "postcode", "registered_date",
                         F.col("extracted_at").alias("loaded_at"))


def stage_posts(posts: DataFrame) -> DataFrame:
    """First delivery per post_id (earliest extract; ties broken by content for determinism)."""
    first = first_per_key(posts, ["post_id"], ["extracted_at", "user_id", "title", "body"])
    return first.select("post_id", "user_id", "title", "body", F.col("extracted_at").alias("loaded_at"))


def build_dim_users(staged: DataFrame) -> DataFrame:
    """Title-cased trimmed names, normalised email, trimmed address, full name."""
    std = standardize(staged, {"first_name": "title", "last_name": "title", "email": "lower", "city": "trim",
                               "state": "trim", "country": "trim", "street": "trim", "postcode": "trim"},
                      required=("uuid",))
    return std.select(
        F.col("uuid").alias("user_key"), "user_id", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"), "email", "city", "state", "country",
        "street", "postcode", "registered_date")


def build_fct_posts(posts: DataFrame, dim: DataFrame) -> DataFrame:
    """Posts with author key and name by user_id; unmatched posts keep NULL authors."""
    authors = dim.select(F.col("user_id").alias("_uid"), "user_key", F.col("full_name").alias("author_name"))
    j = posts.join(authors, posts["user_id"] == authors["_uid"], "left")
    body = F.trim("body")
    return j.select("post_id", "user_key", "author_name", F.trim("title").alias("title"),
                    body.alias("body"), F.length(body).cast("int").alias("body_length"), "loaded_at")


def half_away_mean(total: Column, count: Column) -> Column:
    """Mean rounded half away from zero to a whole number, computed on decimals."""
    return F.round(total.cast("decimal(38,0)") / count, 0).cast("bigint")


def build_user_post_summary(dim: DataFrame, posts: DataFrame) -> DataFrame:
    """Per user: posts, mean trimmed body length, latest load time; users without posts stay."""
    length = F.length(F.trim("body"))
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_posts"), F.avg(length).alias("avg_post_length"),
        F.max("loaded_at").alias("last_post_loaded_at"))
    j = dim.select("user_key", "user_id", "first_name", "last_name").join(per_user, "user_id", "left")
    return j.select("user_key", "first_name", "last_name",
                    F.coalesce("total_posts", F.lit(0)).cast("bigint").alias("total_posts"),
                    F.col("avg_post_length").cast("double"), "last_post_loaded_at")


def build_post_activity_daily(fct: DataFrame) -> DataFrame:
    """Posts, mean and total body length per user and UTC load day."""
    g = fct.groupBy("user_key", utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("posts_count"), F.sum("body_length").alias("_total"),
        F.count("body_length").alias("_n"))
    return g.select("user_key", "load_date", "posts_count",
                    half_away_mean(F.col("_total"), F.col("_n")).alias("avg_body_length"),
                    F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_body_chars"))


def build_snapshot(profiles: DataFrame) -> DataFrame:
    """Address history: a new version whenever city, street, state or country changes.

    Versions are half-open [valid_from, valid_to) on extract timestamps; the
    open version ends at 9999-12-31 00:00:00. One record per uuid and extract
    (higher record_id wins) bounds the window per uuid by the extract count.
    """
    flat = flatten_profiles(profiles).where(F.col("uuid").isNotNull())
    per_extract = latest_per_key(flat, ["uuid", "extracted_at"], ["record_id"])
    v = history_versions(per_extract, "uuid", "extracted_at", SNAPSHOT_CHECKED,
                         open_end=OPEN_END, inclusive=False)
    return v.select("uuid", "valid_from", "valid_to", "first_name", "last_name", "email",
                    "city", "street", "state", "country")


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    profiles = read_source(spark, root, "user_profiles")
    posts_raw = read_source(spark, root, "user_posts")
    staged_u = stage_users(profiles)
    staged_p = stage_posts(posts_raw)
    dim = build_dim_users(staged_u)
    fct = build_fct_posts(staged_p, dim)
    return {"profiles": profiles, "staged_users": staged_u, "staged_posts": staged_p,
            "dim_users": dim, "fct_posts": fct}


def staged_users(spark: SparkSession, root: str) -> DataFrame:
    """Latest profile record per uuid, flattened."""
    return _models(spark, root)["staged_users"]


def staged_posts(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each post."""
    return _models(spark, root)["staged_posts"]


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: title-cased names, normalised email, trimmed address, full name."""
    return _models(spark, root)["dim_users"].select(
        "user_key", "user_id", "first_name", "last_name", "full_name", "email", "city", "country",
        "registered_date")


def fct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post fact with author key and name and the trimmed body length."""
    return _models(spark, root)["fct_posts"]


def user_post_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: posts, mean body length and latest load time; users without posts stay."""
    m = _models(spark, root)
    return build_user_post_summary(m["dim_users"], m["staged_posts"])


def post_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Posts, mean and total body length per user and load day."""
    return build_post_activity_daily(_models(spark, root)["fct_posts"])


def user_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Address history of users from the weekly extracts."""
    return build_snapshot(read_source(spark, root, "user_profiles"))


def user_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Versions, closed versions and the last change per uuid."""
    snap = user_snapshot(spark, root)
    return snap.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to") != F.lit(OPEN_END)).alias("closed_versions"),
        F.max("valid_from").alias("last_change_at"))


def build_user_activity_report(dim: DataFrame, snap: DataFrame, fct: DataFrame) -> DataFrame:
    """Current and previous address from the snapshot, plus post metrics defaulting to 0."""
    open_v = (snap.where(F.col("valid_to") == F.lit(OPEN_END))
              .select("uuid", F.col("city").alias("current_city"), F.col("country").alias("current_country")))
    closed = (snap.where(F.col("valid_to") != F.lit(OPEN_END))
              .groupBy("uuid").agg(F.max_by(F.struct("city", "country"), "valid_from").alias("_p"))
              .select("uuid", F.col("_p.city").alias("previous_city"), F.col("_p.country").alias("previous_country")))
    metrics = fct.where(F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.count(F.lit(1)).alias("total_posts"), F.sum("body_length").alias("_t"),
        F.count("body_length").alias("_n"), F.max("loaded_at").alias("last_post_at"))
    j = (dim.join(open_v, dim["user_key"] == open_v["uuid"], "left").drop("uuid")
         .join(closed, dim["user_key"] == closed["uuid"], "left").drop("uuid")
         .join(metrics, "user_key", "left"))
    return j.select("user_key", "full_name", "email", "current_city", "current_country",
                    "previous_city", "previous_country",
                    F.coalesce("total_posts", F.lit(0)).cast("bigint").alias("total_posts"),
                    F.coalesce(half_away_mean(F.col("_t"), F.col("_n")), F.lit(0)).cast("bigint")
                    .alias("avg_post_length"),
                    "last_post_at", "registered_date")


def user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user: current and previous address plus post metrics."""
    m = _models(spark, root)
    return build_user_activity_report(m["dim_users"], build_snapshot(m["profiles"]), m["fct_posts"])


def email_format_test(spark: SparkSession, root: str) -> DataFrame:
    """Users whose normalised email lacks '@' (NULL passes); no rows means pass."""
    dim = _models(spark, root)["dim_users"]
    return dim.where(F.col("email").isNotNull() & ~F.col("email").contains("@")).select("user_key", "email")


def orphan_posts_test(spark: SparkSession, root: str) -> DataFrame:
    """Staged posts whose author is no staged user, NULL authors included."""
    m = _models(spark, root)
    return orphans(m["staged_posts"], "user_id", m["staged_users"], "user_id").select("post_id", "user_id")


def user_not_null_tests(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required user dimension columns."""
    dim = _models(spark, root)["dim_users"]
    return null_counts(dim, ["user_key", "user_id", "email", "first_name", "last_name"])


def user_integration(spark: SparkSession, root: str) -> DataFrame:
    """Staged users with account status matched on normalised email (full refresh)."""
    users = _models(spark, root)["staged_users"].select("uuid", normalize_key("email").alias("email_norm"))
    status = read_source(spark, root, "account_status").select(
        normalize_key("email").alias("_k"), "account_status", "source_system",
        F.col("updated_at").alias("status_updated_at"))
    j = users.join(status, users["email_norm"] == status["_k"], "left")
    out = j.select("uuid", "email_norm", "account_status", "source_system", "status_updated_at",
                   F.col("_k").isNull().alias("missing_status"))
    path = work_dir(spark, "user-integration")
    out.withColumn("loaded_at", F.current_timestamp()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).drop("loaded_at")


def email_key_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Matched, user-only and status-only normalised email keys."""
    left = (_models(spark, root)["staged_users"].select(normalize_key("email").alias("email_norm"))
            .where(F.col("email_norm").isNotNull()).distinct().withColumn("_l", F.lit(True)))
    right = (read_source(spark, root, "account_status").select(normalize_key("email").alias("email_norm"))
             .where(F.col("email_norm").isNotNull()).distinct().withColumn("_r", F.lit(True)))
    j = left.join(right, "email_norm", "full_outer")
    side = (F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), "matched")
            .when(F.col("_l").isNotNull(), "left_only").otherwise("right_only"))
    return j.select("email_norm", side.alias("side"))


def duplicate_normalized_emails(spark: SparkSession, root: str) -> DataFrame:
    """Account-status emails that collide after trimming and lower-casing."""
    status = read_source(spark, root, "account_status").select(normalize_key("email").alias("email_norm"))
    return repeated_keys(status, ["email_norm"], "raw_variants")


def account_status_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Account status values outside the accepted list (NULL passes)."""
    return not_accepted(read_source(spark, root, "account_status"), "account_status", ACCEPTED_STATUSES)


def mask_user_contacts(spark: SparkSession, root: str) -> DataFrame:
    """User emails and phones masked, keeping their shape."""
    m = _models(spark, root)
    phones = m["staged_users"].select(F.col("uuid").alias("user_key"), "phone")
    j = m["dim_users"].select("user_key", "email").join(phones, "user_key")
    return j.select("user_key", mask_email("email").alias("email_masked"),
                    mask_phone("phone").alias("phone_masked"))


def post_pii_scan(spark: SparkSession, root: str) -> DataFrame:
    """Email addresses, phone numbers and personal codes found in staged post bodies."""
    posts = _models(spark, root)["staged_posts"]
    counts = posts.select("post_id", "user_id",
                          count_matches("body", EMAIL_PATTERN).alias("emails"),
                          count_matches("body", PHONE_PATTERN).alias("phones"),
                          count_matches("body", PERSONAL_CODE_PATTERN).alias("personal_codes"))
    return counts.where((F.col("emails") + F.col("phones") + F.col("personal_codes")) > 0)


def user_elt_run(spark: SparkSession, root: str) -> DataFrame:
    """Whole ELT run: stage, model, snapshot, marts, then the tests; one row per step.

    Models are published layer by layer (staging, marts, snapshots) as stored
    tables with session views named ``<run>_<layer>_<model>``, in dependency
    order; the tests are SQL over those views, run after every model exists.
    """

    out = work_dir(spark, "user-elt")
    run = f"elt{uuid.uuid4().hex[:8]}"
    profiles = read_source(spark, root, "user_profiles")
    posts_raw = read_source(spark, root, "user_posts")

    def table(layer: str, name: str, df: DataFrame) -> DataFrame:
        return publish(spark, df, f"{run}_{layer}", name, kind="table", root=out)

    su = table("staging", "staged_users", stage_users(profiles))
    sp = table("staging", "staged_posts", stage_posts(posts_raw))
    snap = table("snapshots", "user_snapshot", build_snapshot(profiles))
    dim = table("marts", "dim_users", build_dim_users(su))
    fct = table("marts", "fct_posts", build_fct_posts(sp, dim))
    ups = table("marts", "user_post_summary", build_user_post_summary(dim, sp))
    pad = table("marts", "post_activity_daily", build_post_activity_daily(fct))
    uar = table("marts", "user_activity_report", build_user_activity_report(dim, snap, fct))
    models = {"staged_users": su, "staged_posts": sp, "dim_users": dim, "fct_posts": fct,
              "user_post_summary": ups, "post_activity_daily": pad, "user_snapshot": snap,
              "user_activity_report": uar}
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("name"), F.lit("model").alias("kind"), "row_count",
        F.lit(None).cast("boolean").alias("passed")) for name, df in models.items()]
    tests = {
        "email_format_test": (f"SELECT user_key, email FROM {run}_marts_dim_users "
                              "WHERE email IS NOT NULL AND NOT contains(email, '@')"),
        "orphan_posts_test": (f"SELECT p.post_id, p.user_id FROM {run}_staging_staged_posts p "
                              f"LEFT ANTI JOIN {run}_staging_staged_users u ON p.user_id = u.user_id"),
    }
    for name, sql in tests.items():
        rows.append(spark.sql(sql).agg(F.count(F.lit(1)).alias("row_count"),
                                       (F.count(F.lit(1)) == 0).alias("passed")).select(
            F.lit(name).alias("name"), F.lit("test").alias("kind"), "row_count", "passed"))
    nulls = null_counts(dim, ["user_key", "user_id", "email", "first_name", "last_name"])
    rows.append(nulls.agg(F.count(F.lit(1)).alias("row_count"),
                          F.coalesce(F.max(F.col("null_rows")) == 0, F.lit(True)).alias("passed")).select(
        F.lit("user_not_null_tests").alias("name"), F.lit("test").alias("kind"), "row_count", "passed"))
    result = reduce(DataFrame.unionByName, rows)
    result = spark.createDataFrame(result.collect(), result.schema)
    for layer in ("staging", "snapshots", "marts"):
        drop_layer(spark, f"{run}_{layer}")
    return result


# ---------------------------------------------------------------- reference SQL (DuckDB)

ACCOUNT_STATUS_ACCEPTED_VALUES_SQL = """
SELECT account_status, count(*) AS rows FROM account_status
WHERE account_status IS NOT NULL AND account_status NOT IN ('active', 'suspended', 'closed', 'pending')
GROUP BY account_status
"""

DUPLICATE_NORMALIZED_EMAILS_SQL = """
SELECT lower(trim(email, ' ')) AS email_norm, count(*) AS raw_variants FROM account_status
GROUP BY 1 HAVING count(*) >= 2
"""


def refresh_post_activity_daily(target: DataFrame | None, fct: DataFrame) -> DataFrame:
    """Incremental daily activity: the latest stored load day and later days are rebuilt."""
    return refresh_from_boundary(target, fct, build_post_activity_daily, utc_date("loaded_at"), "load_date")

STAGED_POSTS_SQL = """
SELECT post_id, user_id, title, body, extracted_at AS loaded_at FROM user_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_at, user_id, title, body) = 1
"""

ORPHAN_POSTS_TEST_SQL = """
WITH u AS (SELECT user_id FROM user_profiles WHERE login.uuid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY login.uuid ORDER BY extracted_at DESC, record_id DESC) = 1),
p AS (SELECT post_id, user_id FROM user_posts
      QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY extracted_at, user_id, title, body) = 1)
SELECT post_id, user_id FROM p WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)
"""

EMAIL_KEY_COMPARISON_SQL = """
WITH u AS (SELECT email FROM user_profiles WHERE login.uuid IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY login.uuid ORDER BY extracted_at DESC, record_id DESC) = 1),
l AS (SELECT DISTINCT lower(trim(email, ' ')) AS k FROM u WHERE email IS NOT NULL),
r AS (SELECT DISTINCT lower(trim(email, ' ')) AS k FROM account_status WHERE email IS NOT NULL)
SELECT coalesce(l.k, r.k) AS email_norm,
       CASE WHEN l.k IS NOT NULL AND r.k IS NOT NULL THEN 'matched' WHEN l.k IS NOT NULL THEN 'left_only'
            ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r ON l.k = r.k
"""

STAGED_USERS_SQL = """
SELECT login.uuid AS uuid, user_id, name.first AS first_name, name.last AS last_name, email, phone,
       location.city AS city, location.state AS state, location.country AS country,
       CAST(location.street.number AS VARCHAR) || ' ' || location.street.name AS street,
       CAST(location.postcode AS VARCHAR) AS postcode,
       TRY_CAST(registered.date AS TIMESTAMPTZ) AS registered_date, extracted_at AS loaded_at
FROM user_profiles WHERE login.uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login.uuid ORDER BY extracted_at DESC, record_id DESC) = 1
"""

# Words are runs of letters and digits; each starts with a capital.
_TITLE_CASE = r"""array_to_string(list_transform(regexp_extract_all(lower(trim({0}, ' ')), '[\p{{L}}\p{{N}}]+|[^\p{{L}}\p{{N}}]+'),
                              lambda w: upper(w[1]) || w[2:]), '')"""

USER_MODELS_CTE = f"""
WITH staged AS ({STAGED_USERS_SQL}), posts AS ({STAGED_POSTS_SQL}),
named AS (SELECT *, {_TITLE_CASE.format("first_name")} AS first, {_TITLE_CASE.format("last_name")} AS last FROM staged),
dim AS (SELECT uuid AS user_key, user_id, first AS first_name, last AS last_name, first || ' ' || last AS full_name,
               lower(trim(email, ' ')) AS email, trim(city, ' ') AS city, trim(country, ' ') AS country, registered_date
        FROM named),
fct AS (SELECT post_id, user_key, full_name AS author_name, trim(title, ' ') AS title, trim(body, ' ') AS body,
               length(trim(body, ' ')) AS body_length, loaded_at
        FROM posts LEFT JOIN dim USING (user_id))
"""

DIM_USERS_SQL = USER_MODELS_CTE + "SELECT * FROM dim"

FCT_POSTS_SQL = USER_MODELS_CTE + "SELECT * FROM fct"

USER_POST_SUMMARY_SQL = USER_MODELS_CTE + """
SELECT user_key, first_name, last_name, count(post_id) AS total_posts, avg(length(trim(body, ' '))) AS avg_post_length,
       max(loaded_at) AS last_post_loaded_at
FROM dim LEFT JOIN posts USING (user_id) GROUP BY ALL
"""

POST_ACTIVITY_DAILY_SQL = USER_MODELS_CTE + """
SELECT user_key, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS posts_count,
       CAST(round(avg(body_length)) AS BIGINT) AS avg_body_length, coalesce(sum(body_length), 0) AS total_body_chars
FROM fct GROUP BY ALL
"""

EMAIL_FORMAT_TEST_SQL = USER_MODELS_CTE + "SELECT user_key, email FROM dim WHERE NOT contains(email, '@')"

USER_NOT_NULL_TESTS_SQL = USER_MODELS_CTE + """
SELECT name, count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (value IS NULL) = 0 AS passed
FROM (SELECT unnest(['user_key', 'user_id', 'email', 'first_name', 'last_name']) AS name,
             unnest([user_key, CAST(user_id AS VARCHAR), email, first_name, last_name]) AS value FROM dim)
GROUP BY name
"""

USER_INTEGRATION_SQL = f"""
WITH staged AS ({STAGED_USERS_SQL})
SELECT uuid, lower(trim(u.email, ' ')) AS email_norm, account_status, source_system, updated_at AS status_updated_at,
       s.email IS NULL AS missing_status
FROM staged u LEFT JOIN account_status s ON lower(trim(u.email, ' ')) = lower(trim(s.email, ' '))
"""

USER_SNAPSHOT_CTE = """
WITH extracts AS (
  SELECT login.uuid AS uuid, extracted_at, name.first AS first_name, name.last AS last_name, email,
         location.city AS city, CAST(location.street.number AS VARCHAR) || ' ' || location.street.name AS street,
         location.state AS state, location.country AS country
  FROM user_profiles WHERE login.uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY login.uuid, extracted_at ORDER BY record_id DESC) = 1),
compared AS (
  SELECT *, lag(struct_pack(city, street, state, country)) OVER w AS before, row_number() OVER w AS n
  FROM extracts WINDOW w AS (PARTITION BY uuid ORDER BY extracted_at)),
snapshot AS (
  SELECT uuid, extracted_at AS valid_from,
         coalesce(lead(extracted_at) OVER (PARTITION BY uuid ORDER BY extracted_at),
                  TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
         first_name, last_name, email, city, street, state, country
  FROM compared WHERE n = 1 OR struct_pack(city, street, state, country) IS DISTINCT FROM before)
"""

USER_SNAPSHOT_SQL = USER_SNAPSHOT_CTE + "SELECT * FROM snapshot"

USER_VERSION_COUNTS_SQL = USER_SNAPSHOT_CTE + """
SELECT uuid, count(*) AS versions, count(*) - 1 AS closed_versions, max(valid_from) AS last_change_at
FROM snapshot GROUP BY uuid
"""
