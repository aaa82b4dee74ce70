from pyspark.sql import functions as F

from tidewater.plans import post_summary, users
from tidewater.sources.tables import read_source


def _models(spark, root):
    profiles = read_source(spark, root, "user_profiles")
    posts = users.stage_posts(read_source(spark, root, "user_posts"))
    dim = users.build_dim_users(users.stage_users(profiles))
    return dim, posts


def test_merged_post_summary_equals_full_build(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = post_summary.user_post_summary_incremental(spark, root).collect()
        assert rows and all(r.same_as_full for r in rows)
        assert {"inserted", "updated"} <= {r.change for r in rows}
        assert all((r.total_posts_before is None) == (r.change == "inserted") for r in rows)


def test_each_input_alone_changes_the_post_summary(spark, sf001, tmp_path):
    profiles, posts = read_source(spark, sf001, "user_profiles"), read_source(spark, sf001, "user_posts")
    ids = [r.user_id for r in users.stage_users(profiles).orderBy("user_id").limit(3).collect()]
    day = F.timestamp_add("DAY", F.lit(400), F.col("extracted_at"))
    own = users.latest_per_key(profiles.where(F.col("user_id").isin(ids)), ["user_id"], ["extracted_at", "record_id"])
    a, b = own.where(F.col("user_id") != ids[2]), own.where(F.col("user_id") == ids[2])
    post = posts.limit(1).select((F.col("post_id") * 0 + 1).alias("post_id"), F.lit(ids[0]).alias("user_id"), "title",
                                 F.lit(" four ").alias("body"), "extracted_at")
    stored = post_summary.PostSummary(spark, str(tmp_path))
    stored.merge(a, posts.limit(0))
    assert [r.change for r in stored.merge(b, posts.limit(0)).collect()] == ["inserted"]
    # A post, delivered twice, and then a new name of a user without posts.
    changed = stored.merge(profiles.limit(0), post.union(post.withColumn("extracted_at", day))).collect()
    assert [(r.change, r.total_posts_before, r.total_posts, r.avg_post_length) for r in changed] == [("updated", 0, 1, 4.0)]
    assert [r.change for r in stored.merge(profiles.limit(0), post).collect()] == ["unchanged"]
    # The new name is made up.
    renamed = b.withColumn("name", F.col("name").withField("first", F.lit("zoe"))).withColumn("extracted_at", day)
    changed = stored.merge(renamed, posts.limit(0)).collect()
    assert [(r.change, r.first_name, r.total_posts) for r in changed] == [("updated", "Zoe", 0)]
    assert stored.summary.read().count() == 3


def test_incremental_daily_activity_reprocesses_the_boundary_day(spark, sf001):
    dim, posts = _models(spark, sf001)
    fct = users.build_fct_posts(posts, dim)
    cut = fct.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.4)).first()[0]
    first = users.refresh_post_activity_daily(None, fct.where(F.unix_micros("loaded_at") <= cut))
    first = spark.createDataFrame(first.collect(), first.schema)
    merged = users.refresh_post_activity_daily(first, fct)
    full = users.build_post_activity_daily(fct)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
