from pyspark.sql import functions as F

from tidewater.plans import order_jobs, retail, taxi, weather


def test_hourly_sales_cover_every_order(spark, sf001):
    hours = order_jobs.sales_by_hour(spark, sf001)
    agg = hours.agg(F.sum("order_count"), F.sum("share_pct")).first()
    assert agg[0] == order_jobs.staged_orders(spark, sf001).count()
    assert abs(float(agg[1]) - 100) < 1.5


def test_airport_split_adds_up_to_daily_gold(spark, sf001):
    split = taxi.taxi_airport_daily(spark, sf001).groupBy("pickup_date").agg(F.sum("trip_count").alias("n"))
    gold = taxi.taxi_gold_daily(spark, sf001).select("pickup_date", F.col("trip_count").alias("n"))
    assert split.exceptAll(gold).count() == 0 and gold.exceptAll(split).count() == 0


def test_latest_steps_are_newest_first(spark, sf001):
    rows = order_jobs.run_latest_steps(spark, sf001).orderBy("feed", "recency_rank").collect()
    assert [r.recency_rank for r in rows[:10]] == list(range(1, 11))
    assert all(a.started_at >= b.started_at for a, b in zip(rows, rows[1:]) if a.feed == b.feed)


def test_rollup_levels_sum_to_the_grand_total(spark, sf001):
    r = retail.sales_kpi_rollup(spark, sf001).groupBy("level").agg(F.sum("revenue").alias("rev"))
    assert r.select("rev").distinct().count() == 1


def test_payment_shares_sum_to_about_100(spark, sf001):
    total = retail.payment_share(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(float(total) - 100) < 1


def test_country_density_ranks_are_distinct(spark, sf001):
    top = weather.country_density_top20(spark, sf001)
    assert [r.density_rank for r in top.orderBy("density_rank").collect()] == list(range(1, 21))


def test_taxi_versions_laws(spark, sf001):
    from tidewater.plans.taxi import trip_versions
    from tidewater.session import work_dir
    table = trip_versions(spark, sf001, work_dir(spark, "versions-test"))
    hist = {r.version: (r.operation, r.rows_affected) for r in table.history().collect()}
    assert [hist[v][0] for v in range(4)] == ["WRITE", "UPDATE", "DELETE", "MERGE"]
    v1, v2 = table.read(1), table.read(2)
    assert v1.where(F.col("fare_amount") < 2.5).count() == 0
    assert v1.count() - v2.count() == hist[2][1]
    restored = table.restore(2)
    assert sorted(map(tuple, table.read(restored).collect()), key=str) == sorted(map(tuple, v2.collect()), key=str)


def test_round_trip_compares_all_formats_in_one_shuffle(spark, sf001):
    silver = taxi.taxi_silver(spark, sf001)
    n, one = silver.count(), silver.limit(1).localCheckpoint()
    copies = {"whole": silver, "twice": silver.unionByName(one), "less": silver.where("trip_distance > 1"), "none": silver.limit(0)}
    found = taxi.same_rows(silver, copies)
    assert [tuple(r) for r in found.collect()] == [
        ("whole", n, True), ("twice", n + 1, False), ("less", copies["less"].count(), False), ("none", 0, False)]
    assert [tuple(r) for r in taxi.same_rows(one.limit(0), {"none": one.limit(0)}).collect()] == [("none", 0, True)]
    plan = taxi.taxi_format_roundtrip(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
