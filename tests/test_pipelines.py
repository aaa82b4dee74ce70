import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import customers, order_jobs, orders, users, weather

UTC = dt.timezone.utc
RESPONSES_DDL = ("response_id bigint, logical_date date, page_no int, attempt_no int, http_status int, "
                 "requested_at timestamp, body string")


def order(oid, store, product, qty, price, updated="2024-01-01T10:00:00Z"):
    return {"order_id": oid, "store_id": store, "product_id": product, "quantity": qty,
            "unit_price_eur": price, "source_updated_at": updated}


def body(orders_, final=True):
    return json.dumps({"dataset": "shop-orders", "is_final": final, "orders": orders_})


def made_up_responses(spark):
    """Invented API responses: a retry, a truncated body, a rerun with a changed quantity,
    an order that moves to a later day and a delivery without quantity."""
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def t(hour):
        return dt.datetime(2024, 1, 3, hour, tzinfo=UTC)

    rows = [
        (1, d1, 1, 1, 503, t(1), '{"message": "busy"}'),
        (2, d1, 1, 2, 200, t(2), body([order("A", "S-1", "P-1", 2, 1.5), order("B", " s-1 ", "p-1", 1, 2.0)])),
        (3, d1, 2, 1, 200, t(3), '{"orders": [{"order_id": "C"'),
        (4, d1, 1, 1, 200, t(5), body([order("A", "S-1", "P-1", 3, 1.5, "2024-01-01T12:00:00+02:00"),
                                       order("B", " s-1 ", "p-1", 1, 2.0)])),
        (5, d2, 1, 1, 200, t(6), body([order("B", "S-9", "P-1", 4, 2.0), order("D", "S-1", "P-1", None, 1.0)])),
        (6, d2, 1, 1, 404, t(7), '{"message": "not found"}'),
    ]
    return spark.createDataFrame(rows, RESPONSES_DDL)


def test_staged_orders_latest_delivery_wins(spark):
    resp = made_up_responses(spark)
    staged = orders.public_staged(orders.stage_orders(orders.order_deliveries(resp)))
    got = {r.order_id: (r.order_date, r.store_id, r.quantity) for r in staged.collect()}
    assert got == {"A": (dt.date(2024, 1, 1), "S-1", 3), "B": (dt.date(2024, 1, 2), "S-9", 4)}
    a = staged.where("order_id = 'A'").first()
    assert a.source_updated_at == dt.datetime(2024, 1, 1, 10, 0)


def test_staging_does_not_depend_on_input_order_or_repeats(spark):
    resp = made_up_responses(spark)
    base = orders.public_staged(orders.stage_orders(orders.order_deliveries(resp)))
    shuffled = resp.unionByName(resp).repartition(5).orderBy(F.rand(1))
    again = orders.public_staged(orders.stage_orders(orders.order_deliveries(shuffled)))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_fetch_outcomes_follow_the_retry_rule(spark):
    out = {r.response_id: (r.outcome, r.final_attempt) for r in orders.fetch_outcomes(made_up_responses(spark)).collect()}
    assert out == {1: ("retry", False), 2: ("ok", False), 3: ("retry", True), 4: ("ok", True),
                   5: ("ok", False), 6: ("permanent", True)}


def test_enrichment_matches_normalised_ids_and_labels_unknowns(spark):
    resp = made_up_responses(spark)
    stores = spark.createDataFrame([("S-1", "Pood", "Tartu", "Lõuna")], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([("P-1", "Tee", "Jook")], "product_id string, product_name string, category string")
    staged = orders.public_staged(orders.stage_orders(orders.order_deliveries(resp)))
    enriched = orders.enrich_orders(staged, stores, products)
    assert enriched.count() == staged.count()
    sales = {(r.sales_date, r.store_id): (r.store_name, r.order_count, r.gross_sales_eur)
             for r in orders.build_daily_sales(enriched).collect()}
    assert sales[(dt.date(2024, 1, 1), "S-1")][0] == "Pood"
    assert sales[(dt.date(2024, 1, 2), "S-9")][0] == orders.UNKNOWN_STORE
    assert str(sales[(dt.date(2024, 1, 1), "S-1")][2]) == "4.50"


def test_pending_days(spark):
    log = spark.createDataFrame([
        ("f", "build_analytics", dt.date(2024, 1, 1), "success"),
        ("f", "build_analytics", dt.date(2024, 1, 2), "error"),
        ("g", "build_analytics", dt.date(2024, 1, 1), "success"),
        ("g", "build_analytics", dt.date(2024, 1, 2), "success")],
        "feed string, step_name string, logical_date date, status string")
    got = sorted(map(tuple, orders.pending_days(log, dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 1, 3)).collect()))
    assert got == [("f", dt.date(2024, 1, 2), "closed", 1), ("g", dt.date(2024, 1, 3), "active", 1)]
    none = orders.pending_days(log, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 9))
    assert sorted(map(tuple, none.collect())) == [("f", dt.date(2024, 1, 2), "closed", 1)]


def test_backfill_rerun_changes_nothing_and_rejects_reversed_range(spark, sf001):
    wh = order_jobs._warehouse(spark, sf001, "test-backfill")
    with pytest.raises(ValueError):
        wh.backfill(dt.date(2024, 3, 5), dt.date(2024, 3, 1))
    days = wh.backfill(dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    first = sorted(map(tuple, wh.daily_sales(days).drop("rebuilt_at").collect()))
    staged_first = sorted(map(tuple, wh.staged_orders().collect()))
    wh.backfill(dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    assert sorted(map(tuple, wh.daily_sales(days).drop("rebuilt_at").collect())) == first
    assert sorted(map(tuple, wh.staged_orders().collect())) == staged_first


def test_rebuild_replaces_only_requested_days(spark, sf001):
    wh = order_jobs._warehouse(spark, sf001, "test-rebuild")
    wh.stage(wh.responses)
    wh.rebuild([dt.date(2024, 2, 1), dt.date(2024, 2, 2)])
    before = sorted(map(tuple, wh.daily_sales([dt.date(2024, 2, 2)]).drop("rebuilt_at").collect()))
    wh.rebuild([dt.date(2024, 2, 1)])
    after = sorted(map(tuple, wh.daily_sales([dt.date(2024, 2, 2)]).drop("rebuilt_at").collect()))
    assert before == after
    full = order_jobs.daily_product_sales(spark, sf001).where(F.col("sales_date") == F.lit(dt.date(2024, 2, 1)))
    assert sorted(map(tuple, wh.daily_sales([dt.date(2024, 2, 1)]).drop("rebuilt_at").collect())) == \
        sorted(map(tuple, full.drop("rebuilt_at").collect()))


def test_gate_rebuilds_only_the_days_before_an_unknown_member(spark, tmp_path):
    from tidewater.operators.quality import GateClosed
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    stores = spark.createDataFrame([("S-1", "Pood", "Tartu", "Lõuna")], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([("P-1", "Tee", "Jook")], "product_id string, product_name string, category string")
    wh = orders.OrderWarehouse(spark, str(tmp_path / "wh"), made_up_responses(spark), stores, products, new=True)
    wh.stage(wh.responses)
    with pytest.raises(GateClosed):
        wh.rebuild([d2, d1], check_gate=True)
    assert {r.sales_date for r in wh.daily_sales().collect()} == {d1}
    steps = wh.read_log().where(F.col("step_name") == "build_analytics")
    assert sorted((r.logical_date, r.status, r.rows_loaded) for r in steps.collect()) == \
        [(d1, "success", 1), (d2, "error", 0)]


def test_a_day_with_unknown_members_gets_no_sales(spark, tmp_path):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    stores = spark.createDataFrame([("S-1", "Pood", "Tartu", "Lõuna")], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([("P-1", "Tee", "Jook")], "product_id string, product_name string, category string")
    wh = orders.OrderWarehouse(spark, str(tmp_path / "wh"), made_up_responses(spark), stores, products, new=True)
    wh.stage(wh.responses)
    assert wh.rebuild_if_known(d1).count() == 0
    assert [tuple(r) for r in wh.rebuild_if_known(d2).collect()] == [("store", "S-9", 1)]
    assert {r.sales_date for r in wh.daily_sales().collect()} == {d1}


def test_weather_without_a_date_is_staged_once(spark, sf001):
    odd_day = F.regexp_replace("body", r'("time": ?\[)"[^"]*"', '$1"no date"')
    resp = weather._responses(spark, sf001).where("http_status = 200").limit(1).withColumn("body", odd_day)
    rows = weather.weather_candidates(resp)
    once = weather.reduce_weather(rows)
    assert once.where("observation_date is null").count() == 1
    assert weather.merge_weather_state(once, rows).count() == once.count()


def test_a_day_without_a_usable_response_stays_pending(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    busy = made_up_responses(spark).where("response_id = 1")
    stores = spark.createDataFrame([], "store_id string, store_name string, city string, region string")
    products = spark.createDataFrame([], "product_id string, product_name string, category string")
    wh = orders.OrderWarehouse(spark, str(tmp_path / "wh"), busy, stores, products, new=True)
    with pytest.raises(orders.ExtractFailed):
        wh.run_day(day)
    steps = {r.step_name: r.status for r in wh.read_log().collect()}
    assert steps["extract_orders"] == "error" and "build_analytics" not in steps
    assert orders.pending_days(wh.read_log(), day, day, dt.date(2024, 2, 1)).count() == 1


def test_daily_sales_order_count_sums_to_staged_count(spark, sf001):
    total = order_jobs.daily_product_sales(spark, sf001).agg(F.sum("order_count")).first()[0]
    assert total == order_jobs.staged_orders(spark, sf001).count()


def test_customer_history_laws(spark, sf001):
    v = customers.customer_scd2(spark, sf001)
    assert v.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    gaps = v.withColumn("nxt", F.lead("valid_from").over(w)).where(
        F.col("nxt").isNotNull() & (F.date_add("valid_to", 1) != F.col("nxt")))
    assert gaps.count() == 0
    assert v.select("customer_key").distinct().count() == v.count()


def test_user_snapshot_laws(spark, sf001):
    snap = users.user_snapshot(spark, sf001)
    opened = snap.groupBy("uuid").agg(F.count_if(F.col("valid_to") == F.lit(users.OPEN_END)).alias("o"))
    assert opened.where("o != 1").count() == 0


def test_weather_staging_is_idempotent(spark, sf001):
    mart = weather.WeatherMart(spark, f"{spark.conf.get('spark.checkpoint.dir')}/wm-test", new=True)
    resp = weather._responses(spark, sf001)
    mart.stage(resp.where("requested_date <= '2024-06-30'"))
    mart.stage(resp.where("requested_date > '2024-03-01'"))
    mart.stage(resp)
    got = sorted(map(tuple, mart.staged_rows().collect()))
    assert got == sorted(map(tuple, weather.staged_weather(spark, sf001).collect()))
