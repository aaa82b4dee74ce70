import datetime as dt
import random

import pytest
from pyspark.sql import Window, functions as F

from tidewater.operators import changes, dimensional, keys, quality, rows


def test_dense_keys_are_gapless_in_order_across_partitions(spark):
    values = random.Random(7).sample(range(100000), 500)
    df = spark.createDataFrame([(v, f"n{v}") for v in values], "v bigint, name string").repartition(7)
    got = [(r.key, r.v) for r in keys.dense_keys(df, ["v"], "key").orderBy("key").collect()]
    assert got == list(enumerate(sorted(values), start=1))


def test_numbered_within_matches_row_number_with_a_hot_group(spark):
    rng = random.Random(11)
    # One group holds most rows so that it spans several range partitions; one group is NULL.
    data = [("hot", rng.randrange(10**6)) for _ in range(3000)] + \
        [(f"g{i % 7}", rng.randrange(10**6)) for i in range(300)] + [(None, 5), (None, 1)]
    df = spark.createDataFrame(data, "g string, v bigint").repartition(9)
    got = keys.numbered_within(df, ["g"], ["v"], "n")
    assert got.columns == ["g", "v", "n"]
    w = Window.partitionBy("g").orderBy("v")
    want = df.withColumn("n", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_dense_keys_start_and_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    assert keys.dense_keys(df, ["v"], "key", start=5).count() == 0


def test_extend_keys_keeps_existing_and_continues_in_id_order(spark):
    existing = spark.createDataFrame([(10, 1), (20, 2)], "id bigint, key bigint")
    later = spark.createDataFrame([(30,), (5,), (20,), (None,)], "id bigint")
    got = sorted(tuple(r) for r in keys.extend_keys(existing, later, "id", "key").collect())
    assert got == [(5, 3), (10, 1), (20, 2), (30, 4)]


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(rnd.randint(0, 20), rnd.randint(0, 5), i, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(data, "k int, o int, tie int, v string")
    got = {r.k: r.v for r in rows.latest_per_key(df, ["k"], ["o", "tie"]).collect()}
    want = {}
    for k, o, tie, v in sorted(data, key=lambda x: (x[1], x[2])):
        want[k] = v
    assert got == want


def test_neighbour_values_match_a_plain_window(spark):
    rnd = random.Random(11)
    base = dt.datetime(2016, 1, 1)
    data = [(i, base + dt.timedelta(seconds=rnd.randint(0, 3 * 86400)), float(rnd.randint(1, 50)))
            for i in range(400)]
    data += [data[5], data[17]]  # exact copies stay adjacent
    df = (spark.createDataFrame(data, "id bigint, ts timestamp_ntz, v double")
          .withColumn("d", F.to_date("ts")))
    got = rows.neighbour_values(df, ["d"], "ts", "id", "v")
    w = Window.partitionBy("d").orderBy("ts", "id")
    want = df.withColumn("prev_value", F.lag("v").over(w)).withColumn("next_value", F.lead("v").over(w))
    cols = ["id", "ts", "v", "prev_value", "next_value"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("b", 5)], "g string, v int")
    got = rows.top_n_per_group(df, ["g"], [F.desc("v")], 2, "r").orderBy("g", "r").collect()
    assert [(r.g, r.v, r.r) for r in got] == [("a", 3, 1), ("a", 2, 2), ("b", 5, 1)]


def test_upsert_is_idempotent_and_respects_order(spark):
    target = spark.createDataFrame([(1, "old", 10, 100), (2, "keep", 10, 200)], "k int, v string, o int, serial int")
    src = spark.createDataFrame([(1, "new", 20, 999), (1, "newer", 30, 998), (2, "stale", 5, 997),
                                 (3, "ins", 1, 996)], "k int, v string, o int, serial int")
    once = changes.upsert(target, src, ["k"], ["o"], update_cols=["v", "o"])
    twice = changes.upsert(once, src, ["k"], ["o"], update_cols=["v", "o"])
    want = [(1, "newer", 30, 100), (2, "keep", 10, 200), (3, "ins", 1, 996)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_insert_new_keeps_first_delivery(spark):
    target = spark.createDataFrame([(1, "a", 1)], "k int, v string, o int")
    src = spark.createDataFrame([(1, "b", 0), (2, "late", 9), (2, "early", 2)], "k int, v string, o int")
    got = sorted(map(tuple, changes.insert_new(target, src, ["k"], ["o"]).collect()))
    assert got == [(1, "a", 1), (2, "early", 2)]


def test_merge_changes_updates_copies_and_inserts(spark):
    target = spark.createDataFrame([(1, 5.0, "x"), (1, 5.0, "x"), (2, 7.0, "y"), (None, 1.0, "z")],
                                   "id bigint, fare double, other string")
    src = spark.createDataFrame([(1, 6.0), (-1, 9.0)], "id bigint, fare double")
    merged, changed = changes.merge_changes(target, src, ["id"], {"fare": "fare"}, {"fare": "fare"})
    got = sorted(map(tuple, merged.select("id", "fare", "other", changed).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [(-1, 9.0, None, True), (1, 6.0, "x", True), (1, 6.0, "x", True),
                   (2, 7.0, "y", False), (None, 1.0, "z", False)]


def test_merge_changes_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, 5.0)], "id bigint, fare double")
    src = spark.createDataFrame([(1, 6.0), (1, 7.0)], "id bigint, fare double")
    with pytest.raises(changes.DuplicateKeyError):
        changes.merge_changes(target, src, ["id"], {"fare": "fare"}, {"fare": "fare"})


def test_delete_where_keeps_rows_whose_test_is_null(spark):
    df = spark.createDataFrame([(60.0,), (None,), (3.0,)], "d double")
    got = [r.d for r in changes.delete_where(df, F.col("d") > 50).collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [3.0, None]


def test_versioned_table_reads_restores_and_logs(spark, tmp_path):
    t = changes.VersionedTable(spark, str(tmp_path / "t"), new=True)
    t.commit(spark.createDataFrame([(1,), (2,)], "a int"), "WRITE")
    v1 = t.read(0).withColumn("_hit", F.col("a") == 2)
    t.commit(v1, "DELETE", affected=F.col("_hit"), keep=~F.col("_hit"), drop=("_hit",))
    assert [r.a for r in t.read().collect()] == [1]
    t.restore(0)
    assert sorted(r.a for r in t.read().collect()) == [1, 2]
    hist = sorted(map(tuple, t.history().collect()))
    assert hist == [(0, "WRITE", 2), (1, "DELETE", 1), (2, "RESTORE", 2)]


def test_replace_partitions_touches_only_requested_dates(spark, tmp_path):
    path = str(tmp_path / "sales")
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([(d1, 1), (d2, 2), (d3, 3)], "day date, n int")
    changes.replace_partitions(spark, first, path, "day", [d1, d2, d3])
    again = spark.createDataFrame([(d1, 10)], "day date, n int")
    changes.replace_partitions(spark, again, path, "day", [d1, d2])
    got = sorted(map(tuple, spark.read.parquet(path).select("day", "n").collect()))
    assert got == [(d1, 10), (d3, 3)]


def test_history_versions_collapse_repeats_and_close_day_before(spark):
    rows_ = [(1, dt.date(2024, 1, 1), "A", None), (1, dt.date(2024, 1, 5), "A", None),
             (1, dt.date(2024, 2, 1), "B", None), (2, dt.date(2024, 3, 1), "C", "x")]
    df = spark.createDataFrame(rows_, "k int, d date, a string, b string")
    v = dimensional.history_versions(df, "k", "d", ["a", "b"])
    got = sorted((r.k, r.valid_from, r.valid_to) for r in v.collect())
    assert got == [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1), dt.date(9999, 12, 31)),
                   (2, dt.date(2024, 3, 1), dt.date(9999, 12, 31))]


def test_bind_versions_uses_inclusive_range(spark):
    versions = spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
                                      (1, dt.date(2024, 2, 1), dt.date(9999, 12, 31))],
                                     "k int, valid_from date, valid_to date")
    fact = spark.createDataFrame([(1, dt.date(2023, 12, 31)), (1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1))],
                                 "k int, at date")
    got = sorted(tuple(r) for r in dimensional.bind_versions(fact, versions, "k", "at").collect())
    assert got == [(1, dt.date(2023, 12, 31), None), (1, dt.date(2024, 1, 31), dt.date(2024, 1, 1)),
                   (1, dt.date(2024, 2, 1), dt.date(2024, 2, 1))]


def test_quality_rules_and_quarantine_reasons(spark):
    df = spark.createDataFrame([(1, 0, None), (2, 5, "s"), (3, -1, None)], "id int, q int, store string")
    rules = [("non_positive_quantity", F.col("q") <= 0), ("unknown_store", F.col("store").isNull())]
    valid, faulty = quality.split_quarantine(df, rules)
    assert [r.id for r in valid.collect()] == [2]
    assert sorted((r.id, tuple(r.reasons)) for r in faulty.collect()) == [
        (1, ("non_positive_quantity", "unknown_store")), (3, ("non_positive_quantity", "unknown_store"))]
    summary = {r.rule: (r.row_count, r.violations, r.status) for r in quality.rule_summary(
        df, {"q_pos": ~(F.col("q") > 0), "known": F.col("store").isNull()}).collect()}
    assert summary == {"q_pos": (3, 2, "WARNING"), "known": (3, 2, "WARNING")}
    nulls = {r.column_name: (r.null_rows, r.passed) for r in quality.null_counts(df, ["id", "store"]).collect()}
    assert nulls == {"id": (0, True), "store": (2, False)}


def test_orphans_and_accepted_values(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id int, parent int")
    parent = spark.createDataFrame([(10,)], "pid int")
    assert sorted(r.id for r in quality.orphans(child, "parent", parent, "pid").collect()) == [2, 3]
    assert sorted(r.id for r in quality.orphans(child, "parent", parent, "pid", nulls_fail=False).collect()) == [3]
    st = spark.createDataFrame([("active",), ("Active",), ("Active",), (None,)], "s string")
    assert sorted(map(tuple, quality.not_accepted(st, "s", ["active"]).collect())) == [("Active", 2)]


def test_cleaning_rules(spark):
    from tidewater.operators.cleaning import clean_measurements, coerce_and_impute, standardize
    df = spark.createDataFrame([(" jean-luc ", " A@X.EE ", "k1"), ("mari", None, None)], "n string, e string, k string")
    got = standardize(df, {"n": "title", "e": "lower"}, required=("k",)).collect()
    assert [(r.n, r.e) for r in got] == [("Jean-Luc", "a@x.ee")]
    m = spark.createDataFrame([(1.26, None), (None, 2.0)], "t double, r double")
    cleaned = clean_measurements(m, {"t": (1, "decimal(5,1)")}, {"r": 0}, required=("t",)).collect()
    assert [(str(r.t), r.r) for r in cleaned] == [("1.3", 0.0)]
    raw = spark.createDataFrame([("1",), ("x",), (None,), ("3",)], "v string")
    assert sorted(r.v for r in coerce_and_impute(raw, ["v"]).collect()) == [1.0, 2.0, 2.0, 3.0]
