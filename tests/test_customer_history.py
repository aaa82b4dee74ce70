"""The stored customer history: late updates, keys that survive, and merges that change nothing."""

import datetime as dt

from tests.helpers import as_multiset, spark_rows
from tidewater.plans import customers
from tidewater.plans.customer_history import VERSION, CustomerHistory

SCHEMA = ("update_id long, customer_id long, first_name string, last_name string, segment string, city string, "
          "effective_date date, received_at timestamp")


def update(number, customer, city, day, received=None):
    # Made-up customers.
    return (number, customer, "A", " B ", "retail", city, dt.date(2024, 1, day), dt.datetime(2024, 2, received or number))


def test_a_late_update_repairs_its_neighbours_and_keeps_the_keys(spark, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    first = [update(1, 7, "x", 1), update(2, 7, "x", 20), update(3, 7, None, 25), update(4, 8, "y", 3)]
    history.merge(spark.createDataFrame(first, SCHEMA))
    before = {(r.customer_id, r.valid_from.day): r for r in history.read().collect()}
    assert sorted(before) == [(7, 1), (7, 25), (8, 3)] and sorted(r.customer_key for r in before.values()) == [1, 2, 3]
    # The update of day 20 changed nothing before; after a late one of day 10 it does.
    late = spark.createDataFrame([update(5, 7, "z", 10), update(6, 9, "q", 5), update(6, 9, "q", 5)], SCHEMA)
    changes = {(r.customer_id, r.valid_from.day): r for r in history.merge(late).collect()}
    assert {k: r.change for k, r in changes.items()} == {
        (7, 1): "changed", (7, 10): "added", (7, 20): "added", (7, 25): "kept", (9, 5): "added"}
    assert changes[7, 1].valid_to == dt.date(2024, 1, 9) and changes[7, 20].city == "x"
    after = {(r.customer_id, r.valid_from.day): r for r in history.read().collect()}
    assert all(after[k].customer_key == r.customer_key for k, r in before.items())
    assert sorted(r.customer_key for r in after.values()) == [1, 2, 3, 4, 5, 6]
    # A correction of day 10 back to the old city removes two versions.
    changes = history.merge(spark.createDataFrame([update(7, 7, "x", 10)], SCHEMA)).collect()
    assert sorted(r.change for r in changes) == ["changed", "kept", "removed", "removed"]
    assert {r.change for r in history.merge(late).collect()} == {"kept"}


def test_merged_history_equals_one_built_from_all_updates(spark, odd_dir, sf001):
    for root in (odd_dir, sf001):
        merged = customers.customer_history_merge(spark, root)
        now = merged.where("change != 'removed'")
        full = customers.customer_versions(customers._updates(spark, root)).select(*VERSION)
        assert as_multiset(spark_rows(now.select(*VERSION))) == as_multiset(spark_rows(full))
        assert now.select("customer_key").distinct().count() == now.count()
        assert {r.change for r in merged.select("change").distinct().collect()} >= {"kept", "added", "changed"}


def test_a_first_load_gives_the_keys_of_the_whole_history(spark, sf001, tmp_path):
    history = CustomerHistory(spark, str(tmp_path))
    history.merge(customers._updates(spark, sf001))
    whole = customers.customer_scd2(spark, sf001).select("customer_key", *VERSION)
    assert as_multiset(spark_rows(history.read())) == as_multiset(spark_rows(whole))
