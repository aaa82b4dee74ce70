"""Erasure over three tables, and the catalog of columns."""

import duckdb

from tests.helpers import as_multiset, spark_rows
from tidewater.plans import catalog, erasure
from tidewater.session import work_dir
from tidewater.sources.tables import read_source


def test_erased_users_leave_nothing_and_others_stay(spark, odd_dir, sf001):
    for root in (odd_dir, sf001):
        tables = {name: read_source(spark, root, name) for name in erasure.TABLES}
        path = work_dir(spark, "erasure-test")
        record = {r.user_id: r for r in erasure.erase_closed_accounts(spark, tables, path).collect()}
        assert record
        left = {name: spark.read.parquet(f"{path}/{name}.parquet") for name in erasure.TABLES}
        for name, count in (("user_profiles", "profile_rows"), ("user_posts", "post_rows")):
            rows, kept = tables[name].collect(), left[name].collect()
            assert as_multiset(map(repr, kept)) == as_multiset(repr(r) for r in rows if r.user_id not in record)
            assert len(rows) - len(kept) == sum(r[count] for r in record.values())
        gone = {r.email.strip(" ").lower() for r in tables["user_profiles"].collect() if r.email and r.user_id in record}
        assert as_multiset(spark_rows(left["account_status"])) == as_multiset(
            r for r in spark_rows(tables["account_status"]) if r[0].strip(" ").lower() not in gone)
        assert erasure.erase_closed_accounts(spark, left, work_dir(spark, "erasure-again")).count() == 0


def test_catalog_of_every_column(spark, sf001):
    rows = catalog.column_catalog(spark, sf001).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows) > 90
    for r in rows:
        n, known, different = duckdb.sql(
            f'SELECT count(*), count("{r.column_name}"), count(DISTINCT "{r.column_name}") '
            f"FROM '{sf001}/{r.table_name}.parquet'").fetchall()[0]
        assert (r.row_count, r.null_count) == (n, n - known)
        assert abs(r.distinct_count - different) <= max(1, 0.05 * different), r
    types = {(r.table_name, r.column_name): (r.position, r.data_type) for r in rows}
    assert types["user_profiles", "login"] == (4, "struct<uuid:string>")
    assert types["retail_export", "unit_price"][1] == "decimal(10,2)"


def test_catalog_of_an_empty_table_and_of_nested_columns(spark):
    table = spark.createDataFrame([((None,), [1], None), (None, [1, 2], None)], "s struct<a: int>, `x.y` array<int>, n string")
    assert [tuple(r)[3:] for r in catalog.describe_columns("t", table).collect()] == [
        ("struct<a:int>", 2, 1, 1), ("array<int>", 2, 0, 2), ("string", 2, 2, 0)]
    assert [tuple(r)[4:] for r in catalog.describe_columns("t", table.limit(0)).collect()] == [(0, 0, 0)] * 3
