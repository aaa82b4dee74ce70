import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators.layers import drop_layer, publish
from tidewater.sources import files


def test_typed_csv_load_fails_on_a_bad_value(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("order_id,quantity\n1,2\n2,not-a-number\n", encoding="utf-8")
    df = files.read_csv_typed(spark, str(path), "order_id bigint, quantity int")
    with pytest.raises(Exception):
        df.collect()


def test_json_documents_arrays_objects_and_null(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"k": 1}, {"k": 2}]))
    (tmp_path / "b.json").write_text(json.dumps({"k": 3}))
    (tmp_path / "c.json").write_text("null")
    got = sorted(r.k for r in files.read_json_documents(spark, str(tmp_path), "k int").collect())
    assert got == [1, 2, 3]


def test_csv_round_trip_keeps_padding_and_baltic_letters(spark, tmp_path):
    # Made-up store names with padding and local letters.
    df = spark.createDataFrame([(" Õun ", "šokk;ž"), ("x", None)], "a string, b string")
    files.write_csv_dialect(df, str(tmp_path / "cp"), ";", "windows-1257")
    back = files.read_csv_dialect(spark, str(tmp_path / "cp"), "a string, b string", ";", "windows-1257")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_compaction_writes_at_most_n_sorted_files(spark, tmp_path):
    src = str(tmp_path / "small")
    spark.range(2000).select((F.col("id") * 7919 % 2000).alias("t")).repartition(40).write.parquet(src)
    out = files.compact(spark, src, str(tmp_path / "big"), 3, cluster_by=["t"])
    assert files.data_file_count(spark, str(tmp_path / "big")) <= 3
    assert sorted(r.t for r in out.collect()) == list(range(2000))


def test_compaction_sorts_no_whole_file_at_once(spark, tmp_path, monkeypatch):
    src, kind, largest = str(tmp_path / "small"), type(spark.range(0)), []
    spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("t"), F.col("id").cast("string").alias("s")).repartition(
        40).write.parquet(src)
    sort = kind.sortWithinPartitions

    def watched(df, *columns):
        if "t" in df.columns:
            largest.append(df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return sort(df, *columns)

    monkeypatch.setattr(kind, "sortWithinPartitions", watched)
    out = files.compact(spark, src, str(tmp_path / "big"), 2, cluster_by=["t"])
    assert max(largest) < 3000
    for path in out.inputFiles():
        own = [r.t for r in spark.read.parquet(path).collect()]
        assert own == list(range(own[0], own[0] + len(own)))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, spark.read.parquet(src).collect()))


def test_publish_views_and_tables_for_sql(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    publish(spark, df, "staging", "rows")
    publish(spark, spark.sql("SELECT k, sum(v) AS total FROM staging_rows GROUP BY k"), "marts", "totals",
            kind="table", root=str(tmp_path))
    assert sorted(map(tuple, spark.sql("SELECT * FROM marts_totals").collect())) == [("a", 4), ("b", 2)]
    assert drop_layer(spark, "staging") == ["staging_rows"]
