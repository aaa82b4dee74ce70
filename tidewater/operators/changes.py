"""Incremental loads and table changes on plain Parquet.

Each operator takes the current table as a DataFrame and returns the next
one; writing it is a separate, ordinary Spark write. Tables are never
overwritten in place while they are being read: versions go to new folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tidewater.operators.rows import first_per_key, latest_per_key


class DuplicateKeyError(ValueError):
    """A change set holds the same key more than once."""


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def upsert(target: DataFrame, source: DataFrame, keys: list[str], order: list[str],
           update_cols: list[str] | None = None) -> DataFrame:
    """Insert new keys, update existing ones (SCD type 1).

    ``order`` ranks versions of a row: the source is reduced to its latest
    row per key, and a target row is replaced only by a source row that is
    not older. Columns outside ``update_cols`` keep the target's values on a
    match. Only target rows whose key occurs in the source take part in the
    join; the rest pass through an anti join against the (small) key set.
    """
    cols = target.columns
    update_cols = update_cols or [c for c in cols if c not in keys]
    src = latest_per_key(source.select(*cols), keys, order)
    src_keys = src.select(*keys)
    untouched = target.join(src_keys, keys, "left_anti")
    touched = target.join(src_keys, keys, "left_semi")
    t, s = touched.alias("t"), src.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    merged = t.join(s, cond, "full_outer")
    s_wins = F.col(f"s.{keys[0]}").isNotNull() & (
        F.col(f"t.{keys[0]}").isNull()
        | (F.struct(*[F.col(f"s.{o}") for o in order]) >= F.struct(*[F.col(f"t.{o}") for o in order])))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"s.{c}"), F.col(f"t.{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(s_wins, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"t.{keys[0]}").isNull(), F.col(f"s.{c}"))
                       .otherwise(F.col(f"t.{c}")).alias(c))
    return untouched.unionByName(merged.select(*out))


def insert_new(target: DataFrame, source: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add source rows whose key the target lacks; the first source row per key wins."""
    src = first_per_key(source.select(*target.columns), keys, order)
    return target.unionByName(src.join(target.select(*keys), keys, "left_anti"))


def require_unique(df: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when any key occurs more than once."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    if not dup.isEmpty():
        raise DuplicateKeyError(f"change set has repeated keys on {keys}")


def merge_changes(target: DataFrame, source: DataFrame, keys: list[str],
                  updates: dict[str, str], inserts: dict[str, str]) -> tuple[DataFrame, Column]:
    """MERGE: matched target rows take ``updates`` (target column -> source column),
    unmatched source rows are inserted with ``inserts`` and NULL elsewhere.

    The source must have unique keys. Target rows whose key is not in the
    source pass through an anti join; only the touched rows meet the source
    in the outer join. Returns the new table and a Column flagging the
    matched or inserted rows, for counting with ``observe``.
    """
    require_unique(source, keys)
    src_cols = list(dict.fromkeys([*keys, *updates.values(), *inserts.values()]))
    s = (source.select(*[F.col(c).alias(f"_s_{c}") for c in src_cols])
         .withColumn("_s_present", F.lit(True)))
    src_keys = source.select(*keys)
    untouched = target.join(src_keys, keys, "left_anti")
    touched = target.join(src_keys, keys, "left_semi").withColumn("_t_present", F.lit(True))
    joined = touched.join(s, [F.col(k) == F.col(f"_s_{k}") for k in keys], "full_outer")
    t_in = F.col("_t_present").isNotNull()
    s_in = F.col("_s_present").isNotNull()
    out = []
    for c in target.columns:
        dtype = target.schema[c].dataType
        if c in keys:
            val = F.when(t_in, F.col(c)).otherwise(F.col(f"_s_{c}"))
        else:
            matched_val = F.col(f"_s_{updates[c]}") if c in updates else F.col(c)
            insert_val = F.col(f"_s_{inserts[c]}") if c in inserts else F.lit(None)
            val = F.when(t_in & s_in, matched_val).when(t_in, F.col(c)).otherwise(insert_val)
        out.append(val.cast(dtype).alias(c))
    merged = joined.select(*out, F.lit(True).alias("_changed"))
    result = untouched.withColumn("_changed", F.lit(False)).unionByName(merged)
    return result, F.col("_changed")


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: assigned columns change only where ``cond`` is true."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """DELETE ... WHERE: drop rows where ``cond`` is true; a NULL test keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def read_with_added(spark: SparkSession, path: str, columns: dict[str, Column]) -> DataFrame:
    """A Parquet table whose newer files have further ``columns``; older rows get them by their expressions.

    No file is rewritten. A NULL in such a column counts as one of an older row.
    """
    rows = spark.read.option("mergeSchema", True).parquet(path)
    return rows.withColumns({name: F.coalesce(name, value) if name in rows.columns else value
                             for name, value in columns.items()})


class VersionedTable:
    """A Parquet table kept as full snapshots, one folder per version.

    ``{path}/data/version=K`` holds version K and ``{path}/log/version=K`` its
    change record (operation and affected rows). Reading a version is a
    partition-pruned scan; restoring writes an old version as a new one.
    """

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        """``new=True`` declares a folder this run just created, so no version exists yet."""
        self.spark = spark
        self.path = path.rstrip("/")
        self._latest: int | None = None
        self._known = new

    def _next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def latest_version(self) -> int | None:
        if self._known:
            return self._latest
        try:
            row = self.history().agg(F.max("version")).first()
        except AnalysisException:
            row = None
        self._latest = None if row is None or row[0] is None else int(row[0])
        self._known = True
        return self._latest

    def commit(self, df: DataFrame, operation: str, affected: Column | None = None,
               keep: Column | None = None, drop: tuple[str, ...] = ()) -> int:
        """Write ``df`` as the next version and log how many rows the change touched.

        ``affected`` flags the rows to count (default: every row); ``keep``
        filters the rows to store, after counting, so a delete can count the
        rows it removes. Counting rides along the write (``observe``), so the
        data is scanned once. ``drop`` lists helper columns not to store.
        """
        version = self._next_version()
        obs = Observation(f"commit_{version}")
        data = df.withColumn("_affected", affected if affected is not None else F.lit(True))
        observed = data.observe(obs, F.count_if(F.coalesce(F.col("_affected"), F.lit(False))).alias("rows"))
        if keep is not None:
            observed = observed.where(keep)
        observed.drop("_affected", *drop).write.mode("overwrite").parquet(
            f"{self.path}/data/version={version}")
        self.record(version, operation, obs.get["rows"])
        return version

    def record(self, version: int, operation: str, rows: int) -> None:
        log = self.spark.createDataFrame([(version, operation, int(rows))],
                                         "version int, operation string, rows_affected bigint")
        log.drop("version").write.mode("overwrite").parquet(f"{self.path}/log/version={version}")
        self._latest, self._known = version, True

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it stood at ``version`` (default: the latest)."""
        v = self.latest_version() if version is None else version
        return (self.spark.read.option("basePath", f"{self.path}/data").parquet(f"{self.path}/data")
                .where(F.col("version") == F.lit(v)).drop("version"))

    def restore(self, version: int) -> int:
        """Make ``version`` current again by committing its rows as a new version."""
        return self.commit(self.read(version), "RESTORE")

    def history(self) -> DataFrame:
        """Version, operation and affected row count per committed version."""
        return (self.spark.read.parquet(f"{self.path}/log")
                .select(F.col("version").cast("int"), "operation", "rows_affected"))


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str,
                       values: list) -> None:
    """Replace the stored partitions ``partition_col in values`` with ``rows``.

    Partitions present in ``rows`` are overwritten dynamically; requested
    values that came out empty are overwritten with no rows, so their old rows
    are gone. Other partitions are untouched. ``rows`` are computed once.
    """
    rows = rows.where(F.col(partition_col).isin(list(values))).checkpoint()
    # One file a partition, unless adaptive execution splits a large one.
    (rows.repartition(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    present = {r[0] for r in rows.select(partition_col).distinct().collect()}
    empty_schema = rows.drop(partition_col).schema
    for value in values:
        if value not in present:
            (spark.createDataFrame([], empty_schema).write.mode("overwrite")
             .parquet(f"{path}/{partition_col}={value}"))
