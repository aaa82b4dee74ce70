"""SimHash: 64-bit fingerprints whose distance follows that of the texts.

Every term, two words that follow each other, votes with its hash: for a set bit
with its weight, against it otherwise. A term's weight is how often it occurs.
The fingerprint has the bits that won. ``near_fingerprints`` finds all
fingerprints within a Hamming radius through permuted block tables. All of it is
made of built-in functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.storage import Tables

BITS = 64
#: Two counters of 32 bits lie in each long, so that half as many sums are needed.
PAIR, HALF = (1 << 32) + 1, (1 << 32) - 1


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def fingerprints(texts: DataFrame) -> DataFrame:
    """(key, fingerprint) of every distinct text in ``texts`` (text); ``key`` is its ``text_key``.

    A NULL text counts as empty; a text of less than two words votes as a whole;
    other columns are ignored; an empty table gives no rows. Votes are summed
    where they arise, so copies and long texts send one row a task.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.transform(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: F.xxhash64(w))
    # The array is named by a lambda's variable, so it is made once.
    terms = F.get(F.transform(F.array(words), lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))), lambda own, i: F.xxhash64(own, F.get(w, i + 1)))), F.lit(0))
    voters = texts.select(text_key(text).alias("key"), terms.alias("terms")).select(
        F.col("key.a").alias("a"), F.col("key.b").alias("b"), F.explode("terms").alias("term"))
    votes = voters.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), *[
        F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(PAIR))).alias(f"v{i}") for i in range(32)])
    won = F.lit(0).cast("long")
    for i in range(32):
        for bit, count in ((i, F.col(f"v{i}").bitwiseAND(F.lit(HALF))), (i + 32, F.shiftrightunsigned(f"v{i}", 32))):
            won = won.bitwiseOR(F.shiftleft((2 * count > F.col("n")).cast("long"), bit))
    return votes.select(F.struct("a", "b").alias("key"), won.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, near, distance): all fingerprints of ``index`` within ``radius`` bits of each of ``queries``.

    Both have a column fingerprint, of which each value counts once; NULL finds
    nothing. The bits form ``blocks`` blocks. At most ``radius`` of them can
    differ, so for some choice of the other blocks both fingerprints agree: a
    table for each choice holds those blocks as its key. Empty tables give no rows.
    """
    if not 0 <= radius < blocks:
        raise ValueError("radius must be below the number of blocks")
    edges = [i * BITS // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(fingerprints: DataFrame, name: str) -> DataFrame:
        own = fingerprints.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("key"))
                         for i, m in enumerate(signed)])
        return own.select(name, F.inline(keys))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("near")))
    found = tables(queries, "query").join(tables(index, "near"), ["table", "key"]).where(distance <= radius)
    return found.select("query", "near", distance.alias("distance")).distinct()


def with_next_text(docs: DataFrame, slices: int) -> DataFrame:
    """``docs`` (doc_id, text) with next_text, that of the next row by falling doc_id; the first follows the last.

    The ids are cut into ``slices`` ranges, each ordered in a task of its own. The
    first row of each range also goes, as a guest, to the end of the one before.
    """
    ids = docs.select("doc_id")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    cuts = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(cuts, lambda cut: cut < F.col("doc_id"))))
    tops = ids.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).orderBy(F.desc("part")).collect()
    hosts = [(top["top"], tops[i - 1]["part"]) for i, top in enumerate(tops)] or [(None, -1)]  # the highest goes to the lowest
    guests = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(top).cast("long").alias("top"), F.lit(host).alias("part")) for top, host in hosts])))
    visiting = docs.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("top"))).select(
        *docs.columns, "part", F.lit(True).alias("guest"))
    everyone = docs.select("*", part.alias("part"), F.lit(False).alias("guest")).unionByName(visiting)
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"))
    return everyone.select(*docs.columns, "guest", F.lead("text").over(order).alias("next_text")).where(
        "not guest").drop("guest")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how like it are those of an edited copy and of another document.

    The edited copy ends in the beginning of the next document, for a third of its length.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edited = F.expr("left(text, char_length(text) - int(char_length(text) div 3))"
                    " || left(next_text, int(char_length(text) div 3))")
    tables = Tables(spark, "simhash")
    rows = with_next_text(docs, int(spark.conf.get("spark.sql.shuffle.partitions"))).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), text_key(F.col("text")).alias("own"),
        text_key(F.col("next_text")).alias("next"), edited.alias("text"))
    rows = tables.store(rows.select("*", text_key(F.col("text")).alias("edited"),
                                    F.sha2(F.col("text").cast("binary"), 256).alias("edited_sha256")), "edited")
    found = tables.store(fingerprints(docs.select("text").unionByName(rows.select("text"))), "fingerprints")
    of = lambda name: found.select(F.col("key").alias(name), F.col("fingerprint").alias(f"{name}_print"))
    rows = rows.drop("text").join(of("own"), "own").join(of("edited"), "edited").join(of("next"), "next")
    text = lambda c: F.lpad(F.hex(c), 16, "0")
    return rows.select("doc_id", "n_chars", "edited_sha256", text("own_print").alias("fingerprint"),
                       text("edited_print").alias("edited_fingerprint"),
                       likeness(F.col("own_print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("own_print"), F.col("next_print")).alias("near_next"))
