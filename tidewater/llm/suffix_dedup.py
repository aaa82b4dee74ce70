"""Repeated passages, found with a sparse suffix array.

Of all suffixes of all texts only those at minimisers are kept: a suffix stays if
its first ``HEAD`` words have the least hash among some ``AROUND`` neighbours. The
content decides, so every passage of ``LEAST`` words keeps the same suffixes
wherever it occurs. The kept suffixes are sorted by their heads, and equal
neighbours mark passages that may repeat. Around those, matches are extended to
the left and right: each run of ``LEAST`` words there is compared with all others,
and overlapping matches grow together to their full length.

The first occurrence of a passage, by doc_id and position, stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tidewater.llm.jaccard_join import HASHES, KEPT_SETS, mixed
from tidewater.llm.storage import Tables, broadcast_below, freed

#: Words of a passage at least, of a suffix's head, and heads of which one is kept at least.
LEAST, HEAD = 50, 20
AROUND = LEAST - HEAD + 1
BASE = 0x9E3779B97F4A7C15
WORD = re.compile(r"[^ \t\n\v\f\r]+[ \t\n\v\f\r]*")


def powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base & (2**64 - 1), np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def run_hashes(text: str, *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all runs of so many words; none if the text has fewer than ``LEAST``."""
    words = text.encode("utf-8", "replace").split()
    if len(words) < LEAST:
        return [np.zeros(0, np.uint64) for _ in lengths]
    own = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * powers(BASE, len(own)))])
    back = powers(pow(BASE, -1, 2**64), len(own))
    return [mixed((sums[n:] - sums[:-n]) * back[: len(own) - n + 1]) for n in lengths]


def sliding(best, x: np.ndarray, n: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``n`` neighbours."""
    width = 1
    while 2 * width <= n:
        x, width = best(x[:-width], x[width:]), 2 * width
    return best(x[: len(x) - (n - width)], x[n - width :]) if n > width else x


def minimisers(heads: np.ndarray) -> np.ndarray:
    """Positions whose hash is the least among some ``AROUND`` neighbours."""
    if len(heads) < AROUND:
        return np.zeros(0, np.int64)
    least = np.pad(sliding(np.minimum, heads, AROUND), AROUND - 1)
    return np.flatnonzero(sliding(np.maximum, least, AROUND) == heads)


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def merged(first: list[int], later: list[int]) -> list[dict]:
    """Passages from the starts of runs that occur here first, and of those that occurred before."""
    masks = []
    for starts in (first, later):
        mask = np.zeros(max([*first, *later]) + LEAST, bool)
        for at in starts:
            mask[at : at + LEAST] = True
        masks.append(mask)
    return ([{"start": a, "stop": b, "repeats": False} for a, b in runs(masks[0] & ~masks[1])]
            + [{"start": a, "stop": b, "repeats": True} for a, b in runs(masks[1])])


def text_ids(text: Column) -> list[Column]:
    """128 bits that stand for a text, as two columns."""
    return [F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")]


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(a, b, first_id, copies, spans) for every text that shares a passage with another or has it twice.

    ``docs`` has doc_id and text; other columns are ignored. a and b are the
    text's ``text_ids``, first_id the least doc_id with this text, copies how
    many rows have it. spans holds (start, stop, repeats) in words: what repeats
    an earlier passage, and what is repeated elsewhere later. Passages lie within
    one text and have ``LEAST`` words or more, so shorter, empty and NULL texts
    have none; an empty table gives no rows.
    """
    tables = Tables(spark, "suffixes")
    docs = docs.select("doc_id", "text", *text_ids(F.col("text"))).where("text is not null")
    texts = tables.store(docs.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                         "texts")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in freed(batches):
            heads, places = [np.zeros(0, np.uint64)], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("a").to_pylist()):
                # A copy has the same suffixes at the same places.
                found = np.zeros(0, np.uint64) if own in given else run_hashes(text, HEAD)[0]
                given.add(own)
                places.append(minimisers(found))
                heads.append(found[places[-1]])
            row = pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places]))
            yield pa.record_batch([pa.array(np.concatenate(heads).view(np.int64)), batch.column("a").take(row),
                                   batch.column("b").take(row),
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int32))],
                                  ["head", "a", "b", "at"])
            if len(given) > KEPT_SETS:
                given.clear()

    # Heads and runs are counted before they are joined, so a passage that a third of all texts has fills no task.
    kept = tables.store(docs.select("a", "b", "text").mapInArrow(suffixes, "head bigint, a bigint, b bigint, at int"),
                        "suffixes")
    where = F.xxhash64("a", "b", "at")
    twice = kept.groupBy("head").agg(F.min(where).alias("low"), F.max(where).alias("high")).where("low != high")
    marked = tables.store(kept.join(twice, "head", "left_semi").groupBy("a", "b").agg(
        F.collect_set("at").alias("places")), "marked")
    tables.drop("suffixes")
    chosen = texts.join(marked, ["a", "b"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freed(batches):
            hashes, starts = [np.zeros(0, np.uint64)], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                found = run_hashes(text, LEAST)[0]
                near = np.zeros(len(found) + LEAST, bool)
                for at in places:
                    near[max(at + HEAD - LEAST, 0) : at + 1] = True
                starts.append(np.flatnonzero(near[: len(found)]))
                hashes.append(found[starts[-1]])
            row = pa.array(np.repeat(np.arange(len(starts)), [len(s) for s in starts]))
            yield pa.record_batch([pa.array(np.concatenate(hashes).view(np.int64)),
                                   *[batch.column(c).take(row) for c in ("first_id", "a", "b")],
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *starts]).astype(np.int32))],
                                  ["run", "first_id", "a", "b", "at"])

    once = docs.join(broadcast_below(chosen, 500_000), ["a", "b"]).where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    kind = dict(texts.dtypes)["first_id"]
    found = tables.store(once.select("text", "places", "first_id", "a", "b").mapInArrow(
        extend, f"run bigint, first_id {kind}, a bigint, b bigint, at int"), "runs")
    place = F.struct("first_id", "a", "b", "at")
    found = found.join(found.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                       .where("low != high").select("run", "low"), "run")
    starts = found.groupBy("a", "b").agg(F.collect_set(F.when(place == F.col("low"), F.col("at"))).alias("first"),
                                         F.collect_set(F.when(place != F.col("low"), F.col("at"))).alias("later"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freed(batches):
            rows = [merged(f, l) for f, l in zip(batch.column("first").to_pylist(), batch.column("later").to_pylist())]
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(rows, pa.list_(pa.struct(
                [("start", pa.int32()), ("stop", pa.int32()), ("repeats", pa.bool_())])))], ["a", "b", "spans"])

    merged_spans = starts.mapInArrow(merge, "a bigint, b bigint, spans array<struct<start int, stop int, repeats boolean>>")
    passages = tables.store(texts.join(merged_spans, ["a", "b"], "left").where("copies > 1 or spans is not null"),
                            "passages")
    tables.drop("runs")
    return passages


def without_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document or an earlier place has, with n_chars brought up to date.

    All columns stay. Of copies of a text of ``LEAST`` words or more only rows
    with the least doc_id stay, as do rows whose text is NULL, empty or shorter.
    A document that loses all its words is left out.
    """
    found = repeated_passages(spark, docs).select(
        "a", "b", F.struct("first_id", F.expr("transform(filter(spans, s -> s.repeats), s -> struct(s.start, s.stop))")
                           .alias("cuts")).alias("found"))
    records = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record")).select(
        "record", *text_ids(F.col("record.text")))
    rows = records.join(broadcast_below(found, 500_000), ["a", "b"], "left").select("record", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freed(batches):
            record, texts = batch.column("record"), []
            for text, own, doc_id in zip(record.field("text").to_pylist(), batch.column("found").to_pylist(),
                                         record.field("doc_id").to_pylist()):
                texts.append(text if own is None or text is None else left_over(text, own, doc_id))
            stay = pa.array([t is not None or not old.is_valid for t, old in zip(texts, record.field("text"))])
            sizes = pa.array([None if t is None else len(t) for t in texts])
            columns = {"text": pa.array(texts, pa.string()), "n_chars": sizes}
            yield pa.record_batch([columns[f.name].cast(f.type) if f.name in columns else record.field(i)
                                   for i, f in enumerate(record.type)], names=[f.name for f in record.type]).filter(stay)

    return rows.mapInArrow(cut, StructType(docs.schema.fields))


def left_over(text: str, found: dict, doc_id) -> str | None:
    """What stays of a text; None if nothing does."""
    words = WORD.findall(text)
    if len(words) < LEAST:
        return text
    if doc_id != found["first_id"]:
        return None
    if not found["cuts"]:
        return text
    stay = np.ones(len(words), bool)
    for cut in found["cuts"]:
        stay[cut["start"] : cut["stop"]] = False
    return "".join(w for w, s in zip(words, stay) if s) or None


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once, in each document that has it.

    start and stop count words. repeats is false where the passage occurs first.
    A copy of an earlier document is one passage.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    words = F.size(F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != ""))
    rows = docs.select("doc_id", *text_ids(F.col("text")), words.alias("n_words")).join(
        broadcast_below(repeated_passages(spark, docs), 500_000), ["a", "b"]).where(f"n_words >= {LEAST}")
    later = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("stop"), later.alias("repeats")))
    own = F.when(later | F.col("spans").isNull(), whole).otherwise(F.col("spans"))
    return rows.select("doc_id", F.inline(own))
