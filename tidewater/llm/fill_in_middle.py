"""Fill-in-the-middle: texts cut at two characters and put in an order that teaches a model to fill the gap.

Both cuts are given in characters, while texts are stored as bytes. The places where
characters start form a set of byte offsets in containers of 65,536 bytes, each kept
as an array, a bitmap or runs, whichever is smallest. The containers' running totals
lead to the one that holds a cut, and a search within it gives the byte offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CONTAINER = 1 << 16
#: Mark the prefix, the suffix and the middle in the output.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class Array:
    """The members of a container one by one."""

    def __init__(self, members: np.ndarray):
        self.members = np.flatnonzero(members).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.members[k])


class Bitmap:
    """One bit for each place, and how many are set up to each byte."""

    def __init__(self, members: np.ndarray):
        self.bits = np.packbits(members)
        self.upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int32)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.upto, k, "right"))
        k -= int(self.upto[byte - 1]) if byte else 0
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[k])


class Runs:
    """First members of stretches without a gap, and how many members lie before each."""

    def __init__(self, members: np.ndarray):
        edges = np.flatnonzero(np.diff(members, prepend=False, append=False))
        self.starts, sizes = edges[::2], edges[1::2] - edges[::2]
        self.before = np.cumsum(sizes) - sizes

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run] + k - self.before[run])


def container(members: np.ndarray) -> Array | Bitmap | Runs:
    """The smallest form: four bytes a run, two bytes a member, or a bit for each place of a whole container."""
    size, runs = int(members.sum()), int((members[1:] & ~members[:-1]).sum()) + int(members[:1].sum())
    return min([(4 * runs, 0, Runs), (2 * size, 1, Array), (CONTAINER // 8, 2, Bitmap)])[2](members)


class CharacterStarts:
    """The byte offsets at which the characters of a UTF-8 text start, and its end."""

    def __init__(self, text: bytes):
        # All bytes but those that continue a character (10xxxxxx) start one.
        starts = np.append(np.frombuffer(text, np.int8) >= -64, True)
        chunks = [starts[at:at + CONTAINER] for at in range(0, len(starts), CONTAINER)]
        self.containers = [container(c) for c in chunks]
        self.totals = np.cumsum([c.sum() for c in chunks])

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, k: int) -> int:
        """The offset of member ``k``, counted from 0."""
        at = int(np.searchsorted(self.totals, k, "right"))
        return at * CONTAINER + self.containers[at].select(k - (int(self.totals[at - 1]) if at else 0))


def draws(doc_id: object, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """doc_id, n_chars, form, prefix_chars, middle_chars and output of each row of ``docs`` (doc_id, text).

    ``rate`` percent of the texts are cut at two characters drawn by ``seed`` and doc_id:
    into prefix, suffix and middle (form psm), or ``suffix_first`` percent of these into
    suffix, prefix and middle (spm), each part after its mark. The others stay as they are
    (plain, without part sizes), and so do empty texts and those that contain a mark, which
    could not be taken apart again. A NULL text counts as empty, a NULL doc_id as an id
    without characters; repeated rows are cut alike; other columns are ignored; an empty
    table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or b""
                starts, (one, other, keep, order) = CharacterStarts(text), draws(doc_id, seed)
                n = len(starts) - 1
                if not text or keep % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                first, last = sorted((one % (n + 1), other % (n + 1)))
                a, b = starts.select(first), starts.select(last)
                prefix, suffix = PREFIX + text[:a], SUFFIX + text[b:]
                spm = order % 100 < suffix_first
                rows.append((n, "spm" if spm else "psm", first, last - first,
                             (suffix + prefix if spm else prefix + suffix) + MIDDLE + text[a:b]))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                  ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(cut, f"doc_id {kind}, n_chars bigint, form string, prefix_chars bigint, middle_chars bigint, "
                                "output binary").withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from; NULL for an output that lacks a mark."""
    part = lambda i: F.try_element_at(F.split(output, "<[PSM]>"), F.lit(i))
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(part(2), part(4), part(3))).when(form == "spm", F.concat(part(3), part(4), part(2))))


def document_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut for filling in, with hashes of the output and of the text restored from it."""
    cut = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
