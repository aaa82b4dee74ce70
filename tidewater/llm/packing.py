"""Concatenate and cut: all documents' tokens form one stream, cut into equal sequences.

Pass one tokenises each document once and notes its offset within its chunk (a
file split, or a partition of a table that has no file). Prefix sums over the
chunk totals, one row a chunk, turn those into offsets in the whole stream. Pass
two cuts every document at the multiples of the sequence length, so a document
that crosses a boundary gives one record on either side. No row moves between
tasks, and only the last sequence of the corpus is short.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.storage import Tables, broadcast_below, freed

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one added token. It is found in texts too; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"
#: Words of which a worker keeps the ids, twice over.
KEPT_WORDS = 40_000


class NotAlone(Exception):
    """White space meets white space: how it splits depends on both sides."""


class ByteTokenizer(dict):
    """Ids as little-endian unsigned 32-bit integers.

    A single space between two other characters always starts a new unit, so
    words are encoded on their own, and this dictionary keeps those of frequent ones.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._older: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        encode = partial(self._encoding.encode, allowed_special="all") if END_OF_TEXT in text else self._encoding.encode_ordinary
        ids = array("I", encode(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(word)
        if ids is None:
            if not word or word[0].isspace() or word[-1].isspace():
                raise NotAlone
            ids = self._ids(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            return self._ids(text)
        try:
            return self._ids(first) + b"".join([self[w] for w in words])
        except NotAlone:
            return self._ids(text)


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_file: str) -> ByteTokenizer:
    return ByteTokenizer(ranks_file)


def tokenized(docs: DataFrame, ranks_file: str, end_id: int = 0) -> DataFrame:
    """doc_id, chunk, start (tokens before it in its chunk), n_tokens, token_ids (with ``end_id`` at the end)."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, chunk, at = byte_tokenizer(ranks_file), None, 0
        for batch in freed(batches):
            starts, sizes, ids = [], [], []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("chunk").to_pylist()):
                if own != chunk:
                    chunk, at = own, 0
                ids.append((tokenizer.encode(text) if text else b"") + end)
                starts.append(at)
                sizes.append(len(ids[-1]) // 4)
                at += sizes[-1]
            yield pa.record_batch([batch.column("doc_id"), batch.column("chunk"), pa.array(starts, pa.int64()),
                                   pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                  ["doc_id", "chunk", "start", "n_tokens", "token_ids"])

    chunk = F.format_string("%s %015d %09d", F.input_file_name(), F.input_file_block_start(), F.spark_partition_id())
    rows = docs.select("doc_id", "text", chunk.alias("chunk"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, chunk string, start bigint, n_tokens bigint, token_ids binary")


def pack(spark: SparkSession, docs: DataFrame, ranks_file: str | None = None, length: int = 1024) -> DataFrame:
    """Pieces of documents, each within one sequence of ``length`` tokens.

    ``docs`` has doc_id and text; other columns are ignored. The stream follows
    the order of the files and their rows. A NULL or empty text is the end token
    alone; repeated rows are packed as often as they occur; an empty table has
    no pieces. Returns doc_id, start (tokens of the document before the piece),
    length, doc_tokens, sequence_id, offset (within the sequence) and token_ids
    (little-endian unsigned 32-bit).
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    stored = Tables(spark, "packing").store(tokenized(docs, ranks_file), "tokens")
    totals = stored.groupBy("chunk").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = stored.join(broadcast_below(bases), "chunk").withColumn("at", F.col("base") + F.col("start"))
    pieces = F.expr(f"""transform(sequence(at div {length}, (at + n_tokens - 1) div {length}), w -> named_struct(
        'sequence_id', w, 'from', greatest(w * {length}, at), 'to', least((w + 1) * {length}, at + n_tokens)))""")
    cut = F.transform(pieces, lambda p: F.struct(
        (p["from"] - F.col("at")).alias("start"), (p["to"] - p["from"]).alias("length"),
        F.col("n_tokens").alias("doc_tokens"), p["sequence_id"].alias("sequence_id"),
        (p["from"] - p["sequence_id"] * length).alias("offset"),
        F.substring("token_ids", (4 * (p["from"] - F.col("at")) + 1).cast("int"),
                    (4 * (p["to"] - p["from"])).cast("int")).alias("token_ids")))
    return placed.select("doc_id", F.inline(cut))


def sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id, doc_ids and token_ids of each whole sequence, from the pieces of ``pack``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("p"))
            .select("sequence_id", F.col("p.doc_id").alias("doc_ids"),
                    F.aggregate("p", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece, its ids as a checksum."""
    pieces = pack(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
