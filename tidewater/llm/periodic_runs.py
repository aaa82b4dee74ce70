"""Periodic runs: stretches of words that repeat with a fixed period, as in looping or templated text.

The Lyndon root of a run is the longest Lyndon word at its place, under some order of
the words or under its reverse. Baier's suffix sorter groups the suffixes in its first
phase so that each ends with the length of its longest Lyndon prefix: that phase gives
the roots for both orders, and no suffix array is needed. Each root is then extended
to both sides as far as words one period apart are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``codes`` (0, 1, ...).

    Suffixes with the same known prefix form a group; groups are visited from the
    highest to the lowest. A visited suffix keeps its prefix for good. That prefix
    is appended to the one of the nearest waiting suffix before it, which thereby
    moves to a new group just above its old one.
    """
    n, groups = len(codes), max(codes, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, code in enumerate(codes):
        members[code].append(i)
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    group, length = list(codes), [1] * n
    # Neighbours among the waiting suffixes; index -1 takes what lies before the first one.
    before, after = list(range(-1, n + 1)), list(range(1, n + 3))
    at = groups - 1
    while at >= 0:
        own = [i for i in members[at] if group[i] == at]
        members[at] = []
        followed: dict[int, int] = defaultdict(int)
        for i in own:  # from left to right
            left, right = before[i], after[i]
            before[right], after[left] = left, right
            followed[left] += 1
        followed.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, times in followed.items():
            moved[times, group[i]].append(i)
        # A suffix followed by more copies sorts higher, so the fewest go right above the old group, last.
        for times, old in sorted(moved, reverse=True):
            new, grown, next_up = len(members), moved[times, old], above[old]
            members.append(grown)
            for i in grown:
                group[i] = new
                length[i] += times * length[own[0]]
            below.append(old)
            above.append(next_up)
            above[old] = below[next_up] = new
        at = below[at]
    return length


class Repeats:
    """Names for all stretches of 1, 2, 4, ... codes, equal where the stretches are, up to a size that never occurs twice."""

    def __init__(self, codes: np.ndarray):
        self.levels, self.n = [codes.astype(np.int64)], len(codes)
        while 2 << len(self.levels) - 1 <= self.n:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            names = np.unique(last[:-half] * (self.n + 1) + last[half:], return_inverse=True)[1]
            if names.max() + 1 == len(names):
                break
            self.levels.append(names)

    def common(self, i: np.ndarray, j: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many codes from ``i`` on equal those from ``j`` on (i < j), or those that end just before them."""
        found = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.levels))):
            names, size = self.levels[k], 1 << k
            a, b = (i - found - size, j - found - size) if backwards else (i + found, j + found)
            fits = (a >= 0) & (b + size <= self.n)
            fits[fits] = names[a[fits]] == names[b[fits]]
            found += size * fits
        return found


def runs(codes: np.ndarray, least: int, exponent: int) -> np.ndarray:
    """(start, length, period) of every run of at least ``least`` codes and ``exponent`` periods, in order."""
    repeats, n, found = Repeats(codes), len(codes), [np.zeros((0, 3), np.int64)]
    for ordered in (codes, codes.max(initial=0) - codes):
        period = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        i = np.flatnonzero(period * exponent <= n)
        p = period[i]
        left = repeats.common(i, i + p, backwards=True)
        length = left + p + repeats.common(i, i + p)
        long = length >= np.maximum(least, exponent * p)
        found.append(np.stack([i - left, length, p], 1)[long])
    return np.unique(np.concatenate(found), axis=0)


def may_run(words: list[bytes], window: int) -> bool:
    """Whether any ``window`` words occur twice; equal stretches always have equal hashes."""
    if len(words) <= window:
        return False
    hashes, size = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while size < window:
        step = min(size, window - size)
        hashes = (hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[:-step] >> np.uint64(29)) + hashes[step:]
        size += step
    hashes = np.sort(hashes)
    return bool((hashes[1:] == hashes[:-1]).any())


def word_runs(words: list[bytes], least: int, exponent: int) -> np.ndarray:
    """The runs of a text's words. Its first and last words but one period are equal, so texts without such a repeat have none."""
    if not may_run(words, -(-least * (exponent - 1) // exponent)):
        return np.zeros((0, 3), np.int64)
    numbers: dict[bytes, int] = {}
    return runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), least, exponent)


def periodic_runs(docs: DataFrame, least: int = 24, exponent: int = 3) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of each row of ``docs`` (doc_id, text).

    Words are separated by ASCII white space. A run is a stretch of at least ``least``
    words and ``exponent`` periods in which words one period apart are equal, and which
    no neighbouring word extends; its period is the smallest such distance. Word numbers
    start from 0 and runs are sorted by start, then period. The collapsed text keeps the
    first period of each run and joins the words left by one space. A NULL or empty text
    has no words and no runs, and collapses to an empty text; repeated rows each give a
    row; other columns are ignored; an empty table gives none.
    """
    if exponent < 2 or least < 2:
        raise ValueError("a run has at least two periods and two words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                own = word_runs(words, least, exponent)
                if len(own):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, own[:, 0] + own[:, 2], 1)
                    np.add.at(edges, own[:, 0] + own[:, 1], -1)
                    kept = [w for w, dropped in zip(words, np.cumsum(edges).tolist()) if not dropped]
                else:
                    kept = words
                sizes.append(len(words))
                found.append(own)
                texts.append(b" ".join(kept))
            flat = np.concatenate([*found, np.zeros((0, 3), np.int64)])
            ends = np.cumsum([0, *map(len, found)])
            spans = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"])
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                                   pa.array(texts, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(search, f"doc_id {kind}, n_words bigint, runs array<{RUN}>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))
