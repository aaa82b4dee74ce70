"""Filling in, periodic runs and vector search, each against a plain version of itself."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import ODD, frame, sentence
from tidewater.llm import vector_search
from tidewater.llm.fill_in_middle import CONTAINER, CharacterStarts, fill_in_middle, restored
from tidewater.llm.periodic_runs import lyndon_lengths, periodic_runs, runs


@pytest.mark.parametrize("text", [
    "", "plain", "é漢\U0001f600x" * 3, "a" * (CONTAINER + 5), "é" * CONTAINER, ("漢" * 20_000 + "b" * 20_000) * 3,
    "".join(random.Random(3).choice("aé漢\U0001f600") for _ in range(90_000)), "漢字かな" * 400 + "a" * 60_000 + "\U0001f600" * 30_000])
def test_character_starts_are_found_in_every_kind_of_container(text):
    starts = CharacterStarts(text.encode())
    assert len(starts) == len(text) + 1
    for k in {0, len(text), *random.Random(5).choices(range(len(text) + 1), k=200)}:
        assert starts.select(k) == len(text[:k].encode())


def test_all_three_forms_of_container_occur():
    mixed = "".join(random.Random(3).choice("aé") for _ in range(50_000)) + "漢" * 15_000 + "a" * 70_000
    short = "漢字" * 100
    kinds = {type(c).__name__ for text in (mixed, short) for c in CharacterStarts(text.encode()).containers}
    assert kinds == {"Array", "Bitmap", "Runs"}


def test_gaps_come_back_whole(spark):
    texts = ODD + ["has <S> in it", "ends in <", "<P", "P><S", "<<<>>>"] + [f"{'é' * (i % 5)}text {i} 漢<" for i in range(300)]
    docs = frame(spark, texts)
    got = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in got.collect()}
    assert len(rows) == len(texts) and fill_in_middle(frame(spark, [])).count() == 0
    for i, text in enumerate(texts):
        text, row = text or "", rows[i]
        assert row.back == text and row.n_chars == len(text)
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
        assert row.output == (suffix + prefix if row.form == "spm" else prefix + suffix) + "<M>" + text[a:b]
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    assert rows[texts.index("has <S> in it")].form == "plain"


def longest_lyndon(word, i):
    lyndon = lambda u: all(u < u[k:] for k in range(1, len(u)))
    return max(j - i for j in range(i + 1, len(word) + 1) if lyndon(word[i:j]))


def all_runs(word, least, exponent):
    """Every maximal stretch of each period, unless a smaller period explains it."""
    found = {}
    for p in range(1, len(word) // exponent + 1):
        start = 0
        for i in range(len(word) - p + 1):
            if i == len(word) - p or word[i] != word[i + p]:
                length = i - start + p
                if i > start and length >= max(least, exponent * p):
                    found.setdefault((start, length), p)
                start = i + 1
    smallest = lambda s, n: next(q for q in range(1, n + 1) if word[s:s + n - q] == word[s + q:s + n])
    return sorted((s, n, p) for (s, n), p in found.items() if smallest(s, n) == p)


def test_runs_of_short_words_in_every_order():
    pick = random.Random(1)
    for _ in range(600):
        word = [pick.randrange(pick.choice((1, 2, 3))) for _ in range(pick.randint(1, 24))]
        codes = [sorted(set(word)).index(c) for c in word]
        assert lyndon_lengths(codes) == [longest_lyndon(codes, i) for i in range(len(codes))]
        assert [tuple(r) for r in runs(np.array(codes), 4, 2).tolist()] == all_runs(word, 4, 2)


def test_runs_of_texts(spark):
    loop = sentence(7, 9)
    texts = ODD + [f"before it {' '.join([loop] * 5)} after it", "same " * 5000, f"{loop} " * 2, ("a b " * 12 + "c ") * 9]
    rows = {r.doc_id: r for r in periodic_runs(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert rows[i].n_words == len(words)
        if len(words) <= 1000:
            found = all_runs(words, 24, 3)
            dropped = {w for s, n, p in found for w in range(s + p, s + n)}
            assert [tuple(r) for r in rows[i].runs] == found
            assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert rows[len(ODD)].collapsed == f"before it {loop} after it"
    assert rows[len(ODD) + 1].collapsed == "same"
    assert periodic_runs(frame(spark, [])).count() == 0


def plain_search(queries, items, k):
    rows = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in items if i != q and len(w) == len(v))
        rows += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(rows)


@pytest.mark.parametrize("largest", [2, 800_000_000])
def test_search_finds_what_a_full_comparison_finds(spark, monkeypatch, largest):
    monkeypatch.setattr(vector_search, "ITEM_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 25)
    pick = random.Random(largest)
    items = [(i, [pick.randint(-largest, largest) for _ in range(12)]) for i in range(700)]
    items += [(1000 + i, v) for i, v in items[:30]] + [(2000 + i, [pick.randint(-5, 5)] * 3) for i in range(10)]
    odd = [(None, [1] * 12), (3000, None), (3001, []), (3002, [None] * 12)]
    table = spark.createDataFrame([(i, v, 0.5, 1) for i, v in items + odd], "id long, v array<long>, score double, rank int")
    got = vector_search.nearest(spark, table.where("id % 20 = 0 or id >= 2000"), table, 7)
    assert sorted(map(tuple, got.collect())) == plain_search([x for x in items if x[0] % 20 == 0 or x[0] >= 2000], items, 7)


def test_search_in_empty_tables_and_of_repeated_rows(spark):
    table = spark.createDataFrame([(1, [2, 1]), (1, [3, 0]), (2, [1, 1]), (2, [1, 1])], "id long, v array<long>")
    assert vector_search.nearest(spark, table.limit(0), table, 3).count() == 0
    assert vector_search.nearest(spark, table, table.limit(0), 3).count() == 0
    got = vector_search.nearest(spark, table, table, 3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 3), (1, 2, 2, 3), (2, 1, 1, 3), (2, 2, 1, 3)]


def test_components_that_are_no_numbers(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [1.0, float("-inf")]), (4, [None, 1.0]), (5, None)]
    got = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("id")
    assert [r.v for r in got.collect()] == [[32, -1], None, None, None, None]
