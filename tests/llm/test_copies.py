"""Similarity join, passages and fingerprints against brute force."""

import random
import time
from itertools import combinations

import numpy as np

from tests.llm.corpora import ODD, frame, sentence, stored
from tidewater.llm import jaccard_join, simhash, suffix_dedup
from tidewater.llm.components import components
from tidewater.llm.jaccard_join import Closeness
from tidewater.llm.storage import Tables


def edited(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def near_copies() -> list:
    texts = list(ODD)
    for base in range(12):
        text = sentence(100 + base, 20 + 40 * base)
        texts += [text, *[edited(text, 7 * base + k, k) for k in range(1, 9)]]
    return texts


def brute_clusters(texts, how):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + how.words]) for i in range(max(len(w) - how.words + 1, 1))} if w else set())
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= how.percent * len(sets[i] | sets[j]):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def check_links(spark, texts, how):
    docs = frame(spark, texts)
    rows = jaccard_join.linked(spark, docs, how, ["doc_id"]).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        first.setdefault(bytes(r.cluster) if r.cluster else r.doc_id, r.doc_id)
    got = {r.doc_id: (r.n_shingles, first[bytes(r.cluster) if r.cluster else r.doc_id]) for r in rows}
    assert [got[i] for i in range(len(texts))] == brute_clusters(texts, how)


def test_links_equal_brute_force(spark):
    check_links(spark, near_copies(), Closeness(words=3, percent=90))
    check_links(spark, near_copies(), Closeness())


def test_tiles_of_a_large_neighbourhood_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MOST_SETS", 4)
    check_links(spark, near_copies(), Closeness(words=3, percent=90))


def test_a_block_in_common_by_chance_makes_no_neighbourhood(spark, tmp_path):
    # Made-up texts in a ring, each with two short passages that one neighbour has too; only the last two are close.
    passage = [sentence(700 + i, 9) for i in range(60)]
    texts = [f"{sentence(800 + i, 150)} {passage[i]} {sentence(900 + i, 150)} {passage[(i + 1) % 60]}" for i in range(60)]
    texts.append(edited(texts[59], 5, 3))
    how, tables = Closeness(), Tables(spark, "test-neighbourhoods")
    sets = stored(spark, tmp_path / "sets", jaccard_join.document_sets(spark, frame(spark, texts), how, ["doc_id"]))
    node = {r.node: r.doc_id for r in sets.collect()}
    near = jaccard_join.neighbourhoods(spark, tables, sets).collect()
    assert {node[r.node] for r in near} == {59, 60} and len({r.root for r in near}) == 1


def test_unrelated_texts_of_one_neighbourhood_are_compared_fast():
    pick = np.random.default_rng(2)
    sets = [np.unique(pick.integers(0, 2**62, 300).astype(np.uint64)) for _ in range(4000)]
    sets.append(np.unique(np.concatenate([sets[0][5:], sets[1][:3]])))
    began = time.process_time()
    roots = jaccard_join.joined(sets, Closeness())
    assert roots[4000] == roots[0] and len(set(roots)) == 4000
    assert time.process_time() - began < 10


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(3).shuffle(order)
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(59) if i != 30], "a long, b long")
    got = {r.node: r.root for r in components(spark, edges).collect()}
    assert got == {n: min(part) for part in (order[:31], order[31:]) for n in part}


def test_passages_equal_brute_force(spark):
    shared, other = sentence(50, 53), sentence(51, 49)
    texts = [f"{sentence(60 + i, 30 + i)} {shared if i % 2 else other}\n{sentence(80 + i, 40)}" for i in range(8)]
    texts += [f"{shared} {sentence(99, 9)} {shared}", texts[0], *ODD]
    n = suffix_dedup.LEAST
    seen, first = {}, {}
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - n + 1):
            seen.setdefault(tuple(w[j:j + n]), []).append((i, j))
    expected = set()
    for places in seen.values():
        if len(places) > 1:
            expected |= {(i, k) for i, j in places for k in range(j, j + n)}
    first = {i for i, t in enumerate(texts) if t not in texts[:i]}
    docs = frame(spark, texts)
    got = set()
    for r in suffix_dedup.repeated_passages(spark, docs).collect():
        spans = [(0, len(words[r.first_id]))] if r.copies > 1 else [(s.start, s.stop) for s in r.spans]
        if len(words[r.first_id]) >= n:
            got |= {(r.first_id, k) for a, b in spans for k in range(a, b)}
    assert got == {(i, k) for i, k in expected if i in first}
    left = {r.doc_id: r for r in suffix_dedup.without_repeats(spark, docs).collect()}
    assert left[1].text == texts[1] and left[0].text == texts[0] and 9 not in left
    assert shared not in left[3].text and sentence(83, 40) in left[3].text and left[3].n_chars == len(left[3].text)
    assert left[2].text == texts[2] and left[10].text is None and left[11].text == "" and left[19].text == "same text here"


def test_minimisers_leave_no_gap():
    heads = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    kept = suffix_dedup.minimisers(heads)
    assert np.diff(kept).max() <= suffix_dedup.AROUND and len(kept) < 500


def test_fingerprints_and_their_search(spark):
    texts = [sentence(i, 80) for i in range(30)] + [edited(sentence(0, 80), 4, 2), *ODD]
    docs = frame(spark, texts)
    prints = docs.select("text", simhash.text_key(simhash.F.coalesce("text", simhash.F.lit(""))).alias("key")).join(
        simhash.fingerprints(docs), "key").collect()
    assert len(prints) == len(texts)
    own = {r.text: r.fingerprint for r in prints}
    apart = lambda a, b: bin((own[a] ^ own[b]) & (2**64 - 1)).count("1")
    assert apart(texts[0], texts[30]) < 16 < apart(texts[0], texts[1])
    close = [own[texts[0]] ^ m for m in (0, 1, 1 << 62, (1 << 40) + 7, 15)]
    close = [c for c in close if -(2**63) <= c < 2**63]
    index = spark.createDataFrame([(c,) for c in [*close, *own.values(), None]], "fingerprint long")
    found = {(r.query, r.near) for r in simhash.near_fingerprints(index, index, radius=3).collect()}
    every = {*close, *own.values()}
    assert found == {(a, b) for a in every for b in every if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}


def test_next_text_forms_a_ring(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(40)] + [(None, "none")], "doc_id long, text string")
    got = {r.text: r.next_text for r in simhash.with_next_text(docs, 5).collect()}
    assert got == {"t0": "none", "none": "t39", **{f"t{i}": f"t{i - 1}" for i in range(1, 40)}}


def test_empty_tables(spark, tmp_path):
    docs = stored(spark, tmp_path / "d", frame(spark, []))
    assert jaccard_join.linked(spark, docs, Closeness(), ["doc_id"]).count() == 0
    assert suffix_dedup.without_repeats(spark, docs).count() == 0
    assert simhash.fingerprints(docs).count() == 0 and simhash.with_next_text(docs.select("doc_id", "text"), 3).count() == 0
