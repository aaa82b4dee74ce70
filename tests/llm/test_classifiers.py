"""Classifiers: accuracy on rows that they haven't learned from, exact counts, and odd rows."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import ODD, WORDS, frame, stored
from tidewater.llm import language_id, quality, toxicity, url_reputation
from tidewater.llm.learning import BUCKETS, held_out


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


@pytest.fixture(scope="module")
def labels(spark, root):
    return spark.read.parquet(f"{root}/labels.parquet")


def test_toxicity_of_held_out_rows(spark, root, labels):
    got = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").groupBy(
        "toxic", "predicted").count().collect()
    n = Counter({(r.toxic, r.predicted): r["count"] for r in got})
    assert n[1, 1] > 0.8 * (n[1, 1] + n[1, 0]) and n[0, 1] < 0.01 * (n[0, 1] + n[0, 0])


def test_every_telling_term_counts(spark):
    # Made-up texts: 1,000 words, each in 30 toxic texts and in no other.
    marks = [f"t{i:03}" for i in range(1000)]
    toxic = [" ".join(marks[(i + 37 * k) % 1000] for k in range(30)) for i in range(1000)]
    docs = frame(spark, toxic + [f"c{i % 50:03} c{i % 7:03}" for i in range(1000)])
    labels = spark.createDataFrame([(i, int(i < 1000)) for i in range(2000)], "doc_id long, toxic int")
    rated = toxicity.scored(spark, frame(spark, marks + ["other"]), docs, labels)
    scores = {r.text: r.score for r in rated.select("record.text", rated["score"]).collect()}
    assert min(scores[m] for m in marks) > scores["other"]


def test_words_that_are_toxic_only_together(spark):
    # Made-up texts: those with one of two words are clean, those with both or neither are toxic, so no word tells anything alone.
    pick = random.Random(3)
    texts = [" ".join([pick.choice(WORDS) for _ in range(20)] + ["group"] * (i % 4 < 2) + ["slur"] * (i % 2 == 0)) for i in range(1600)]
    labels = spark.createDataFrame([(i, int(i % 4 in (0, 3))) for i in range(1600)], "doc_id long, toxic int")
    asked = ["group slur", "group", "slur"]
    rated = toxicity.scored(spark, frame(spark, asked), frame(spark, texts), labels)
    scores = {r.text: r.score for r in rated.select("record.text", rated["score"]).collect()}
    assert scores["group slur"] > 0.9 and max(scores["group"], scores["slur"]) < 0.1


def test_language_of_held_out_rows(spark, root):
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = language_id.document_languages(spark, root).where("held_out").join(langs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_quality_of_held_out_rows(spark, root, labels):
    got = quality.document_quality(spark, root).where(held_out() & ~F.col("base_failed")).join(labels, "doc_id")
    shares = {r.quality: r.kept for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_quality_does_not_depend_on_how_rows_are_stored(spark, root, labels, tmp_path):
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    moved = stored(spark, tmp_path / "d", docs.repartition(7, F.hash("text")))
    one, other = (dict(quality.judged(spark, d, labels).select("doc_id", "good").collect()) for d in (docs, moved))
    assert one == other


def test_quality_reads_word_pairs():
    pairs = lambda text: {int(i) for i in quality.features(text)[0] if i >= 2 * BUCKETS}
    assert len(pairs("one two three")) == 2 and len(pairs("one two three") & pairs("zero one two")) == 1
    assert not pairs("one two") & pairs("two one") and not pairs("one") and not pairs("")


def test_quality_counts_equal_plain_ones(spark, labels):
    texts = [*ODD, "a b c a b c a b c # $", "x y\nx y\n\n \nx y\nz", "\n".join(["w v u t"] * 5)]
    rows = {r.doc_id: r for r in quality.judged(spark, frame(spark, texts), labels).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        again = {k for j in range(len(words) - 2) if runs[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_odd_texts_and_missing_labels(spark, labels):
    docs = frame(spark, ODD)
    none = labels.where("false")
    assert toxicity.scored(spark, docs, docs, none).where("score >= 0.3").count() == 0
    assert toxicity.scored(spark, docs, docs, none).count() == len(ODD)
    assert quality.judged(spark, docs, none).where("kept = base_failed").count() == 0
    got = {r.doc_id: r for r in language_id.identified(spark, docs).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["und"] * 4 + ["en"] and len(got) == len(ODD)
    empty = frame(spark, [])
    assert toxicity.scored(spark, empty, empty, none).count() == 0
    assert quality.judged(spark, empty, none).count() == 0 and language_id.identified(spark, empty).count() == 0


def test_urls(spark):
    urls = ["http://WWW.Example.com/en/1?x=/fr/", "https://a.example.com/en/2", "http://b.com/en/3", "http://net/es/4", "http://b.net/fr",
            "http://bad.org/5", "http://good.org/6", "nothing", "", None, "ftp://x.com", "http://bad.org/5"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    # Made-up outcomes: all 40 documents of one host are poor, those of the others are good.
    more = spark.createDataFrame([(100 + i, f"http://{'bad' if i < 40 else f'h{i}'}.org/{i + 100}", "") for i in range(400)], pages.schema)
    labels = spark.createDataFrame([(100 + i, int(i >= 40)) for i in range(400)], "doc_id long, quality int")
    got = {r.page_id: r for r in url_reputation.judged_urls(pages.unionByName(more), labels, url_reputation.RULES).collect()}
    assert [got[i].rule for i in range(12)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", *[None] * 8]
    assert [got[i].verdict for i in range(12)] == ["allow", "block", "allow", "block", "allow", "block", *["allow"] * 5, "block"]
    assert (got[0].host, got[0].path) == ("www.example.com", "/en/1") and (got[9].host, got[9].path) == ("", "")
    assert url_reputation.judged_urls(pages.where("false"), labels, url_reputation.RULES).count() == 0


def test_unlabelled_hosts_take_their_domains_reputation(spark):
    # Made-up outcomes: all pages of one domain's three known hosts are poor, those of 30 other domains are good.
    urls = [f"http://h{i % 3}.{'bad' if i < 60 else f'good{i % 30}'}.org/{i}" for i in range(360)]
    urls += ["http://new.bad.org/x", "http://new.good1.org/x", "http://new.other.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(360)], "doc_id long, quality int")
    got = {r.page_id: r for r in url_reputation.judged_urls(pages, labels, url_reputation.RULES).collect()}
    assert [got[i].verdict for i in (360, 361, 362)] == ["block", "allow", "allow"]
    assert got[360].poor_share > 0.9 > 0.5 > got[362].poor_share > got[361].poor_share


def test_hosts_with_one_labelled_page_each(spark):
    pages = spark.createDataFrame([(i, f"http://h{i}.org/{i}") for i in range(5)], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(5)], "doc_id long, quality int, toxic int")
    got = url_reputation.judged_urls(pages, labels, url_reputation.RULES).collect()
    assert len(got) == 5 and all(0 < r.poor_share < 1 for r in got)
