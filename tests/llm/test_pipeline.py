"""The corpus pipeline from end to end, over made-up documents that its stages must tell apart."""

import corpus_pipeline
from tests.llm.corpora import ODD, frame, sentence


def test_each_stage_takes_effect(spark, tmp_path):
    passage = sentence(500, 70)
    clean = [f"{sentence(i, 80)}" for i in range(40)]
    toxic = [f"{sentence(i, 60)} insultword {sentence(i + 1, 9)}" for i in range(100, 140)]
    shared = [f"{sentence(200 + i, 70)} {passage}" for i in range(3)]
    texts = clean + toxic + [clean[0], clean[1] + " end"] + shared + ODD
    docs = frame(spark, texts)
    docs.unionByName(docs.where("doc_id = 5")).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(len(clean) <= i < len(clean) + len(toxic))) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    now, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, now, str(tmp_path)).write.parquet(str(tmp_path / name))
        columns, now = now.columns, spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert now.columns == columns
            kept[name] = {r.doc_id: r.text for r in now.collect()}
    assert set(kept["toxicity"]) == set(range(len(texts))) - set(range(40, 80))
    assert set(range(40)) <= set(kept["near_copies"]) and not {80, 81} & set(kept["near_copies"])
    cut = kept["repeated_passages"]
    assert passage in cut[82] and passage not in cut[83] and passage not in cut[84]
    assert kept["mixing"] == cut
    assert {r.doc_id for r in now.collect()} == set(cut)
    assert spark.read.parquet(str(tmp_path / "near_copies")).where("doc_id = 5").count() == 1
