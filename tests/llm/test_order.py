"""Packing, sharding and mixing: every row comes back once, where the laws put it."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import ODD, frame, sentence, stored
from tidewater.llm import mixing, packing, sharding


def test_packed_ids_are_the_tokenizers_and_leave_no_gap(spark, tmp_path):
    texts = ODD + ["a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "x<|endoftext|>  y z\n<|endoftext|>é"]
    docs = stored(spark, tmp_path / "d", frame(spark, texts).repartition(3))
    pieces = packing.pack(spark, docs, length=64).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p.start)
        ids = b"".join(bytes(p.token_ids) for p in own)
        expected = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [int.from_bytes(ids[j:j + 4], "little") for j in range(0, len(ids), 4)] == expected
        assert [p.start for p in own] == [sum(q.length for q in own[:j]) for j in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(expected)}
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for n, own in by_sequence.items():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:j]) for j in range(len(own))]
        assert sum(p.length for p in own) == 64 or n == len(by_sequence) - 1
    first = packing.sequences(packing.pack(spark, docs, length=64)).where("sequence_id = 0").first()
    assert bytes(first.token_ids) == b"".join(bytes(p.token_ids) for p in by_sequence[0])


def test_shards_hold_every_row_once(spark, tmp_path):
    docs = stored(spark, tmp_path / "d", frame(spark, ODD * 7, [i % 20 for i in range(len(ODD) * 7)]))
    got = sharding.shuffled_shards(spark, docs, 5, bucket_bytes=200_000).collect()
    assert Counter((r.record.doc_id, r.record.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(5)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    sharding.write_shards(sharding.shuffled_shards(spark, docs, 5), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(got)


@pytest.mark.parametrize("weights", [[5, 3, 1, 1, 0.01], [0.9, 0.1], [0.5] + [0.5 / 19] * 19, [1 + i % 7 for i in range(150)]])
def test_turns_stay_within_one_block_of_the_weights(weights):
    share = np.array(weights) / sum(weights)
    blocks = [int(x) + 2 for x in share * 20_000]
    found = mixing.turns(blocks, weights)
    assert np.bincount(found).tolist() == blocks
    for s, x in enumerate(share):
        assert np.abs(np.cumsum(found[:20_000] == s) - x * np.arange(1, 20_001)).max() < 1


def test_many_sources_keep_their_weights(spark):
    docs = spark.createDataFrame([(i, f"s{i % 100}") for i in range(3000)], "doc_id long, source string")
    weights = {f"s{i}": 1.0 + (i >= 90) for i in range(100)}
    got = mixing.mixed(spark, docs, ["doc_id"], weights, block_rows=1).orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(3000))
    for n in (110, 550, 1100):
        seen = Counter(r.record.source for r in got[:n])
        assert all(seen[s] == w * n / 110 for s, w in weights.items())


def test_mixture_keeps_weights_and_rows(spark):
    docs = frame(spark, [sentence(i, 3) for i in range(600)] + [None])
    weights = {"src0": 2.0, "src1": 1.0, "src2": 1.0, None: 1.0}
    got = mixing.mixed(spark, docs, ["doc_id"], weights, block_rows=4).orderBy("slot", "offset").collect()
    assert sorted(r.record.doc_id for r in got) == list(range(601))
    assert len({(r.slot, r.offset) for r in got}) == len(got)
    seen = Counter(r.record.source for r in got[:200])
    assert abs(seen["src0"] - 80) <= 4 and abs(seen["src1"] - 40) <= 4 and abs(seen[None] - 40) <= 4
    for s in weights:
        own = [r.record.doc_id for r in got if r.record.source == s]
        assert own == sorted(own)


@pytest.mark.parametrize("run", [lambda s, d: packing.pack(s, d), lambda s, d: sharding.shuffled_shards(s, d, 3),
                                 lambda s, d: mixing.mixed(s, d, ["doc_id"])])
def test_empty_table(spark, run):
    assert run(spark, frame(spark, []).select("doc_id", "text", "source")).count() == 0
