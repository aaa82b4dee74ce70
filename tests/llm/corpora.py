"""Small made-up corpora, with rows as awkward as real ones."""

import random

# All texts here are invented for the tests.
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("n", "rt", "la", "st", "ve", "mm", "dor")]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score double, record string, part int, a long, shard int, chunk string, n_words int, found string")


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def frame(spark, texts, ids=None):
    """Documents with these texts, and columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"src{k % 3}" if k % 7 else None, len(t or ""), 0.5, "r", 1, 2, 3, "c", 4, None)
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path, df):
    df.write.parquet(str(path))
    return spark.read.parquet(str(path))


ODD = [None, "", " ", "\n\t", "one", "Two words", "é ß 漢字 \U0001f600", "x" * 50_000, "a  b \n c", "same text here", "same text here",
       sentence(1, 60), sentence(1, 60), sentence(2, 3000)]
