"""Language filters: sets against the filter's answers, held-out documents and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from streamfold.llm import language_filters as lf


def test_filter_knows_every_ngram_and_few_others():
    rng = np.random.default_rng(2)
    known = {f"l{i}": rng.integers(0, 2 ** 32, 3000, dtype=np.uint32).tolist() for i in range(11)}
    made = lf.LanguageFilter.of(known)
    assert made.slices.shape == (2, lf.PLACES)
    for i, grams in enumerate(known.values()):
        one, two, three = made.places(np.array(grams, np.uint32))
        bits = made.slices[i // 8]
        assert ((bits[one] & bits[two] & bits[three]) >> i % 8 & 1).all()
    one, two, three = made.places(rng.integers(0, 2 ** 32, 100_000, dtype=np.uint32))
    assert ((made.slices[0][one] & made.slices[0][two] & made.slices[0][three]) & 1).mean() < 0.001


def test_ngrams_of_blocks_equal_those_of_the_whole_text(monkeypatch):
    text = "Été, the 3rd\tNO-one " * 9
    plain = " ".join(["", *"".join(c if c.isalpha() else " " for c in text.lower()).split(), ""]).encode()
    want = [int.from_bytes(plain[i:i + 4], "little") for i in range(len(plain) - 3)]
    for size in (7, 1 << 20):
        monkeypatch.setattr(lf, "BLOCK_BYTES", size)
        assert np.concatenate(list(lf.ngrams(text))).tolist() == want


def test_held_out_documents_are_identified(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = lf.run_identify_languages(spark, os.path.join(data_root, "sf0.01")).where("held_out") \
        .join(documents.select("doc_id", "lang", "n_chars"), "doc_id").where("n_chars >= 50")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() > 150 and right >= 0.97


def test_odd_texts_and_tables(spark):
    # Made-up texts without letters, in one script and in another.
    texts = [None, "", " 12 !", "👍", "a", "the other house", "日本語" * 400_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, language string")
    learned = spark.createDataFrame(
        [(i, "the house and the other one" if i % 2 else "日本語の本と日本", "en" if i % 2 else "ja") for i in range(40)]
        + [(99, None, "en"), (98, "no language", None), (None, "no id", "en")], "doc_id long, text string, lang string")
    got = [r["language"] for r in lf.identify_languages(table, lf.learn_languages(learned)).orderBy("doc_id").collect()]
    assert [x["lang"] for x in got[:4]] == ["und"] * 4 and {x["score"] for x in got[:4]} == {0.0}
    assert [x["lang"] for x in got[5:]] == ["en", "ja"] and all(0 <= x["score"] <= 1 for x in got)
    nothing = lf.learn_languages(learned.limit(0))
    assert {r["language"]["lang"] for r in lf.identify_languages(table, nothing).collect()} == {"und"}
