"""Tokens, fingerprints, classifiers and licences against the library or plain models."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamfold.llm import bpe, licences, quality, spot_signatures, token_files, toxicity
from streamfold.session import new_work_dir

tokenizers = pytest.importorskip("tokenizers")
LONG = "".join(random.Random(3).choice("abcdeinthro") for _ in range(9000))
# Made-up texts with odd characters, special tokens and very long words.
ODD = ["", None, " \t\n", "It's we'll I'D 'S", "ΑΣ ΣΑΣ ÍİI ŉ ﬁ", "a\x1cb\x1f c\x85d x", "é é 日本語123 ²½ Ⅷ",
       "😀👍🏽 a‍b", "x<|endoftext|>Y<|startoftext|> <|endoftext|", "!" * 700, "the" * 3000 + " end", LONG, "dup", "dup"]


@pytest.fixture(scope="module")
def library():
    made = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    made.no_padding()
    made.no_truncation()
    return made


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_round_trip_equals_the_library(odd_documents, library):
    got = {r["doc_id"]: r for r in bpe.encode_texts(odd_documents, decoded_col="decoded").collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["token_ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_readable_decoding_joins_words(spark):
    df = bpe.encode_texts(spark.createDataFrame([("Crème brûlée today",)], "text string"))
    assert bpe.decode_ids(df, readable=True).first()["decoded"] == "crème brûlée today"


def test_stream_holds_no_more_than_its_lookahead_needs():
    vocabulary = bpe.Vocabulary(bpe.tokenizer_text())
    stream, most, out = bpe.PieceEncoder(vocabulary), 0, []
    for c in LONG:
        out += stream.feed([c])
        most = max(most, len(stream.held))
    symbols = [*LONG[:-1], LONG[-1] + vocabulary.suffix]
    assert out + stream.finish() == vocabulary.merge(symbols)
    assert most <= stream.block + 1


def test_token_files_hold_every_id_in_order(spark, odd_documents, library):
    folder = token_files.write_token_files(odd_documents, new_work_dir(spark, "test_tokens"), shard_bytes=2000)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(token_files.read_manifest(folder)["shards"]) > 1


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = token_files.write_token_files(none, new_work_dir(spark, "test_tokens"))
    assert token_files.read_token_files(spark, folder).count() == 0
    assert spot_signatures.compare_neighbours(none).count() == 0
    assert bpe.token_digests(none).count() == 0
    assert licences.find_licences(none, licences.known_licences(spark)).count() == 0


def test_neighbours_follow_descending_ids(spark, odd_documents):
    got = {r["doc_id"]: r for r in spot_signatures.compare_neighbours(odd_documents, shard_bytes=2000).collect()}
    texts = [t or "" for t in ODD]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        third, after = len(text) // 3, texts[i - 1]
        edited = text[:len(text) - third] + after[:third]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["n_chars"] == len(text) and 0 <= got[i]["near_next"] <= 1
    assert got[12]["fingerprint"] == got[13]["fingerprint"] and got[13]["near_next"] == 1


def test_likeness_is_the_jaccard_similarity():
    x, y = np.arange(10, dtype=np.uint64), np.arange(5, 15, dtype=np.uint64)
    assert spot_signatures.likeness(x, y) == pytest.approx(1 / 3)
    assert spot_signatures.likeness(x, y[:2], 0.8) == 0


def test_licences_in_any_layout(spark):
    text = licences.LICENCE_TEXTS[0][1]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + text.upper().replace(". ", ".\n * ")), (2, "A line.\nreleased under the MIT licence\nEnd."),
            (3, None), (4, ""), (5, text + " And more.")]
    got = {r["doc_id"]: (r["licences"], r["notices"]) for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert got == {1: (["MIT"], []), 2: ([], ["MIT"]), 3: ([], []), 4: ([], []), 5: ([], [])}


def test_whole_licences_and_their_notices_in_any_layout(spark):
    known = licences.whole_licences()
    rows = [(i, "Copyright 2020 Someone\n\n" + text.upper().replace("  ", " ")) for i, (_, text) in enumerate(known)]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert got == {i: [licence] for i, (licence, _) in enumerate(known)}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= {licence for licence, _ in known}


@pytest.mark.parametrize("run, label, least", [(toxicity.run_toxicity, "toxic", 0.75), (quality.run_quality, "quality", 0.95)])
def test_classifiers_on_held_out_rows(spark, data_root, run, label, least):
    scored = run(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").groupBy("predicted", F.col(label).alias("label")).count().collect()
    n = {(r["predicted"], r["label"]): r["count"] for r in rows}
    f1 = 2 * n.get((1, 1), 0) / (2 * n.get((1, 1), 0) + n.get((0, 1), 0) + n.get((1, 0), 0))
    assert f1 > least


def test_classifiers_score_odd_rows_and_one_class(spark, odd_documents):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    good = quality.score_quality(odd_documents, quality.train_quality(odd_documents, labels)).collect()
    bad = toxicity.score_toxicity(odd_documents, toxicity.train_toxicity(odd_documents, labels)).collect()
    assert all(r["quality"] > 0.5 for r in good) and all(r["toxicity"] < 0.5 for r in bad)
    assert len(good) == len(bad) == len(ODD)
