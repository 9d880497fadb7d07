"""Collocations against counts taken phrase by phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from streamfold.llm import collocations


def by_brute_force(rows, longest, least, share, most):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        often = [p for p, a in count.items() if len(p) > 1 and a >= least]
        scored = []
        for p in often:
            a = count[p]
            if any(len(q) > len(p) and 100 * count[q] >= share * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q in often):
                continue
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(4)
    words = ["the", "The", "of", "été", "日本", "a\x1cb", " ", "x-y", "'s", *map(str, range(12))]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", "; "]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("fr", "..,\n"), (None, "the the the " * 40), ("en", "of the " * 500)]
    for _ in range(120):
        text = "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(1, 90)))
        rows += [(rng.choice(["en", "en", "de x", None]), text)] * rng.choice([1, 1, 3])
    return rows


def found(spark, rows, **limits):
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    return sorted(map(tuple, collocations.mine_collocations(table, **limits).collect()))


def test_phrases_equal_brute_force(spark):
    rows = made_up_texts()
    assert found(spark, rows) == by_brute_force(rows, 3, 10, 50, 2000)


def test_small_groups_and_extended_prefixes_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP_WORDS", 400)
    rows = made_up_texts()
    limits = {"longest": 4, "least": 5, "share": 70, "most": 25}
    assert found(spark, rows, **limits) == by_brute_force(rows, *limits.values())


def test_chunks_and_merged_subtrees_lose_nothing(monkeypatch):
    for name, value in (("GROUP_WORDS", 40), ("CHUNK_WORDS", 300), ("BLOCK_BYTES", 50)):
        monkeypatch.setattr(collocations, name, value)
    rows = [("en", text or "") for _, text in made_up_texts()]
    batch = pa.RecordBatch.from_pylist([{"lang": x, "text": y} for x, y in rows])
    trees, chunks = collocations.Subtrees(3), 0
    for _, numbers, words in collocations.word_chunks(iter([batch, batch])):
        columns, n = collocations.suffixes(numbers, 3)
        used, at = np.unique(np.concatenate([[0, 1], *columns]), return_inverse=True)
        trees.add(b" ".join([words[w] for w in used[2:]]), np.concatenate([at[2:], n]).reshape(4, -1))
        chunks += 1
    want = Counter()
    for _, text in rows + rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text.translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall("[^ \t]+", piece)
            want.update(" ".join(words[i:i + k]) for k in (2, 3) for i in range(len(words) - k + 1))
    assert chunks > 5
    assert dict(trees.phrases(range(2, 4), 1)) == want


def test_no_documents_have_no_phrases(spark):
    assert found(spark, []) == []
