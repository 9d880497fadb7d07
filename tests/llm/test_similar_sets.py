import random
from itertools import combinations

import pytest

from streamfold.llm.spot_signatures import WordKinds, fingerprint, likeness, signature_sets, similar_sets, spot_set


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_sets_equal_those_of_all_pairs(spark, least):
    # Made-up texts: families of edited copies that all share a long opening.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "and", "is"] * 25
    opening, texts = rng.choices(words, k=25), [None, "", "one", "one", "the"]
    for _ in range(8):
        family = opening + rng.choices(words, k=rng.randint(5, 90))
        for _ in range(9):
            edited = family[:len(family) - rng.randint(0, 5)]
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += texts[10:20]
    kinds = WordKinds()
    sets = {fingerprint(s): s for s in (spot_set(t, kinds) for t in texts) if len(s)}
    expected = {(a, b): likeness(sets[a], sets[b]) for a, b in combinations(sorted(sets), 2)}
    expected = {pair: found for pair, found in expected.items() if found >= least}
    rows = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint int")
    described = signature_sets(rows, least)
    assert described.count() == len(texts)
    found = similar_sets(described, least).collect()
    assert len(expected) > 50 and len(found) == len(expected)
    assert {(r["fingerprint"], r["other"]): r["likeness"] for r in found} == expected


def test_no_documents_have_no_similar_sets(spark):
    assert similar_sets(signature_sets(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
