"""Dialogues, licences and signatures against versions that handle one text at a time in plain loops."""

import random

import regex

from streamfold.llm.chat import rotate_perspectives
from streamfold.llm.licences import COPYRIGHT_LINE, EQUIVALENT, find_licences
from streamfold.llm.spot_signatures import ANCHORS, CHAIN, WordKinds, compare_neighbours


def plain_perspectives(rows, size):
    talks = {}
    for conv, turn, speaker, text in set(rows):
        turn_key = (turn is not None, turn or 0)
        talks.setdefault(conv, {}).setdefault((turn or 0) // size, []).append(
            (turn_key, "unknown" if speaker is None else speaker, text or ""))
    out = {}
    for conv, parts in talks.items():
        earlier = []
        people = {s for turns in parts.values() for _, s, _ in turns} - {"system"}
        for part in sorted(parts):
            turns = [t[1:] for t in sorted(set(parts[part]))]
            context = [t for i, t in enumerate(earlier) if t not in earlier[i + 1:]]
            for person in people:
                text, learn = "", []
                for speaker, words in context + turns:
                    text += "<|assistant|>\n" if speaker == person else "<|system|>\n" if speaker == "system" \
                        else f"<|user name={speaker}|>\n"
                    if speaker == person:
                        learn.append((len(text), len(words)))
                    text += words + "<|end|>\n"
                out[conv, person, part] = (len(turns), text, learn)
            earlier += [t for t in turns if t[0] == "system"]
    return out


def test_perspectives_equal_plain_ones(spark):
    # Made-up dialogues with repeated, null and unordered turns.
    dice = random.Random(8)
    rows = [(dice.choice([None, 1, 2, 3]), dice.choice([None, *range(12)]), dice.choice([None, "ann", "bo", "system"]),
             dice.choice([None, "", "yes 😀", "no", "why?"])) for _ in range(150)]
    found = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 4)
    assert {(r.conv_id, r.perspective, r.part): (r.n_turns, r.text, [tuple(s) for s in r.learn]) for r in found.collect()} \
        == plain_perspectives(rows, 4)


def plain_lines(text):
    text = regex.sub(COPYRIGHT_LINE, "", (text or "").lower())
    for other, usual in EQUIVALENT:
        text = text.replace(other, usual)
    lines = [" ".join(regex.findall(r"[\p{L}\p{N}]+", line)) for line in text.split("\n")]
    return [line for line in lines if line]


def test_licences_equal_a_search_text_by_text(spark):
    # Made-up licences; documents are made of their lines, whole or with other words between.
    known = [("A", "Use this licence.\nGive it on."), ("B", "Use this license, give it on"), ("C", "Keep the notice"), ("D", "Été: 5 €")]
    dice = random.Random(9)
    lines = ["USE this license", "give it on!", "Copyright (c) 2020 Ann", "keep  the NOTICE.", "été 5", "use this licence give it on", "other words", ""]
    docs = [(i, None if i == 0 else "\n".join(dice.choices(lines, k=dice.randrange(4)))) for i in range(120)]
    wanted = {}
    for i, text in docs:
        own = plain_lines(text)
        whole = {n for n, t in known if " ".join(plain_lines(t)) == " ".join(own)}
        wanted[i] = (sorted(whole), sorted({n for n, t in known if " ".join(plain_lines(t)) in own}))
    found = find_licences(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(known, "licence string, text string"))
    assert {r.doc_id: (r.licences, r.notices) for r in found.collect()} == wanted
    assert any(w for w, _ in wanted.values()) and any(n for _, n in wanted.values())


def plain_signatures(text, kinds):
    words = (text or "").lower().split()
    if not words:
        return set()
    bare = ["".join(filter(str.isalnum, w)) for w in words]
    chains = set()
    for i in range(-1, len(words)):
        if i < 0 or kinds[words[i]] & 3:
            after = [w for w in bare[i + 1:] if w not in ANCHORS][:CHAIN]
            chains.add((bare[i] if i >= 0 else None, *after, *[None] * (CHAIN - len(after))))
    return chains


def test_neighbours_equal_a_comparison_of_plain_signatures(spark):
    dice, common = random.Random(10), sorted(ANCHORS)[:40]
    texts = [None, "", "the", "..."] + [" ".join(dice.choices(common + [f"word{i}," for i in range(30)], k=dice.randrange(1, 60)))
                                        for _ in range(60)]
    texts += texts[-5:]
    kinds = WordKinds()

    def alike(x, y):
        a, b = plain_signatures(x, kinds), plain_signatures(y, kinds)
        return len(a & b) / len(a | b) if a | b else 1.0

    rows = {r.doc_id: r for r in compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        cut = len(own) // 3
        edited = own[:len(own) - cut] + after[:cut]
        assert abs(rows[i].near_next - alike(own, after)) < 1e-9
        assert abs(rows[i].near_edited - alike(own, edited)) < 1e-9
        assert (rows[i].fingerprint == rows[i - 1 if i else len(texts) - 1].fingerprint) == (plain_signatures(own, kinds) == plain_signatures(after, kinds))
