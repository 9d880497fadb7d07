"""Near duplicates, components, archives, dialogues and decontamination against plain models."""

import random

from streamfold.llm import chat, decontamination, near_duplicates, warc
from streamfold.operators import components
from streamfold.session import new_work_dir
from tests.compare import assert_same

WORDS = [f"w{i}" for i in range(500)]


def component_of(edges):
    low = {}

    def find(x):
        while low.setdefault(x, x) != x:
            x = low[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        low[b] = a
    return {x: find(x) for x in list(low)}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (5, 4), (4, 5), (None, 1)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == component_of(e for e in edges if e[0] is not None)


def test_links_that_are_stars_already_take_no_rounds(spark, monkeypatch):
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, *rest: written.append(df) or stored(df, *rest))
    edges = [(hub, hub + i) for hub in (10, 50) for i in range(1, 9)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in got.collect()} == component_of(edges)
    assert len(written) == 1


def groups_by_brute_force(texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, i) for i in range(len(texts))] + [
        (i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    low = component_of(links)
    return {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def found_groups(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
            for r in near_duplicates.near_duplicate_groups(df, width=4).collect()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "one two", "ONE two", "one two three"]
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randint(20, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string, component string")) == groups_by_brute_force(texts)


def test_pairs_in_a_crowd_of_documents_that_share_a_passage(spark):
    rng = random.Random(6)
    passage, texts = rng.choices(WORDS, k=171), []
    for i in range(500):
        own = rng.choices(WORDS, k=29)
        texts.append(" ".join(passage + own))
        if i % 3 == 0:
            texts.append(" ".join(passage + own[:13] + rng.choices(WORDS, k=16)))
    rng.shuffle(texts)
    want = groups_by_brute_force(texts)
    assert sum(not kept for _, _, kept in want.values()) == 167
    assert found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == want


def test_comparisons_grow_with_a_group_of_near_copies_and_not_with_its_square(spark, monkeypatch):
    tested, confirm = [], near_duplicates.confirm

    def count_pairs(pairs, *rest):
        tested.append(pairs.count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "confirm", count_pairs)
    totals = []
    for size in (400, 800):
        rng = random.Random(9)
        base, texts = rng.choices(WORDS, k=80), []
        for _ in range(size):
            copy = list(base)
            for _ in range(2):
                copy[rng.randrange(80)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
        tested.clear()
        groups = found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert groups == groups_by_brute_force(texts)
        totals.append(sum(tested))
    assert totals[1] < 2.5 * totals[0]


def test_candidates_are_not_joined_with_components_before_there_are_any(spark, monkeypatch):
    looked_up, across = [], near_duplicates._across

    def count_pairs(pairs, groups):
        if groups.isEmpty():
            looked_up.append(pairs.count())
        return across(pairs, groups)

    monkeypatch.setattr(near_duplicates, "_across", count_pairs)
    rng = random.Random(9)
    base, texts = rng.choices(WORDS, k=80), []
    for _ in range(200):
        copy = list(base)
        for _ in range(2):
            copy[rng.randrange(80)] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    assert found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == groups_by_brute_force(texts)
    # Only the links found in the first round, at most one for each document.
    assert sum(looked_up) <= len(texts)


def test_documents_looked_up_exactly_later_bring_few_candidates(spark):
    rng = random.Random(5)
    base, texts = rng.choices(WORDS, k=300), []
    for _ in range(400):
        copy = list(base)
        for place in rng.sample(range(300), 7):
            copy[place] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = near_duplicates.add_sketches(df, 4)
    pairs = near_duplicates.forest_candidates(sketches).where("region is null").select("a", "b").distinct().count()
    assert 400 < pairs < 400 * near_duplicates.TREES * 2


def test_few_links_join_two_families_of_near_copies(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=300)
        for family in (base, base[:20] + rng.choices(WORDS, k=27) + base[47:]):
            for _ in range(40):
                copy = list(family)
                copy[rng.randrange(100, 300)] = rng.choice(WORDS)
                texts.append(" ".join(copy))
    rng.shuffle(texts)
    want = groups_by_brute_force(texts)
    assert 12 < sum(kept for _, _, kept in want.values()) < 24
    assert found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == want


def test_archives_read_back_as_written(spark, data_root):
    assert assert_same(warc.run_write_warc(spark, f"{data_root}/odd"), f"{data_root}/odd", warc.WARC_RECORDS_SQL)


def test_archives_roll_and_do_not_change(spark):
    rows = [(i, None if i % 5 == 0 else f"http://example.com/{i}", None if i == 3 else ("same " * 40 if i % 4 == 0 else f"<p>{i}"))
            for i in range(50)] + [(8, "again", "same " * 40)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [warc.write_warc(df.repartition(n), new_work_dir(spark, "test_warc"), shard_bytes=5000, file_bytes=1500) for n in (1, 5)]
    manifests = [warc.read_manifest(f) for f in folders]
    assert manifests[0] == manifests[1] and len(manifests[0]["files"]) > 3
    got = warc.read_warc(spark, folders[0]).collect()
    assert len(got) == 51
    assert {r["refers_to"] for r in got if r["page_id"] % 4 == 0 and r["page_id"]} == {0}


def test_every_participant_becomes_the_assistant(spark):
    # A made-up dialogue of three people.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ana", "Hi"), (1, 2, "bo", "Yo"), (1, 2, "bo", "Yo"), (1, 70, "cy", None),
            (2, None, None, "alone"), (3, 0, "system", "nobody")]
    got = chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r["conv_id"], r["perspective"], r["part"]): r for r in got}
    assert len(got) == 7
    ana = by[1, "ana", 0]
    assert ana["text"] == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=bo|>\nYo<|end|>\n")
    assert [ana["text"][s["start"]:s["start"] + s["length"]] for s in ana["learn"]] == ["Hi"]
    assert by[1, "cy", 1]["learn"][0]["length"] == 0 and by[2, "unknown", 0]["n_turns"] == 1


def test_later_parts_keep_the_system_turns(spark):
    # A made-up long dialogue.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "system", "Be brief."), (1, 2, "ana", "Hi"), (1, 70, "system", "Be kind."),
            (1, 71, "bo", "Yo"), (1, 200, "ana", "Bye"), (None, 0, "system", "Rhyme."), (None, 64, "cy", "Hey")]
    got = {(r["conv_id"], r["perspective"], r["part"]): r for r in chat.rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    last = got[1, "ana", 3]
    assert last["text"] == "<|system|>\nBe brief.<|end|>\n<|system|>\nBe kind.<|end|>\n<|assistant|>\nBye<|end|>\n"
    assert [last["text"][s["start"]:s["start"] + s["length"]] for s in last["learn"]] == ["Bye"] and last["n_turns"] == 1
    assert got[1, "bo", 1]["text"].startswith("<|system|>\nBe kind.<|end|>\n<|system|>\nBe brief.<|end|>\n<|system|>\nBe kind.")
    assert got[None, "cy", 1]["text"] == "<|system|>\nRhyme.<|end|>\n<|assistant|>\nHey<|end|>\n"


def test_benchmark_items_are_found_whole_or_slightly_changed(spark):
    rng = random.Random(9)
    # Invented words of varied length.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(400)]
    items = [rng.choices(words, k=n) for n in (60, 60, 20, 3)]
    noise = (lambda: rng.choices(words[::-1], k=80))
    changed = items[0][:30] + ["other"] + items[0][31:]
    docs = [noise() + items[0] + noise(), noise() + changed + noise(), items[2], noise(), noise() + items[1][:30] + noise(), items[3]]
    rows = [(i, ", ".join(d).upper()) for i, d in enumerate(docs)] + [(6, None), (7, "")]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(4, None), (5, "?!")]
    got = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]): r["start"] for r in got.collect()}
    assert found == {(0, 0): 80, (1, 0): 80, (2, 2): 0, (5, 3): 0}


def test_benchmark_items_with_replaced_ends_are_found_by_exact_similarity(spark):
    rng = random.Random(10)
    # Invented words of varied length.
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 12))) for _ in range(3000)]
    items = [rng.choices(words, k=rng.choice((38, 59))) for _ in range(100)]

    def similarity(x, y):
        x, y = ({" ".join(w[i:i + 5]) for i in range(len(w) - 4)} for w in (x, y))
        return sum(map(len, x & y)) / sum(map(len, x | y))
    rows, want = [], set()
    for i, item in enumerate(items):
        for k in range(1, 8):
            for end, window in enumerate((rng.choices(words, k=k) + item[k:], item[:-k] + rng.choices(words, k=k))):
                doc_id = 100 * i + 10 * end + k
                document = rng.choices(words, k=30) + window + rng.choices(words, k=30)
                rows.append((doc_id, " ".join(document)))
                if max(similarity(document[at:at + len(item)], item) for at in range(61)) >= 0.8:
                    want.add((doc_id, i))
    got = decontamination.find_benchmark_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want
