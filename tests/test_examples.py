"""Worked examples: small inputs with known outputs, including odd cases."""

import json


from streamfold.functions.binary import int_from_be_bytes, long_from_be_bytes, utf8_text
from streamfold.operators.tables import changelog_table, compact_changelog
from streamfold.plans import pageviews, profiles, text, users
from tests.records import records

SHAKESPEARE = [
    "Claudius, King of Denmark.",
    "Marcellus, Officer.",
    "Hamlet, son to the former, and nephew to the present king.",
    "Polonius, Lord Chamberlain.",
    "Horatio, friend to Hamlet.",
]


def test_word_count_updates_per_occurrence(spark):
    lines = records(spark, [(None, "word1 word2 word3"), (None, "word2 word3"), (None, "word3")])
    out = text.word_count_changelog(text.text_lines(lines)).orderBy("offset", "pos").collect()
    assert [(r.word, r.n) for r in out] == [
        ("word1", 1), ("word2", 1), ("word3", 1), ("word2", 2), ("word3", 2), ("word3", 3)]
    totals = {r.word: r.n for r in text.count_words(text.text_lines(lines)).collect()}
    assert totals == {"word1": 1, "word2": 2, "word3": 3}


def test_line_jobs_on_cast_list(spark):
    lines = text.text_lines(records(spark, [(None, v) for v in SHAKESPEARE]))
    lengths = [r.length for r in text.line_lengths(lines).orderBy("offset").collect()]
    assert lengths == [26, 19, 58, 27, 26]
    words = [r.words for r in text.words_per_line(lines).orderBy("offset").collect()]
    assert words == [4, 2, 11, 3, 4]
    kept = [r.offset for r in text.lines_containing(lines, "HAMLET").orderBy("offset").collect()]
    assert kept == [2, 4]
    all_w = [r.word for r in text.all_words(lines).orderBy("offset", "pos").collect()]
    assert len(all_w) == 24 and all_w[:3] == ["Claudius", "King", "of"] and "" not in all_w


def _view(user, page, viewtime=1579362788000):
    return json.dumps({"viewtime": str(viewtime), "userid": user, "pageid": page})


def test_views_per_minute_sums_and_malformed(spark):
    pages = ["Page_1", "Page_2", "Page_3", "Page_1", "Page_2", "Page_2", "Page_2", "Page_2", "Page_2"]
    rows = [(None, _view("User_1", p), i) for i, p in enumerate(pages)]
    # deliberately malformed values, made up for the test
    rows += [(None, "oops", 1), (None, "{}", 2), (None, None, 3)]
    views = pageviews.parse_views(records(spark, rows))
    got = {(r.pageid, r.window_start): r.views
           for r in pageviews.views_per_minute(views).collect()}
    start = 1579362780000
    assert got == {("Page_1", start): 2, ("Page_2", start): 6, ("Page_3", start): 1,
                   ("null", start): 0}
    running = [r.views for r in pageviews.views_per_minute_changelog(views)
               .where("pageid = 'Page_2'").orderBy("offset").collect()]
    assert running == [1, 2, 3, 4, 5, 6]


def test_views_on_a_minute_boundary_start_a_window(spark):
    views = pageviews.parse_views(records(spark, [(None, _view("u", "p"), 60)]))
    row = pageviews.views_per_minute(views).first()
    assert row.window_start == 1579362840000 and row.window_end == 1579362900000


def test_repeated_field_and_numeric_ids(spark):
    # deliberately malformed or oddly typed values, made up for the test
    raw = ['{"viewtime": 5, "userid": 7, "pageid": "A", "pageid": "B"}',
           '{"viewtime": "x", "userid": true, "pageid": null}',
           "{'viewtime': 1, 'userid': 'u', 'pageid': 'p'}",
           '[]', 'null', '{"viewtime": "-12", "userid": " U ", "pageid": "P"}']
    views = pageviews.parse_views(records(spark, [(None, v) for v in raw]))
    got = [(r.parsed, r.viewtime, r.userid, r.pageid) for r in views.orderBy("offset").collect()]
    assert got == [(True, 5, "7", "B"), (True, None, None, None), (False, None, None, None),
                   (False, None, None, None), (False, None, None, None),
                   (True, -12, " U ", "P")]


def _account(user, value, gender="Female"):
    return json.dumps({"userid": user, "value": value, "gender": gender})


# made-up shop customers and orders for the test: (time, name, profile or order)
PROFILES = [(5, "lena", "Town=Graz"), (10, "omar", "Town=Fez"), (20, "lena", None), (20, "omar", "Town=Rabat"),
            (30, "lena", "Town=Linz,Club=yes"), (40, "iris", None)]
ORDERS = [(4, "lena", "rope"), (12, "omar", "ink"), (12, "lena", "glue"), (20, "omar", "jar"), (20, "lena", "nails"),
          (25, None, "no name"), (31, "lena", "saw"), (41, "iris", "bowl"), (42, "omar", None), (50, "Omar", "cup")]


def _shop(spark):
    made = [records(spark, [(part, i, *row) for i, row in enumerate(rows)]) for part, rows in enumerate((PROFILES, ORDERS))]
    return made[0], made[1]


def test_purchases_see_the_profile_of_their_moment_or_of_a_snapshot(spark):
    profs, orders = _shop(spark)
    want = {"rope": None, "ink": "Town=Fez", "glue": "Town=Graz", "jar": "Town=Rabat", "nails": None,
            "saw": "Town=Linz,Club=yes", "bowl": None, "cup": None}
    text_of = (lambda item, info: f"Purchase={item},UserInfo=" + (f"[{info}]" if info else "null"))
    got = {r.value for r in profiles.enrich_purchases(orders, profs).collect()}
    assert got == {text_of(*x) for x in want.items()}
    last = {"lena": "Town=Linz,Club=yes", "omar": "Town=Rabat"}
    snap = {r.value for r in profiles.enrich_purchases_snapshot(orders, changelog_table(profs)).collect()}
    assert snap == {text_of(item, last.get(name)) for _, name, item in ORDERS if name and item}


def test_fold_and_compaction_of_profiles(spark):
    profs, _ = _shop(spark)
    current = {r.key: r.offset for r in changelog_table(profs, extra_cols=["offset"]).collect()}
    assert current == {"lena": 4, "omar": 3}
    kept = {r.key: r.value for r in compact_changelog(profs).collect()}
    assert kept == {"lena": "Town=Linz,Club=yes", "omar": "Town=Rabat", "iris": None}


def test_insert_delete_insert_then_event(spark):
    profs = records(spark, [(0, 0, 0, "k", "v1"), (0, 1, 1, "k", None), (0, 2, 2, "k", "v2")])
    buys = records(spark, [(1, 0, 3, "k", "item")])
    assert profiles.enrich_purchases(buys, profs).first().value == "Purchase=item,UserInfo=[v2]"


def _user(gender, region):
    return json.dumps({"registertime": 1, "gender": gender, "regionid": region, "userid": "x",
                       "interests": [], "contact_info": {}})


def test_female_views_regions_and_patterns(spark):
    people = {"U1": ("FEMALE", "Region_8"), "U2": ("MALE", "Region_9"),
              "U3": ("FEMALE", "Region_1"), "U4": ("FEMALE", "Region_18"),
              "U5": ("Female", "Region_9")}
    user_rows = [(0, i, -100, u, _user(g, r)) for i, (u, (g, r)) in enumerate(people.items())]
    times = {"U1": [0, 29, 30], "U2": [1, 2], "U3": [3, 4], "U4": [5], "U5": [6], "U6": [7]}
    view_rows = [(1, 10 * i + j, t, None, _view(u, "P")) for i, (u, ts) in enumerate(times.items())
                 for j, t in enumerate(ts)]
    # the windows are epoch aligned, so shift the instants onto a 30-second boundary
    shift = 30 - (1579362780 % 30)
    view_rows = [(p, o, t + shift, k, v) for p, o, t, k, v in view_rows]
    changes = users.user_changes(records(spark, user_rows))
    female = users.pageviews_female(pageviews.parse_views(records(spark, view_rows)), changes)
    per_user = {u: n for u, n in female.groupBy("userid").count().collect()}
    assert per_user == {"U1": 3, "U3": 2, "U4": 1}
    assert users.region_like(female).count() == 4
    regions = {(r.regionid, r.numusers) for r in users.pageviews_regions(female).collect()}
    assert regions == {("Region_1", 2), ("Region_8", 2)}


def test_gender_change_between_views(spark):
    user_rows = [(0, 0, 0, "U", _user("FEMALE", "Region_8")), (0, 1, 5, "U", _user("MALE", "Region_8"))]
    view_rows = [(1, 0, 1, None, _view("U", "A")), (1, 1, 6, None, _view("U", "B"))]
    female = users.pageviews_female(pageviews.parse_views(records(spark, view_rows)),
                                    users.user_changes(records(spark, user_rows)))
    assert [r.pageid for r in female.collect()] == ["A"]


def test_user_versions_have_validity_intervals(spark):
    rows = [(0, 0, 0, "U", _user("FEMALE", "R1")), (0, 1, 10, "U", "garbage"),
            (0, 2, 20, "U", None), (0, 3, 30, "U", _user("MALE", "R2"))]
    v = users.user_versions(users.user_changes(records(spark, rows))).orderBy("offset").collect()
    assert [(r.offset, r.deleted, r.gender) for r in v] == [(0, False, "FEMALE"), (2, True, None),
                                                            (3, False, "MALE")]
    assert v[0].valid_to == v[1].valid_from and v[2].valid_to is None


def test_first_pageids_skips_malformed(spark):
    rows = [(None, "oops", 0), (None, _view("u", "A"), 1), (None, '{"userid": "u"}', 2),
            (None, _view("u", "C"), 3), (None, _view("u", "D"), 4)]
    out = pageviews.first_pageids(pageviews.parse_views(records(spark, rows))).collect()
    assert [(r.pos, r.pageid) for r in out] == [(1, "A"), (2, None), (3, "C")]


def test_binary_records_round_trip(spark):
    counts = spark.createDataFrame([("", 1), ("word", 2 ** 40), ("neg", -5)], "word string, n bigint")
    back = (text.word_count_records(counts)
            .select(utf8_text("key").alias("w"), long_from_be_bytes("value").alias("n"))
            .collect())
    assert sorted((r.w, r.n) for r in back) == [("", 1), ("neg", -5), ("word", 2 ** 40)]
    labels = spark.createDataFrame([("[p@0/60000]", 3), ("[q@0/60000]", -2)], "label string, views bigint")
    vals = {r.key.decode(): bytes(r.value) for r in pageviews.window_label_records(labels).collect()}
    assert vals == {"[p@0/60000]": b"\x00\x00\x00\x03", "[q@0/60000]": b"\xff\xff\xff\xfe"}
    ints = {r.k: r.v for r in pageviews.window_label_records(labels)
            .select(utf8_text("key").alias("k"), int_from_be_bytes("value").alias("v")).collect()}
    assert ints == {"[p@0/60000]": 3, "[q@0/60000]": -2}


def test_user_changes_ignore_non_objects_and_type_fields(spark):
    # made-up user records, some deliberately malformed, for the test
    raw = [("U1", '{"registertime": "123", "gender": "FEMALE", "regionid": 8, '
                  '"interests": ["a"], "contact_info": {"city": "X"}}'),
           ("U1", "not json"), ("U1", "[1, 2]"), ("U1", None),
           ("U2", '{"registertime": 1.5, "gender": null, "interests": "x", "contact_info": []}')]
    got = [(r.key, r.deleted, r.registertime, r.gender, r.regionid, r.interests, r.contact_info)
           for r in users.user_changes(records(spark, raw)).orderBy("offset").collect()]
    assert got == [("U1", False, 123, "FEMALE", None, ["a"], {"city": "X"}),
                   ("U1", True, None, None, None, None, None),
                   ("U2", False, None, None, None, None, None)]
