"""Vector search, test passages and URL lists against plain versions."""

import datetime as dt
import math
import random
import re

import numpy as np

from padron.llm.decontamination import find_test_passages
from padron.llm.url_lists import match_url_lists
from padron.llm.vector_search import nearest_vectors

VECTORS = "vec_id long, embedding array<double>, score int"


def test_top_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(400, 6)) * rng.choice([0.2, 1, 3], size=(400, 1))
    v[50:150] = v[50]
    rows = [(i, list(map(float, x)), 1) for i, x in enumerate(v)]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame([*rows, rows[3], *odd], VECTORS)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), 10, n_pivots=8, ring=16).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(v * 1024).astype(np.int64)
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:10]
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert not got
    assert nearest_vectors(table.limit(0), table).collect() == []


def test_passages_in_any_number_of_blocks(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["The", "cat,", "sat", "on", "é", "mat-2", "x"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 12, 30]) + 8 * (i > 3))) for i in range(25)] + [(7, "lone"), (None, "no id here"), (30, None), (31, "?")]
    docs = [(i, text(rng.choice([0, 5, 300])) + rng.choice([" lone", " no id here", " " + items[i][1]])) for i in range(25)]
    docs += [(90, None), (91, ""), (92, "... !")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in docs:
        w, hit, found = split(t), set(), set()
        for item, s in items:
            p = split(s)
            m = min(10, len(p))
            for k in range(len(p) - m + 1) if m else ():
                for at in range(len(w) - m + 1):
                    if w[at:at + m] == p[k:k + m]:
                        hit |= {*range(at, at + m)}
                        found |= {item} - {None}
        want[i] = (len(w), len(hit), sorted(found))
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (1 << 20, 400):
        got = {r.doc_id: (r.n_words, sum(h.last - h.first + 1 for h in r.hits), r["items"])
               for r in find_test_passages(*tables, block_bytes=size).collect()}
        assert got == want


def test_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("spam", "Bad.example", day(10), True), ("spam", "bad.example", day(100), False), ("spam", "bad.example", day(200), True),
               ("adult", "ok.example/x/y", day(0), True), ("adult", "tie.example", day(5), True), ("adult", "tie.example", day(5), False),
               ("adult", "OK.example/Spam", day(0), True), ("spam", None, day(1), True), ("spam", "bad.example", None, True)]
    pages = [(1, "https://www.BAD.example:80/a", day(9)), (2, "http://u@bad.example/a?q", day(10)), (3, "http://a.b.bad.example", day(99)),
             (4, "http://bad.example/", day(100)), (5, "http://bad.example/", day(500)), (6, "http://ok.example/x/y/z#f", day(3)),
             (7, "http://ok.example/x/yy", day(3)), (8, "http://tie.example", day(9)), (9, None, day(9)), (10, "http://bad.example", None),
             (11, "notbad.example", day(50)), (12, "http://notbad.example", day(50)),
             (13, "http://ok.example/Spam/a", day(3)), (14, "http://ok.example/spam/a", day(3))]
    found = match_url_lists(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                            spark.createDataFrame(entries, "list string, key string, at timestamp, added boolean"))
    got = {r.page_id: r.lists for r in found.collect()}
    assert len(got) == len(pages)
    assert {k: v for k, v in got.items() if v} == {2: ["spam"], 3: ["spam"], 5: ["spam"], 6: ["adult"], 13: ["adult"]}
