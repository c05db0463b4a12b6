"""Line, passage and near-copy removal against plain versions, on texts made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from padron.operators.components import connected_components
from padron.llm.jaccard_join import similar_documents
from padron.llm.line_dedup import remove_shared_lines
from padron.llm.substring_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, source string, n_removed int, marks string"
SPACE = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(SPACE, text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts, edited and exact copies, shared passages and odd rows; two columns clash with results."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("ab cde fg hij klm no pq rst uvw xyz äö".split()) + str(rng.randrange(60)) for _ in range(n))
    passage, rows = text(30), []
    for i in range(60):
        own = text(rng.choice([3, 5, 14, 80, 200]))
        if i % 4 == 0:
            own += "\n" + passage
        rows.append(own)
        if i % 5 == 0:
            copy = own.split(" ")
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append(" ".join(copy).upper() if i % 10 == 0 else " ".join(copy))
    rows += [None, "", " \t\n ", "one", "one", "a b c d", "A b c d", "x " * 3000, passage, passage]
    rng.shuffle(rows)
    table = [(i * 3, t, f"s{i % 7}", 1, "m") for i, t in enumerate(rows)]
    return spark.createDataFrame([*table, table[5], (None, passage, None, 1, "m")], SCHEMA).repartition(5).cache()


def test_repeated_windows(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    first = {}
    for i, t in rows:
        w = words(t)
        for k in range(len(w) - 12) if i is not None else ():
            first[tuple(w[k:k + 13])] = min(i, first.get(tuple(w[k:k + 13]), i))
    want = []
    for i, t in rows:
        w = words(t)
        gone = {k + j for k in range(len(w) - 12) if i is not None and first[tuple(w[k:k + 13])] < i for j in range(13)}
        want.append((i, len(w), len(gone), None if t is None else " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(str, remove_repeated_windows(docs).collect())) == sorted(
        f"Row(doc_id={a}, n_words={b}, n_removed={c}, text={d!r})" for a, b, c, d in want)
    assert sum(x[2] for x in want) > 100


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_similar_documents(docs, block):
    sets = defaultdict(set)
    for r in docs.where("doc_id is not null").collect():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] |= {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, block_shingles=block).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert sum(k != v for k, v in group.items()) > 5


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_shared_lines(spark):
    menu = "Home | About"
    rows = [(i, f"own {i}\n {menu}\n\nrare", f"s{i % 6}") for i in range(1, 13)]
    rows += [(20, None, "s1"), (21, "", None), (None, menu, "s9"), (22, "few", "a"), (23, "few", "b"), (24, "few", "b")]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_shared_lines(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    assert found[1] == (f"own 1\n {menu}\n\nrare", 0)
    assert all(found[i] == (f"own {i}\n", 2) for i in range(2, 13))
    assert found[20] == (None, 0) and found[21] == ("", 0) and found[None] == (menu, 0) and found[24] == ("few", 0)


def test_long_texts_of_shared_lines(spark):
    """Equal to a plain version; a line of blanks and 100,000 lines each cost time in proportion."""
    many = "\n".join(f"line {k % 50_000}" for k in range(100_000))
    rows = [(i, many if i % 2 else f"a{' ' * 1_000_000}b\n{i}", f"s{i}") for i in range(12)]
    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in text.split("\n"):
            holders[line].add(i)
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in found.collect()} == {i: "\n".join(
        line for line in text.split("\n") if len(holders[line]) < 5 or min(holders[line]) == i) for i, text, _ in rows}


@pytest.mark.parametrize("operator", [remove_repeated_windows, similar_documents, remove_shared_lines])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
