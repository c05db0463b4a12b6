"""Spelling variants, periodic runs and shards against plain versions on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from padron.llm.periodic_runs import collapse_periodic_runs, find_runs
from padron.llm.sharding import jump_shards, with_slots, write_shards
from padron.llm.spelling_variants import group_spellings, near_words, word_counts


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def test_near_words_are_all_pairs_one_edit_apart(spark):
    rng = random.Random(1)
    made = {"".join(rng.choice("abñ") for _ in range(rng.randrange(1, 9))) for _ in range(250)}
    # Strings beyond the levels of single characters, with an edit in each part of them.
    long = "".join(rng.choice("abcdefgh") for _ in range(300))
    made |= {long, long[:-1], "x" + long, long[:70] + long[71:], long[:140] + "z" + long[141:], long[:299] + "zz"}
    words = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(made))], "word string, n long")
    found = Counter((r.word, r.near) for r in near_words(words).collect())
    assert found == Counter((a, b) for a in made for b in made if one_edit_apart(a, b))
    assert near_words(words.limit(0)).collect() == []


def test_spellings_lead_to_their_root(spark):
    words = [("letter", 1000), ("leter", 100), ("lter", 7), ("lettep", 300), ("better", 1000), ("alone", 5)]
    rows = {r.word: tuple(r[1:]) for r in group_spellings(spark.createDataFrame(words, "word string, n long")).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()}
    assert rows == {"letter": (1000, 3, None, None, "letter"), "leter": (100, 2, "letter", 1000, "letter"),
                    "lter": (7, 1, "leter", 100, "letter"), "lettep": (300, 1, None, None, "lettep"),
                    "better": (1000, 1, None, None, "better"), "alone": (5, 0, None, None, "alone")}


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Señora,SEÑORA señora1señora", "x" * 100_000 + " naïveté naïveté", "naïveté naïveté naïveté"]
    docs = spark.createDataFrame([(t, "y") for t in texts], "text string, word string")
    assert {tuple(r) for r in word_counts(docs, 6, 2).collect()} == {("señora", 3), ("naïveté", 5)}
    assert word_counts(docs.limit(0)).collect() == []


def plain_runs(words, exponent, least):
    runs = set()
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // exponent + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            whole = end - start >= max(least, exponent * period) and (
                start == 0 or words[start - 1] != words[start - 1 + period])
            if whole and not any(s <= start and s + n >= end and period % p == 0 for s, n, p in runs):
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, least", [(4, 6), (3, 3)])
def test_runs_equal_a_plain_search(exponent, least):
    rng = random.Random(3)
    for _ in range(400):
        rows = []
        for _ in range(3):
            words = [rng.randrange(2) for _ in range(rng.randrange(4))]
            for _ in range(rng.randrange(4)):
                words += [rng.randrange(3) for _ in range(rng.randrange(1, 8))] * rng.randrange(1, 7)
            rows.append(words)
        offsets = np.cumsum([0, *map(len, rows)])
        found = find_runs(np.array(sum(rows, []), dtype=np.uint64), offsets, exponent, least)
        assert found.tolist() == [[s + a, n, p] for a, row in zip(offsets.tolist(), rows)
                                  for s, n, p in plain_runs(row, exponent, least)]


def test_texts_keep_the_first_period(spark):
    docs = [(1, None), (2, ""), (3, "a  b\ta b a b a b c"), (4, "no run here"), (5, "x " * 50_000), (5, "x " * 50_000)]
    rows = collapse_periodic_runs(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, runs int"))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text or "") for r in rows.collect()) == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 9, [(0, 8, 2)], "a b c"), (4, 3, [], "no run here"),
        (5, 50_000, [(0, 50_000, 1)], "x"), (5, 50_000, [(0, 50_000, 1)], "x")]


def test_shards_grow_into_the_new_one_only():
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 50_000)
    before, after = jump_shards(keys, 24), jump_shards(keys, 25)
    assert set(after[after != before]) == {24} and abs((after == 24).mean() - 1 / 25) < 0.004
    assert np.bincount(before, minlength=24).min() > 50_000 / 24 * 0.9


def test_every_record_gets_one_slot(spark, scratch):
    docs = spark.createDataFrame([(i, "w " * (i % 50), "s") for i in range(2000)] + [(None, None, None), (7, "w", "s")],
                                 "doc_id long, text string, shard string")
    rows = with_slots(write_shards(docs, f"{scratch}/a", 3, seed=1, bucket_bytes=5000)).collect()
    assert Counter(r.record for r in rows) == Counter(docs.collect())
    for shard in range(3):
        own = sorted((r for r in rows if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own))) and max(r.bucket for r in own) > 2
        steps = [a.record.doc_id < b.record.doc_id for a, b in zip(own, own[1:]) if a.record.doc_id and b.record.doc_id]
        assert 0.4 < np.mean(steps) < 0.6
    again = with_slots(write_shards(docs.repartition(5), f"{scratch}/b", 3, seed=1, bucket_bytes=5000)).collect()
    assert Counter(again) == Counter(rows)
    assert write_shards(docs.limit(0), f"{scratch}/c", 3).collect() == []
