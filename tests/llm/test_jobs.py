"""The corpus jobs and the corpus pipeline over whole folders; all rows are made up for the tests.

Documents hold nulls, blanks, a very long text, copies, and columns named like those of results.
"""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from padron.llm import jobs, sampling

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string, hits int, component_id int"
JOBS = (jobs.shared_lines, jobs.repeated_passages, jobs.toxic_texts, jobs.leaked_tests, jobs.near_copies, jobs.piece_ids,
        jobs.languages, jobs.token_totals, jobs.shuffled_shards)
WORDS = {"en": "the river and house with stone walls over green field under cold rain near old bridge".split(),
         "es": "el río y la casa con muros de piedra sobre campo verde bajo lluvia fría cerca del puente".split()}
TEST = "which seven planets did the careful teacher name before the long winter break began"
RUDE = "you filthy worthless idiot shut up"


def _store(spark, root, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int, text string"),
                               ("benchmark", benchmark, "item_id long, text string, doc_id long")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, texts, toxic = random.Random(4), {}, set()
    for i in range(300):
        lang = ("en", "es")[i % 2]
        words = [rng.choice(WORDS[lang]) + rng.choice(["", "", str(rng.randrange(500))]) for _ in range(rng.randrange(30, 90))]
        if i % 5 == 0:
            words[10:10] = RUDE.split()
            toxic.add(i)
        texts[i] = (" ".join(words), lang)
    texts |= {300: (None, "en"), 301: ("", "en"), 302: (" \n\t ", None), 303: ("½ ² !", None), 304: (texts[1][0], "en"),
              305: (texts[3][0].replace("a", "A", 1), "es"), 306: (f"{texts[7][0]} {TEST} {texts[9][0]}", "es"),
              307: (" ".join(rng.choice(WORDS["en"]) + str(k) for k in range(100_000)), "en")}
    docs = [(i, t, lang, f"site{i % 7}", len(t or ""), "x", "x", 1, 1) for i, (t, lang) in texts.items()]
    labels = [(i, 1, int(i in toxic), "x") for i in range(300)] + [(300, 1, 0, None), (9999, 1, 1, None), (5, 1, None, None)]
    return _store(spark, str(tmp_path_factory.mktemp("corpus")), docs, labels, [(1, TEST, 5), (2, None, 5), (3, "", 5)])


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {i: r.text for i, r in _by_id(spark.read.parquet(f"{folder}/documents.parquet")).items()}


def test_every_job_returns_every_document(spark, folder, texts):
    for job in (jobs.shared_lines, jobs.token_totals):
        assert set(_by_id(job(spark, folder))) == set(texts), job.__name__


def test_digests_and_held_out_documents(spark, folder, texts):
    def digest(t):
        return hashlib.sha256(t.encode()).hexdigest()

    passages = _by_id(jobs.repeated_passages(spark, folder))
    words = re.findall(r"[^\x20\x09-\x0D]+", texts[1])
    assert passages[1].kept_sha256 == digest(" ".join(words)) and passages[304][1:4] == (len(words), len(words), digest(""))
    pieces = _by_id(jobs.piece_ids(spark, folder))
    assert all(r.decoded_sha256 == (None if texts[i] is None else digest(texts[i])) for i, r in pieces.items())

    leaks = _by_id(jobs.leaked_tests(spark, folder))
    assert {i for i, r in leaks.items() if r.contaminated} == {306}
    assert leaks[306][2:5] == (len(TEST.split()), 1, digest("1")) and leaks[300].items_sha256 == digest("")
    copies = _by_id(jobs.near_copies(spark, folder))
    assert {i: r.component_id for i, r in copies.items() if r.component_id != i} == {304: 1, 305: 3}

    held = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    toxic, languages = _by_id(jobs.toxic_texts(spark, folder)), _by_id(jobs.languages(spark, folder))
    assert held == {i: r.held_out for i, r in toxic.items()} == {i: r.held_out for i, r in languages.items()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in toxic.values())
    assert sum(toxic[i].predicted == (i % 5 == 0) for i in range(300)) > 280
    assert sum(languages[i].lang_pred == ("en", "es")[i % 2] for i in range(300)) > 290
    assert {languages[i].lang_pred for i in range(300, 304)} == {"und"}

    shards = _by_id(jobs.shuffled_shards(spark, folder))
    assert set(shards) == set(texts) and all(r.size == 8 + len((texts[i] or "").encode()) for i, r in shards.items())
    assert all(r.grown_shard in (r.shard, jobs.SHARDS) for r in shards.values())


def test_the_pipeline_keeps_clean_documents_once(spark, folder, texts):
    kept = _by_id(corpus_pipeline.run(spark, folder))
    toxic = {i for i, r in _by_id(jobs.toxic_texts(spark, folder)).items() if r.predicted}
    assert set(kept) == set(texts) - toxic - {304, 305, 306} | ({304} if 1 in toxic else set()) | ({305} if 3 in toxic else set())
    assert all(r.n_tokens == len(r.ids) for r in kept.values() if r.ids is not None) and kept[307].n_tokens > 100_000


def test_empty_tables(spark, scratch):
    folder = _store(spark, scratch, [], [], [])
    for job in (*JOBS, corpus_pipeline.run):
        assert job(spark, folder).collect() == [], job.__name__


def test_samples_do_not_depend_on_the_layout(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, "few").otherwise("many").alias("label"), "id")
    rows = rows.union(spark.createDataFrame([("few", None), ("one", 7)], "label string, id long"))
    got = {tuple(r) for r in sampling.smallest_hashes(rows.repartition(7), "label", "id", 50).select("label", "id", "nth").collect()}
    order = rows.where("id is not null").orderBy(F.xxhash64("id"), "id").collect()
    want = {(label, r.id, k + 1) for label in ("few", "many", "one")
            for k, r in enumerate([r for r in order if r.label == label][:50])}
    assert got == want
