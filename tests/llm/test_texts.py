"""Tokenisation, language and toxicity: exact comparison, round trips and held-out accuracy."""

import os
import random

import numpy as np

from padron.llm import language_id, toxicity
from padron.llm.sentencepiece_codec import Codec, decode_ids, encode_texts, load_model
from padron.llm.token_counts import MARK, PieceCounter, count_tokens
from padron.llm.toxicity_net import ToxicityNet, window_index, windows
from padron.llm.words import LOWER_ALNUM, split_words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "  two  blanks ", "line\n\nbreak\t", "日本 語😀\x00", "x" * 5000]


def test_encoding_equals_sentencepiece():
    import sentencepiece

    theirs, ours, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), Codec(load_model(MODEL)), random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "1", ".", "é", "\x00", "ñ", "😀", "in", "er", "▁", "stand", "re"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(15)))
        assert ours.encode(text).tolist() == theirs.encode(text)


def test_words_are_kept_within_a_bound(monkeypatch):
    monkeypatch.setattr("padron.llm.sentencepiece_codec._KEPT_BYTES", 20_000)
    codec = Codec(load_model(MODEL))
    texts = [" ".join(f"word{i * k}" for i in range(40)) + " " + "long" * 50 for k in range(60)]
    first = [codec.encode(t).tolist() for t in texts]
    assert len(codec.known) + len(codec.earlier) < 400 and not any(len(w) > 64 for w in codec.known)
    assert [codec.encode(t).tolist() for t in texts] == first and [codec.decode(np.array(i)) for i in first] == texts


def test_decoding_gives_the_text_back(spark):
    model = load_model(MODEL)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in decode_ids(encode_texts(docs, model), model).collect()} == dict(enumerate(ODD))
    assert encode_texts(docs.limit(0), model).collect() == []


def test_counts_equal_greedy_longest_match(spark):
    pieces = ["▁", "▁a", "▁ab", "▁abcd", "b", "c", "bc", "cdx", "d", "de", "e", "cde"]

    def greedy(word):
        n = 0
        while word:
            size = max((len(p) for p in pieces if word.startswith(p)), default=0)
            if not size:
                return 1
            word, n = word[size:], n + 1
        return n

    rng, counter = random.Random(4), PieceCounter(pieces)
    for _ in range(3000):
        word = MARK + "".join(rng.choice("abcdex") for _ in range(rng.randrange(9)))
        assert counter.count(word) == greedy(word)
    docs = spark.createDataFrame([(1, None), (2, " \n"), (3, "abcde x\tabc")], "doc_id long, text string")
    assert {tuple(r) for r in count_tokens(docs, pieces).collect()} == {(1, 0, 0), (2, 0, 0), (3, 3, 2 + 1 + 2)}


def test_language_of_held_out_texts(spark):
    """Made-up languages: words of different syllables."""
    rng = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "su"], "bb": ["sch", "ung", "ei", "der"], "cc": ["oux", "eau", "ille", "que"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(30))
    learn = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(20)] + [(None, "x"), ("aa", None)], "lang string, text string")
    samples = language_id.language_samples(learn)
    docs = [(i, text(lang), lang) for i, lang in enumerate([*syllables] * 10)] + [(98, None, "und"), (99, "12 ... ½²", "und")]
    found = language_id.identify_language(spark.createDataFrame(docs, "doc_id long, text string, lang string"), samples)
    got = {r.doc_id: r for r in found.collect()}
    assert all(got[i].nearest == lang and 0 <= got[i].score <= 1 for i, _, lang in docs)
    close = language_id.CompressionClassifier({"aa": b"same", "bb": b"same"}).classify("same")
    assert close == ("aa", 0.0)


def test_gradients_of_the_network():
    words = split_words([b"you are a bad thing indeed", b"nice day", b"x " * 40], LOWER_ALNUM)
    net = ToxicityNet(np.unique(words.ids)[:3], np.array([1.0, 2, -1]))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    _, first, lengths = windows(words.offsets)
    _, where, which = np.unique(words.ids, return_index=True, return_inverse=True)
    args = (net.features(words, where), window_index(np.r_[which, np.zeros(32, int)], first, lengths, len(where)),
            lengths, np.arange(len(first)) % 2)
    for name, gradient in net.gradients(*args)[1].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, sides = net.p[name][at], []
        for step in (0.01, -0.01):
            net.p[name][at] = value + step
            sides.append(net.gradients(*args)[0])
        net.p[name][at] = value
        assert abs((sides[0] - sides[1]) / 0.02 - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))


def test_toxicity_of_held_out_texts(spark):
    """Made-up texts; the toxic ones hold made-up insults somewhere."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))

    def text(toxic):
        own = [word() for _ in range(rng.randrange(5, 120))]
        for _ in range(3 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(["zounds", "knavish", "dolt"]))
        return " ".join(own)

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (902, "...")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300] + [(900, 1), (901, None)], "doc_id long, toxic int")
    net = toxicity.fit_toxicity(*toxicity.toxicity_sample(docs, labels))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, net).collect()}
    assert score[900] == score[901] == score[902] == 0
    assert np.mean([(score[i] >= toxicity.THRESHOLD) == y for i, _, y in rows if i >= 300]) > 0.95
    assert {r.doc_id for r in toxicity.drop_toxic(docs, net).collect()} == {i for i, s in score.items() if s < toxicity.THRESHOLD}
    assert toxicity.fit_toxicity([b"a b"], np.array([1])) is None
