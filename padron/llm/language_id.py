"""Language identification by compression.

A text is compressed once per language with that language's sample text as a
zstandard raw-content dictionary; the language whose dictionary gives the
smallest output is the nearest. When the runner-up is almost as small, the
text is too short or too mixed to tell and ``lang`` is left null.

Whole texts are compressed, in pieces no longer than ``PIECE``, so that the
dictionary helps the end of a long text as much as its beginning. Dictionaries
are built from a bounded sample: a stretch of ``SAMPLE_CHARS`` characters, at a
place chosen by hash, from each of ``SAMPLE_TEXTS`` labelled texts a language.

Input with odd rows: a null text, or one without a letter, is ``und`` with
score 0; rows without a language teach nothing; equal sizes go to the language
first in the alphabet. No labelled row at all makes every text ``und``. Rows that
repeat an id are separate documents; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm.sampling import smallest_hashes

SAMPLE_TEXTS = 200
SAMPLE_CHARS = 1500
PIECE = 8000
#: Matches of three bytes count, which matters for short words.
LEVEL, SHORTEST_MATCH = 6, 3
#: Least saving over the runner-up, as a share of its size.
MIN_MARGIN = 0.01
UNKNOWN = "und"


def language_samples(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                     texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Sample text of each language: a stretch of each of ``texts`` texts, both chosen by hash."""
    stretches = F.greatest(F.lit(1), F.ceil(F.length(text_col) / chars))
    start = (F.pmod(F.xxhash64(text_col), stretches) * chars + 1).cast("int")
    pairs = labelled.select(F.col(lang_col).alias("lang"), F.substring(text_col, start, F.lit(chars)).alias("text"))
    chosen = smallest_hashes(pairs.where("lang is not null"), "lang", "text", texts)
    samples: dict[str, list[str]] = {}
    for r in chosen.orderBy("lang", "nth").collect():
        samples.setdefault(r["lang"], []).append(r["text"].lower())
    return {lang: "\n".join(own).encode() for lang, own in samples.items()}


class CompressionClassifier:
    """Compressed sizes of texts under each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.coders = []
        for lang in sorted(samples):
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=PIECE, dict_size=len(samples[lang]), min_match=SHORTEST_MATCH, write_content_size=0)
            words.precompute_compress(compression_params=how)
            self.coders.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=how)))

    def classify(self, text: str | None) -> tuple[str, float]:
        """(nearest language, share of the runner-up's size that it saves)."""
        if not text or not self.coders or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        text = text.lower()
        pieces = [text[i:i + PIECE].encode() for i in range(0, len(text), PIECE)]
        sizes = sorted((sum(len(coder.compress(p)) for p in pieces), lang) for lang, coder in self.coders)
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def _classify(samples):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = CompressionClassifier(samples.value)
        for batch in batches:
            found = [model.classify(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "nearest": pa.array([x[0] for x in found], pa.string()),
                "margin": pa.array([x[1] for x in found], pa.float64())})
    return run


def identify_language(docs: DataFrame, samples: dict[str, bytes], *, id_col: str = "doc_id", text_col: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """One row per document: doc_id, lang (null when too close to call), nearest, margin and score.

    ``score`` runs from 0 to 1 with the margin and is one half at ``min_margin``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_classify(docs.sparkSession.sparkContext.broadcast(samples)),
                             "doc_id long, nearest string, margin double")
    sure = (F.col("margin") >= min_margin) | (F.col("nearest") == UNKNOWN)
    return found.select("doc_id", F.when(sure, F.col("nearest")).alias("lang"), "nearest", "margin",
                        (F.col("margin") / (F.col("margin") + min_margin)).alias("score"))
