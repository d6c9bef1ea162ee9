"""Language identification by compression.

A text is compressed once per language with a dictionary of plain text in that
language.  The dictionary that explains it best gives the smallest result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Bounds of the training sample: texts per language, and bytes of frequent words
# kept from them.
SAMPLE_TEXTS = 1_000
DICTIONARY_BYTES = 8_000
# Long texts are compressed in pieces of this many bytes, so that a language's
# dictionary, not the text's own beginning, explains every part of it.
PIECE_BYTES = 4_000
# Smallest relative gap between the two best languages at which a text is kept.
MIN_MARGIN = 0.002
# Gap from which a text's own words count more than its label.
CLEAR_MARGIN = 0.05

_WORD = re.compile(r"[^\W\d_]+")


def learn_dictionaries(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """The most frequent words of each language, from a bounded sample of labelled rows.

    The sample is the ``sample_texts`` rows of each language whose hashed ids are
    smallest.  Rows with a NULL label are not used; NULL texts add no words.
    """
    ids = labelled.select(F.col(id_column).alias("id"), F.col(label_column).alias("lang")).where("lang is not null")
    # Of each language, about twice as many rows as needed are ranked, however many there are.
    share = 2.0 * sample_texts / F.col("texts") + 100.0 / F.col("texts")
    drawn = F.xxhash64("id") / 2.0**64 + 0.5 < share
    # One count per language, each of which gets a dictionary in memory below.
    texts_of = ids.groupBy("lang").agg(F.count("*").alias("texts"))
    ids = ids.join(F.broadcast(texts_of), "lang").where(drawn)
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    ids = ids.withColumn("place", order).where(F.col("place") <= sample_texts).select("id", "lang")
    texts = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counts = texts.join(F.broadcast(ids), "id").select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= dictionary_bytes // 2).collect()
    found: dict[str, list[str]] = {}
    for row in sorted(top, key=lambda r: (r.lang, r.rank)):
        found.setdefault(row.lang, []).append(row.word)
    out = {}
    for lang, ranked in found.items():
        known, size = [], 0
        for word in ranked:
            size += len(word.encode()) + 1
            if size > dictionary_bytes:
                break
            known.append(word)
        # The end of a dictionary is the cheapest to refer to.
        out[lang] = (" " + " ".join(reversed(known)) + " ").encode()
    return out


@cache
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    import zstandard

    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=17, chain_log=14, hash_log=14, search_log=5,
        write_content_size=False,
    )
    out = []
    for lang, content in dictionaries:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=settings)
        out.append((lang, zstandard.ZstdCompressor(dict_data=known, compression_params=settings)))
    return out


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The best language and the relative gap to the second best (0 to 1).

    What is compressed are the text's distinct words in lower case, so repetition,
    digits and symbols say nothing about the language.
    """
    found = _WORD.findall(text.lower()) if text and dictionaries else ()
    # Fractions and raised digits are word characters, but no letters.
    words = dict.fromkeys(word for word in found if word.isalpha() or any(map(str.isalpha, word)))
    if not words:
        return UNDETERMINED, 0.0
    data = (" " + " ".join(words) + " ").encode()
    # Pieces of equal size, none longer than the limit.
    step = -(-len(data) // -(-len(data) // PIECE_BYTES))
    pieces = [data[i : i + step] for i in range(0, len(data), step)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in _compressors(dictionaries))
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


def with_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_column: str = "text",
    label_name: str = "lang_pred",
    score_name: str = "score",
    min_margin: float = 0.0,
) -> DataFrame:
    """Add the predicted language of each whole text and its score.

    ``und`` (score 0) where the text is NULL or has no letter, or where nothing was
    learned; also, with the score kept, where the two best languages lie closer
    than ``min_margin``.  Columns of ``docs`` named like the new ones are replaced.
    """
    known = tuple(sorted(dictionaries.items()))
    shared = docs.sparkSession.sparkContext.broadcast(known)  # a few hundred kilobytes
    kept = [c for c in docs.columns if c not in (label_name, score_name)]
    schema = docs.select(*[f"`{c}`" for c in kept]).withColumns({label_name: F.lit(""), score_name: F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(text.as_py(), shared.value) for text in batch.column(text_column)]
            labels = [UNDETERMINED if score < min_margin else lang for lang, score in found]
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array(labels, pa.string()), pa.array([s for _, s in found], pa.float64())],
                [*kept, label_name, score_name],
            )

    return docs.mapInArrow(run, schema)
