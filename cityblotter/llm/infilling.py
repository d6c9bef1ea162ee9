"""Fill-in-the-middle samples: a text is cut at two word ends and its middle moves to the end.

Cut points are counted in units: a word with the white space before it, or white
space that ends the text.  Texts are read as 64-bit words of eight UTF-8 bytes.
Arithmetic on a whole word marks the bytes that end a unit, counting the marks of
each word gives a running total, and a search in that total finds the word that
holds a given unit's end.  No Python code runs per unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.word_hashes import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_EACH = 0x0101010101010101
_TOP = np.uint64(0x80 * _EACH)
_LOW = np.uint64(0x7F * _EACH)
_SPACE = np.uint64(0x20 * _EACH)
_BYTE = np.uint64(8)


def _at_least(low: np.ndarray, value: int) -> np.ndarray:
    """The top bit of every byte whose lower seven bits hold ``value`` or more."""
    return low + np.uint64((0x80 - value) * _EACH)


def space_marks(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is white space (20 or 09 to 0D, hexadecimal)."""
    low = words & _LOW
    control = _at_least(low, 0x09) & ~_at_least(low, 0x0E)
    blank = ~_at_least(low ^ _SPACE, 1)
    return (control | blank) & ~words & _TOP


def aligned_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as 64-bit words, and the first word of every text (one more entry than texts).

    Every text starts a new word and is followed by at least one space.
    """
    firsts = np.append(0, np.cumsum(np.diff(offsets) // 8 + 1))
    padded = np.full(8 * firsts[-1], 0x20, np.uint8)
    for at, start, end in zip((8 * firsts[:-1]).tolist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        padded[at : at + end - start] = data[start:end]
    return padded.view("<u8"), firsts


def unit_end_marks(words: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The top bit of every byte that ends a unit."""
    space = space_marks(words)
    following = (space >> _BYTE) | np.append(space[1:] << np.uint64(56), np.uint64(0))
    marks = ~space & _TOP & following
    # White space at the end of a text is a unit of its own.
    some = np.flatnonzero(sizes)
    last = firsts[some] + (sizes[some] - 1) // 8
    np.bitwise_or.at(marks, last, np.uint64(0x80) << ((sizes[some] - 1) % 8 * 8).astype(np.uint64))
    return marks


def mark_positions(marks: np.ndarray, totals: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Byte index of the marks numbered ``wanted`` (from 1); ``totals`` counts marks up to and with each word."""
    at = np.searchsorted(totals, wanted)
    word = marks[at]
    skip = wanted - totals[at] + np.bitwise_count(word) - 1  # marks of the same word that come before
    for _ in range(7):
        word = np.where(skip > 0, word & (word - np.uint64(1)), word)
        skip = skip - 1
    below = np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1))
    return 8 * at + below // 8


def cut_points(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of units ``n``, and the bytes before each cut.

    ``draws`` has one row per text; a draw modulo ``n + 1`` is the number of units before a cut.
    """
    sizes = np.diff(offsets)
    words, firsts = aligned_words(data, offsets)
    marks = unit_end_marks(words, firsts, sizes)
    totals = np.cumsum(np.bitwise_count(marks), dtype=np.int64)
    before = np.append(0, totals)[firsts]
    units = np.diff(before)
    chosen = np.sort(draws % (units + 1)[:, None], axis=1)
    cuts = np.zeros(chosen.shape, np.int64)
    text, cut = np.nonzero(chosen)
    cuts[text, cut] = mark_positions(marks, totals, before[text] + chosen[text, cut]) + 1 - 8 * firsts[text]
    return units, cuts


def with_infilling(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    output_column: str = "infilling",
    seed: int = 42,
    plain_percent: int = 50,
    suffix_first_percent: int = 80,
) -> DataFrame:
    """Add each whole text's sample for training a model to fill in a middle.

    New columns: ``units``; ``form`` (``plain``, ``psm`` for prefix, suffix, middle or
    ``spm`` for suffix, prefix, middle); ``prefix_chars`` and ``middle_chars`` (code
    points, NULL if plain); and ``output_column``.  The choices are drawn from a hash
    of ``seed`` and the id, so they stay the same in every run, and rows with one id
    are cut alike.  A text that is NULL (read as empty), empty or holds a marker stays
    plain.  Columns of ``docs`` named like a new one are replaced.
    """
    new = {"units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", output_column: "string"}
    kept = [c for c in docs.columns if c not in new and c != "infilling_draws"]
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))
    markers = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
    p, s, m = markers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("infilling_text")):
                rows = batch.slice(row, len(offsets) - 1)
                drawn = rows.column("infilling_draws").flatten().to_numpy().reshape(-1, 4)
                units, cuts = cut_points(data, offsets, drawn[:, :2])
                forms, prefixes, middles, outputs = [], [], [], []
                for i, (a, b) in enumerate(cuts.tolist()):
                    text = data[offsets[i] : offsets[i + 1]].tobytes()
                    if not text or drawn[i, 2] % 100 >= plain_percent or any(mark in text for mark in markers):
                        forms.append(PLAIN)
                        prefixes.append(None)
                        middles.append(None)
                        outputs.append(text)
                        continue
                    before, middle, after = text[:a], text[a:b], text[b:]
                    suffix_first = drawn[i, 3] % 100 < suffix_first_percent
                    forms.append(SUFFIX_FIRST if suffix_first else PREFIX_FIRST)
                    prefixes.append(len(before.decode()))
                    middles.append(len(middle.decode()))
                    outputs.append(b"".join((s, after, p, before, m, middle) if suffix_first else (p, before, s, after, m, middle)))
                added = [
                    pa.array(units, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                    pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()),
                ]
                yield pa.record_batch([*(rows.column(c) for c in kept), *added], [*kept, *new])

    schema = docs.select(*[f"`{c}`" for c in kept]).withColumns({c: F.lit(None).cast(kind) for c, kind in new.items()}).schema
    read = docs.select(*[f"`{c}`" for c in kept], F.col(text_column).alias("infilling_text"), draws.alias("infilling_draws"))
    return read.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text of a sample."""
    head = lambda text, marker: F.substring_index(text, marker, 1)
    tail = lambda text, marker: F.substring_index(text, marker, -1)
    middle = tail(output, MIDDLE)
    return (
        F.when(form == PREFIX_FIRST, F.concat(tail(head(output, SUFFIX), PREFIX), middle, head(tail(output, SUFFIX), MIDDLE)))
        .when(form == SUFFIX_FIRST, F.concat(tail(head(output, MIDDLE), PREFIX), middle, tail(head(output, PREFIX), SUFFIX)))
        .otherwise(output)
    )
