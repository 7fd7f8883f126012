"""Finding benchmark items in documents by their templates.

Numbers, names and units are replaced by typed placeholders, so a question that
was copied with other values still has the same template.  Windows of template
words are hashed on both sides and joined on the hash.  A document holds an item
if it has enough of the item's windows and its placeholder values agree with the
item's: one value of the item must always correspond to one value of the document.

Documents send only windows that pass a filter made from the benchmark's hashes.
The filter is a bitmap of fixed size, whatever the benchmark's size; it lets
through every window that can match, and the join removes the rest.

A name is a capitalised word inside a sentence, or one that opens a sentence and
is not an ordinary word: a word of the benchmark that benchmark and documents also
write in lower case.  The benchmark's other words are names in any case, so that a
copy in small letters or capitals keeps its template.  The rule looks at the word
alone, so both sides always agree on it.  Numbers may be written in digits, with a
unit joined to them, or as English words.  A unit is a unit word after a number.  Null and empty texts, and items shorter than a window, match nothing.
Repeated rows of a document count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from crease.llm.common import stage
from crease.llm.words import Words, chunks, split

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound pounds "
    "ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "percent % dollar dollars euro euros cent cents degree degrees mph kmh km/h watt watts volt volts".split()
)
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
LITERAL, NUMBER, UNIT, NAME = range(4)
_NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(.*)")
_PUNCTUATION = "\"'.,;:!?()[]{}<>|*_`~#=«»¿¡“”‘’…"
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier of the window hash
RARELY = 0.05  # a word is a name if a smaller share of its uses is in lower case
FILTER_BITS = 24  # the filter has 2^24 bits: 2 MB


def _describe(word: str) -> tuple[int, int, bool, bool]:
    """(hash of the bare word, kind by its form, may be a name, ends a sentence); hash 0 for pure punctuation."""
    core = word.strip(_PUNCTUATION)
    if not core:
        return 0, LITERAL, False, word[-1] in ".!?"
    low = core.lower()
    digits = _NUMBER.fullmatch(low)
    is_number = digits and (not digits[1] or digits[1] in UNITS) or all(part in NUMBER_WORDS for part in low.split("-"))
    kind = NUMBER if is_number else UNIT if low in UNITS else LITERAL
    return xxh64_intdigest(low) | 1, kind, len(core) > 1 and core[0].isupper() and core[1:].islower(), word[-1] in ".!?"


def case_counts(texts: DataFrame, among: pa.Array | None = None) -> DataFrame:
    """(word, lower, n): uses of each bare word in the column ``text``, and those in lower case; only words in ``among`` if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                words = split(chunk, lower=False)
                bare = pc.utf8_trim(words.vocabulary, characters=_PUNCTUATION)
                folded = pc.utf8_lower(bare)
                n = np.bincount(words.codes, minlength=len(bare)).astype(np.int64)
                lower = np.where(pc.equal(bare, folded).to_numpy(zero_copy_only=False), n, 0)
                found = pa.RecordBatch.from_arrays([folded.cast(pa.string()), pa.array(lower), pa.array(n)], ["word", "lower", "n"])
                yield found if among is None else found.filter(pc.is_in(found.column(0), among))

    counted = texts.mapInArrow(count, "word string, lower long, n long")
    return counted.groupBy("word").agg(F.sum("lower").alias("lower"), F.sum("n").alias("n"))


@dataclass
class Case:
    """Hashes of the benchmark's words: those that are not rare in lower case, and the others, which are names."""

    ordinary: np.ndarray
    names: np.ndarray


def word_case(docs: DataFrame, benchmark: DataFrame) -> Case:
    """Sort the benchmark's words by how benchmark and documents write them."""
    texts = [rows.select(F.col("text").cast("string").alias("text")) for rows in (docs, benchmark)]
    among = pa.array([r["word"] for r in case_counts(texts[1]).select("word").collect()], pa.string())
    counted = case_counts(texts[0].union(texts[1]), among).where("length(word) > 1")
    sorted_words = counted.select("word", (F.col("lower") >= RARELY * F.col("n")).alias("is_ordinary")).collect()
    hashes = {kind: [xxh64_intdigest(r["word"]) | 1 for r in sorted_words if r["is_ordinary"] == kind] for kind in (True, False)}
    return Case(np.array(hashes[True], dtype=np.uint64), np.array(hashes[False], dtype=np.uint64))


def template(texts: Words, case: Case) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template of each text: (word hashes with placeholders in place, values of the placeholders or 0, bounds).

    Ordinary words are no names where they open a sentence."""
    described = [_describe(w) for w in texts.vocabulary.to_pylist()]
    hashes = np.array([d[0] for d in described], dtype=np.uint64)
    common, named = np.isin(hashes, case.ordinary)[texts.codes], np.isin(hashes, case.names)[texts.codes]
    hashes = hashes[texts.codes]
    kinds = np.array([d[1] for d in described], dtype=np.uint8)[texts.codes]
    capital = np.array([d[2] for d in described], dtype=bool)[texts.codes]
    ends = np.array([d[3] for d in described], dtype=bool)[texts.codes]
    opens = np.ones(len(hashes), dtype=bool)
    opens[1:] = ends[:-1]
    starts = texts.bounds[:-1]
    opens[starts[starts < len(hashes)]] = True
    after_number = np.zeros(len(hashes), dtype=bool)
    after_number[1:] = kinds[:-1] == NUMBER
    kinds = np.where((kinds == UNIT) & ~after_number, LITERAL, kinds)
    kinds = np.where((kinds == LITERAL) & (named | capital & ~(opens & common)), NAME, kinds)
    real = hashes != 0
    bounds = np.concatenate([[0], np.cumsum(real)])[texts.bounds]
    hashes, kinds = hashes[real], kinds[real]
    return np.where(kinds == LITERAL, hashes, kinds.astype(np.uint64)), np.where(kinds == LITERAL, np.uint64(0), hashes), bounds


def windows(words: np.ndarray, values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each window of ``size`` template words inside one text that has two literal words or more."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    total, literal = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint8)
    for i in range(size):
        total = (total ^ words[i : i + n]) * _STEP
        total ^= total >> np.uint64(29)
        literal += values[i : i + n] == 0
    inside = np.ones(n, dtype=bool)
    for i in range(1, size):  # windows that would run into the next text
        crossing = bounds[1:-1] - i
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    starts = np.flatnonzero(inside & (literal >= min(2, size)))
    return starts, total[starts]


def template_windows(rows: DataFrame, id_col: str, text_col: str, size: int, case: Case, passes: np.ndarray | None = None) -> DataFrame:
    """(id, position, hash, slots, n_windows) of the template windows of ``rows``.

    ``slots`` holds the placeholder values of a window, 0 at literal words.
    With the bitmap ``passes``, only windows whose bit is set."""
    schema = T.StructType(
        [
            T.StructField("id", rows.schema[id_col].dataType),
            T.StructField("position", T.LongType()),
            T.StructField("hash", T.LongType()),
            T.StructField("slots", T.ArrayType(T.LongType())),
            T.StructField("n_windows", T.LongType()),
        ]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                words, values, bounds = template(split(texts, lower=False), case)
                starts, hashes = windows(words, values, bounds, size)
                owners = np.searchsorted(bounds, starts, "right") - 1
                n_windows = np.bincount(owners, minlength=len(texts))
                if passes is not None:
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    hit = (passes[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    starts, hashes, owners = starts[hit], hashes[hit], owners[hit]
                slots = values[starts[:, None] + np.arange(size)].view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owners + done)),
                        pa.array(starts - bounds[owners]),
                        pa.array(hashes.view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, len(slots) + 1, size, dtype=np.int32), pa.array(slots)),
                        pa.array(n_windows[owners]),
                    ],
                    ["id", "position", "hash", "slots", "n_windows"],
                )
                done += len(texts)

    return rows.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(find, schema)


def window_filter(found: DataFrame) -> np.ndarray:
    """Bitmap with a bit for the leading FILTER_BITS bits of every hash; at most 2^18 rows reach the driver."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = found.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int)))").alias("bits"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for row in words.collect():
        bitmap[row["word"]] = row["bits"]
    return bitmap.view(np.uint8)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 5,
    least_coverage: float = 0.5,
    least_consistency: float = 0.8,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: the two ids, coverage (share of the item's windows found),
    slot_consistency (share of the item's placeholder values that correspond to
    one value; 1 without placeholders), first_word and last_word of the matched
    part, counted in words of the document."""
    case = word_case(docs, benchmark)
    items = stage(template_windows(benchmark, item_id, "text", window, case), "benchmark-windows")
    passing = template_windows(docs, doc_id, "text", window, case, window_filter(items))
    mine = passing.select(F.col("id").alias(doc_id), "hash", F.col("position").alias("at"), F.col("slots").alias("values"))
    theirs = items.select(F.col("id").alias(item_id), "hash", "position", "slots", "n_windows")
    met = stage(mine.join(theirs, "hash").drop("hash"), "template-matches")
    pair = [doc_id, item_id]
    by_window = met.groupBy(*pair, "position").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("n_windows").alias("n"))
    covered = by_window.groupBy(*pair).agg(
        (F.count("*") / F.max("n")).alias("coverage"), F.min("first").alias("first_word"), (F.max("last") + window - 1).alias("last_word")
    )
    # A copy of an item keeps its distance to the item's words, so copies with other values are judged apart.
    slots = met.select(*pair, (F.col("at") - F.col("position")).alias("shift"), F.explode(F.arrays_zip("slots", "values")).alias("slot"))
    value = slots.where("slot.slots <> 0").groupBy(*pair, "shift", F.col("slot.slots").alias("value"))
    agreed = value.agg((F.min("slot.values") == F.max("slot.values")).cast("double").alias("one"))
    consistency = agreed.groupBy(*pair).agg(F.avg("one").alias("slot_consistency"))
    found = covered.where(F.col("coverage") >= least_coverage).join(consistency, pair, "left")
    found = found.withColumn("slot_consistency", F.coalesce("slot_consistency", F.lit(1.0)))
    return found.where(F.col("slot_consistency") >= least_consistency).select(*pair, "coverage", "slot_consistency", "first_word", "last_word")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item.

    Rows are judged by their text, so null and repeated ids make no difference."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    leaked = stage(find_leaks(texts, benchmark, doc_id="text_key", **settings).select("text_key").distinct(), "leaked")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["text_key"], "left_anti")
