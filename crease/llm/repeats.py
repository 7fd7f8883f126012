"""Removal of passages that occur more than once, to the byte.

A passage is a string of ``length`` bytes that also starts anywhere else, in the same
text or another.  All bytes that such a string covers are removed.

Every string belongs to the anchor that its own bytes choose: the run of bytes in it
with the smallest hash, the first of several.  Equal strings choose equal anchors, so
texts are cut at anchors into pieces that overlap, and only pieces with the same anchor
are compared.

* Pieces that are equal as a whole are counted, never compared.
* Different pieces with one anchor go to one shard, whose suffixes are sorted by
  induction (:mod:`crease.llm.suffixes`); a shard may outgrow its task's memory.
* An anchor with very many different pieces, as in a sentence that a third of all
  texts quote, is cut again at longer anchors, at last at whole strings, which need
  counting only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crease.llm.common import stage
from crease.llm.suffixes import repeated_windows

COMPARED = 500  # different pieces of one anchor that one shard may compare
_BLOCK = 1 << 16  # strings of a text that are looked at together
_ROWS = 1 << 12  # rows of a batch
_MIX = np.uint32(0x9E3779B1)


def anchors(text: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first string, strings, anchor) of each run of strings of ``text`` that choose the same anchor of ``gram`` bytes."""
    hashes, size = (text.astype(np.uint32) + np.uint32(1)) * _MIX, 1
    hashes ^= hashes >> np.uint32(15)
    while size < gram:  # hashes of twice as many bytes, overlapping in the last step
        more = min(size, gram - size)
        hashes = (hashes[: len(hashes) - more] * np.uint32(0x85EBCA6B) + hashes[more:]) * _MIX
        hashes ^= hashes >> np.uint32(13)
        size += more
    least, size, window = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1, length - gram + 1
    while size < window:
        more = min(size, window - size)
        least = np.minimum(least[: len(least) - more], least[more:])
        size += more
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    return first, np.diff(np.append(first, len(chosen))), chosen[first]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def pieces(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(text_id, shift, first, strings, anchor, anchor_hash, piece_hash) of each distinct text (text_id, shift, body)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                body = batch.column(2)[row].as_py()
                for start in range(0, len(body) - length + 1, _BLOCK):
                    block = body[start : start + _BLOCK + length - 1]
                    first, count, anchor = anchors(np.frombuffer(block, np.uint8), length, gram)
                    found = [(_signed(xxh3_64_intdigest(block[a : a + gram])), _signed(xxh3_64_intdigest(block[f : f + n + length - 1]))) for f, n, a in zip(first.tolist(), count.tolist(), anchor.tolist())]
                    keys = np.array(found, dtype=np.int64).reshape(-1, 2)
                    columns = [pa.repeat(batch.column(i)[row], len(first)) for i in (0, 1)]
                    columns += [pa.array(c) for c in (first + start, count.astype(np.int32), (anchor - first).astype(np.int32), keys[:, 0], keys[:, 1])]
                    yield pa.record_batch(columns, _PIECE)

    return texts.mapInArrow(cut, "text_id binary, shift long, first long, strings int, anchor int, anchor_hash long, piece_hash long")


_PIECE = ["text_id", "shift", "first", "strings", "anchor", "anchor_hash", "piece_hash"]


def _listed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` with is_listed, false only where ``ids`` lacks the text_id.

    The ids set bits of a table of at most 2^18 numbers, whatever their count, so
    most texts without an entry need no shuffle."""
    place = F.shiftrightunsigned(F.xxhash64("text_id"), 40)
    word, bit = F.shiftright(place, 6).cast("int"), F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(text_id), 40) & 63 as int))")
    bits = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = texts.withColumn("word", word).join(F.broadcast(bits), "word", "left")
    return marked.withColumn("is_listed", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")


def _bodies(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``chosen`` pieces: (text_id, shift, strings, anchor, anchor_hash, kinds, body); shift is now the piece's place in its text."""
    fields = ["first", "strings", "anchor", "anchor_hash", "kinds"]
    wanted = stage(chosen.groupBy("text_id", "shift").agg(F.collect_list(F.struct(*fields)).alias("wanted")), "wanted-pieces")
    body = F.substring("body", F.col("piece.first").cast("int") + 1, F.col("piece.strings") + (length - 1))
    return (
        _listed(texts, wanted)
        .where("is_listed")
        .dropDuplicates(["text_id", "shift"])
        .join(wanted, ["text_id", "shift"])
        .select("text_id", "shift", "body", F.explode("wanted").alias("piece"))
        .select("text_id", (F.col("shift") + F.col("piece.first")).alias("shift"), *(f"piece.{c}" for c in fields[1:]), body.alias("body"))
    )


def _compared(bodies: DataFrame, length: int) -> DataFrame:
    """(text_id, begin, end): runs of repeated strings in pieces that meet in one shard."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        shard = pa.Table.from_batches(held)
        body = pc.cast(shard["body"], pa.large_binary()).combine_chunks()
        ends = np.frombuffer(body.buffers()[1], np.int64)[body.offset : body.offset + len(body) + 1]
        text = np.frombuffer(body.buffers()[2], np.uint8)
        piece, place = repeated_windows(text, ends[:-1], ends[:-1] + shard["anchor"].to_numpy(), ends[1:], length)
        # Strings next to each other in a piece become one run.
        found = np.unique(piece * (1 << 32) + place)
        opens = np.flatnonzero(np.append(True, np.diff(found) != 1))[: len(found)]
        closes = np.append(opens[1:], len(found))[: len(opens)] - 1
        rows = found[opens] >> 32
        shift = shard["shift"].to_numpy()[rows]
        begin, end = shift + (found[opens] & 0xFFFFFFFF), shift + (found[closes] & 0xFFFFFFFF) + length
        yield pa.record_batch([shard["text_id"].combine_chunks().take(pa.array(rows)), pa.array(begin), pa.array(end)], ["text_id", "begin", "end"])

    return bodies.repartition("anchor_hash").select("text_id", "shift", "anchor", "body").mapInArrow(sort, "text_id binary, begin long, end long")


def repeated_spans(texts: DataFrame, length: int = 400, grams: tuple[int, ...] = (32, 384)) -> DataFrame:
    """(text_id, begin, end): byte ranges covered by strings of ``length`` bytes that occur twice or more.

    ``texts`` has text_id (binary, equal for equal texts) and body (binary).  Copies of
    a whole text count as one here.  ``grams`` are the lengths of anchors to try before
    whole strings.  Ranges may overlap."""
    level = texts.select("text_id", F.lit(0).cast("long").alias("shift"), "body").where(F.length("body") >= length)
    found = []
    for gram in (*grams, length):
        # Stored apart, so that Spark counts before it shuffles and can split a frequent anchor in the join.
        cut = stage(pieces(level, length, gram).distinct(), "text-pieces")
        counts = cut.groupBy("anchor_hash").agg(F.count("*").alias("pieces"))
        shared = stage(counts.where("pieces > 1").select("anchor_hash"), "shared-anchors")
        near = stage(cut.join(shared, "anchor_hash"), "near-pieces")
        alike = near.groupBy("anchor_hash", "piece_hash").agg(F.count("*").alias("copies"), F.min(F.struct(*_PIECE[:5])).alias("one"))
        alike = stage(alike, "distinct-pieces")
        repeated = near.join(alike.where("copies > 1").select("anchor_hash", "piece_hash"), ["anchor_hash", "piece_hash"], "left_semi")
        begin = F.col("shift") + F.col("first")
        found.append(repeated.select("text_id", begin.alias("begin"), (begin + F.col("strings") + (length - 1)).alias("end")))
        if gram == length:
            break
        kinds = stage(alike.groupBy("anchor_hash").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchors")
        bodies = _bodies(level, alike.select("anchor_hash", "one.*").join(kinds, "anchor_hash"), length)
        if kinds.where(F.col("kinds") > COMPARED).isEmpty():
            found.append(_compared(bodies, length))
            break
        bodies = stage(bodies, "different-pieces")
        found.append(_compared(bodies.where(F.col("kinds") <= COMPARED), length))
        level = bodies.where(F.col("kinds") > COMPARED).select("text_id", "shift", "body")
    spans = found[0]
    for more in found[1:]:
        spans = spans.union(more)
    return spans


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes).

    Null texts are empty.  Rows stand for themselves: two rows with equal texts of at
    least ``length`` bytes lose both, whatever their other columns hold.  Columns of
    ``docs`` with these names are replaced."""
    own = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept", text_col)]
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.struct(*own).alias("row"), F.unhex(F.md5(body)).alias("text_id"), body.alias("body"))
    copied = texts.groupBy("text_id").agg(F.count("*").alias("rows"), F.max(F.length("body")).cast("long").alias("end")).where((F.col("rows") > 1) & (F.col("end") >= length))
    spans = repeated_spans(texts.select("text_id", "body"), length).union(copied.select("text_id", F.lit(0).cast("long"), "end"))
    merged = stage(spans.distinct().groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                kept, counts = [], []
                for text, cuts in zip(part.column("body"), part.column("spans").to_pylist()):
                    text, rest, at, runs = text.as_py(), [], 0, 0
                    for cut in cuts or ():
                        if cut["begin"] > at or not runs:
                            rest.append(text[at : cut["begin"]])
                            runs += 1
                        at = max(at, cut["end"])
                    rest.append(text[at:])
                    kept.append(b"".join(rest))
                    counts.append((len(text), len(text) - len(kept[-1]), runs))
                numbers = np.array(counts, dtype=np.int64).reshape(-1, 3)
                yield pa.record_batch([part.column("row"), *(pa.array(numbers[:, i]) for i in range(3)), pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"row {texts.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    marked = _listed(texts, merged)
    cut = marked.where("is_listed").join(merged, "text_id", "left").select("row", "body", "spans")
    whole = marked.where("not is_listed").select("row", "body", F.lit(None).cast(merged.schema["spans"].dataType).alias("spans"))
    return cut.union(whole).mapInArrow(remove, schema).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
