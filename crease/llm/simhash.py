"""Near-duplicate groups by SimHash with meet-in-the-middle ball hashing.

A text's fingerprint is the bitwise majority of the hashes of its word shingles.
Two fingerprints within distance 2h of each other have a common neighbour within
distance h of both.  So every distinct fingerprint emits all variants within h,
variants are shuffled, and fingerprints that meet at a variant are linked.  No
pair within the distance is missed, and none outside it is made.

Copies collapse into one fingerprint before variants are made, and at most
64h + 1 (h = 1) fingerprints can meet at one variant, so no group grows with the
number of copies.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
with fewer words than a shingle is one shingle; a null text or one without words
has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crease.llm.common import stage
from crease.llm.components import connected_components
from crease.llm.words import chunks

SEED = 42
_BLOCK = 1 << 17  # hashes whose bits are counted at once


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """64-bit hash of each run of ``size`` words, repeats included."""
    words = text.lower().split()
    if len(words) < size:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """Bits that are set in more than half of the hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        part = hashes[start : start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(shingle: int) -> Column:
    """Function of a text column giving its fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(shingle_hashes(t, shingle)) for c in chunks(texts) for t in c.cast(pa.large_binary()).to_pylist()]
            yield pa.array(found, pa.int64())

    return of


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that connect all fingerprints within ``max_distance`` bits.

    Those that meet at a variant are chained in order, which connects them
    without listing all their pairs."""
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be even and positive, so that meeting at a variant implies it")
    ball = distinct.select("fingerprint", F.col("fingerprint").alias("variant"))
    for _ in range(max_distance // 2):
        flipped = F.expr("explode(concat(array(variant), transform(sequence(0, 63), i -> variant ^ shiftleft(1L, i))))")
        ball = ball.select("fingerprint", flipped.alias("variant"))
    if max_distance > 2:
        ball = ball.distinct()
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    met = ball.select(previous.alias("a"), F.col("fingerprint").alias("b")).where("a is not null")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest id that can be reached over links, the row's
    own included.  Rows with equal ids keep one row each."""
    marked = stage(docs.select(F.col(id_col).alias("id"), fingerprints(shingle)(F.col(text_col)).alias("fingerprint")), "fingerprints")
    nodes = stage(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(nodes, max_distance))
    linked = nodes.join(groups, nodes["fingerprint"] == groups["node"]).select("fingerprint", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    moved = linked.join(smallest, "component").select(F.col("fingerprint").alias("node"), "smallest")
    classes = stage(
        nodes.join(moved, nodes["fingerprint"] == moved["node"], "left").select(
            "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
        ),
        "fingerprint-classes",
    )
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by id and text: different texts under one id are judged
    apart, a row without an id stays only if its group has none with one, and of
    equal rows one stays."""
    text_key = F.xxhash64("text")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key.alias("text_key"))
    found = stage(near_duplicates(docs.select(key.alias("key"), "text"), shingle, max_distance, id_col="key"), "duplicates")

    def rows_in(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"])

    dropped = found.where("key <> component_id").select("key.doc_id", "key.text_key").distinct()
    first = found.where("key = component_id").groupBy("key").count()
    repeated = stage(first.where("count > 1").select("key.doc_id", "key.text_key"), "repeated")
    kept = docs.join(dropped, rows_in(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, rows_in(repeated), "left_semi").groupBy("doc_id", text_key.alias("text_key"))
    once = once.agg(F.first(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(repeated, rows_in(repeated), "left_anti").union(once)
