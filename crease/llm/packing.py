"""Packing tokenised documents into training sequences by vector best-fit.

A document becomes token ids plus an end id, cut into pieces only where it is
longer than a sequence.  Pieces are packed in order of falling length.  Each has
a demand in three dimensions: tokens, one document, and its attention cost (its
length squared).  Of the open sequences that can take it under all three
capacities, it goes to the one whose remaining capacity has the smallest
weighted norm afterwards; if there is none, it opens a new sequence.

A piece as long as a sequence fills one by itself.  Shorter pieces are packed in
random groups of a fixed size, so the work of a task does not grow with the data,
and each group wastes less than one sequence by itself.  Only lengths and checksums are shuffled, never the token ids.

A null text is an empty one and gives one piece with the end id.  Repeated rows
are packed once each.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from crease.llm.common import stage
from crease.llm.words import chunks, split

SEQUENCE = 2048
GROUP = 4096  # pieces packed together
FULL = 1 << 62  # ids of sequences with a single full piece start here, above those of all groups
_WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]+)")
_CACHE = 600_000  # words whose ids a worker remembers
_BATCH = 4_000  # words given to the tokenizer at once; its results are far larger than the ids


class Encoder:
    """Token ids of whole texts, from the ids of their words.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in order.  Each new word goes through the tokenizer once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ids: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        # The strings of special tokens are case-sensitive; other words are lower-cased by the tokenizer in any case.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = split(texts, lower=not special)
        # Letters and the punctuation after them are tokenised apart, so a word is new only once.
        parts = [m.groups() if (m := _WORD.fullmatch(w)) else (w,) for w in words.vocabulary.to_pylist()]
        new = list({p for word in parts for p in word if p not in self.ids})
        if len(self.ids) + len(new) > _CACHE:
            self.ids, new = {}, list({p for word in parts for p in word})
        for start in range(0, len(new), _BATCH):
            batch = new[start : start + _BATCH]
            for part, found in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self.ids[part] = array("I", found.ids).tobytes()
        ids = [b"".join([self.ids[p] for p in word]) for word in parts]
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            yield b"".join([ids[c] for c in words.codes[start:end].tolist()])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, salt) for each piece of each document; with ``keep_ids`` also its ids."""
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "salt")]
        + [T.StructField("ids", T.BinaryType())] * keep_ids
    )
    end, step = end_id.to_bytes(4, "little"), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            owners, found = [], []
            texts = (ids for chunk in chunks(batch.column(1)) for ids in encoder(tokenizer).encode(chunk))
            for owner, ids in enumerate(texts):
                ids += end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    owners.append(owner)
                    found.append((k, at // 4, len(part) // 4, zlib.crc32(part), row, part if keep_ids else None))
                row += 1
            columns = list(zip(*found)) or [[]] * 6
            arrays = [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:5])]
            arrays += [pa.array(columns[5], pa.binary())] * keep_ids
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), *arrays], schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def best_fit(
    lengths: np.ndarray, tokens: int, documents: int, attention: int, weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item under the capacities for tokens, documents and attention cost of a bin."""
    capacity = np.array([tokens, documents, attention], dtype=float)[:, None]
    scale = np.array(weights)[:, None] ** 0.5
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    n_bins, used = 0, np.zeros(len(lengths), dtype=np.int64)
    # Of each open bin, the share of each capacity that is left, and its number.
    free, names, n_open = np.zeros((3, len(lengths))), np.zeros(len(lengths), dtype=np.int64), 0
    smallest = lengths.min(initial=tokens) / tokens
    for item in np.argsort(-lengths, kind="stable"):
        need = np.array([[lengths[item]], [1.0], [float(lengths[item]) ** 2]]) / capacity
        left = free[:, :n_open] - need
        fits = (left >= -1e-12).all(axis=0)
        if fits.any():
            norm = np.where(fits, ((left * scale) ** 2).sum(axis=0), np.inf)
            at = int(np.argmin(norm))
        else:
            at, n_open = n_open, n_open + 1
            free[:, at], names[at] = 1.0, n_bins
            n_bins += 1
        bins[item], offsets[item] = names[at], used[names[at]]
        used[names[at]] += lengths[item]
        free[:, at] -= need[:, 0]
        if free[0, at] < smallest - 1e-12:  # full: the last open bin takes its place
            n_open -= 1
            free[:, at], names[at] = free[:, n_open], names[n_open]
    return bins, offsets


def pack(cut: DataFrame, length: int = SEQUENCE, max_documents: int | None = None, max_attention: int | None = None) -> DataFrame:
    """``cut`` (from :func:`pieces`) with sequence_id and offset, its place in the sequence.

    Without limits, documents and attention cost are bounded by what a sequence
    of ``length`` tokens can hold."""
    cut = stage(cut, "pieces")
    full = F.col("length") >= length
    alone = cut.where(full).select("*", (F.monotonically_increasing_id() + FULL).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = cut.where(~full)
    groups = max(1, -(-short.count() // GROUP))
    grouped = short.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "salt"), F.lit(groups)))
    limits = (length, max_documents or length, max_attention or length**2)
    schema = T.StructType([*cut.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "salt"])
        bins, offsets = best_fit(rows["length"].to_numpy(), *limits)
        return rows.drop(columns="_group").assign(sequence_id=bins + (key[0] << 32), offset=offsets)

    return grouped.groupBy("_group").applyInPandas(place, schema).union(alone)
