"""What each quality filter removes, in every order in which the filters can run.

Each filter has a posting list: the ascending ids of the documents that fail it,
kept per part of the corpus and per range of ids.  A task takes the lists of one
part and range and works out, for every set of filters that may have run before,
which documents the next filter still removes.  Unions and differences gallop:
the shorter list jumps through the longer one.  Sizes are then summed over ranges.

Ids are given to rows on the way, so repeated or null document ids do no harm, and
a range holds at most 65,536 rows, so no list grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.common import stage
from crease.llm.words import chunks, split

RANGE_BITS = 16  # ids of one range differ in their last 16 bits
_RUN = 128  # wanted ids that are searched together


def places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of ``wanted`` stands, or would stand, in ``ids``; both ascend.

    From where the last run of wanted ids ended, steps double until they pass the
    last id of the next run; only the ids between are searched."""
    found, low = np.empty(len(wanted), dtype=np.int64), 0
    for start in range(0, len(wanted), _RUN):
        run, step = wanted[start : start + _RUN], _RUN
        while low + step < len(ids) and ids[low + step] < run[-1]:
            step *= 2
        found[start : start + _RUN] = low + np.searchsorted(ids[low : low + step + 1], run)
        low = int(found[start + len(run) - 1])
    return found


def difference(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that ``others`` lacks."""
    if not len(ids) or not len(others):
        return ids
    if len(ids) <= len(others):
        at = places(others, ids)
        return ids[others[np.minimum(at, len(others) - 1)] != ids]
    at = places(ids, others)
    hits = at[ids[np.minimum(at, len(ids) - 1)] == others]
    kept = np.ones(len(ids), dtype=bool)
    kept[hits] = False
    return ids[kept]


def union(lists: Sequence[np.ndarray]) -> np.ndarray:
    """All ids of any number of ascending lists, ascending and once each."""
    merged = np.empty(0, dtype=np.int32)
    for ids in sorted(lists, key=len, reverse=True):
        new = difference(ids, merged)
        merged = np.insert(merged, places(merged, new), new)
    return merged


def _sizes(failing: list[np.ndarray], outcomes: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """(filters before as bits, filter, removed before, removed now, failing, removed now of each outcome)."""
    for before in range(1 << len(failing)):
        gone = union([ids for i, ids in enumerate(failing) if before >> i & 1])
        for i, ids in enumerate(failing):
            if not before >> i & 1:
                now = difference(ids, gone)
                yield before, i, len(gone), len(now), len(ids), *(len(now) - len(difference(now, good)) for good in outcomes)


def audit(docs: DataFrame, part: Column, filters: dict[str, Column], outcomes: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step of that order.

    ``filters`` maps one-letter names to conditions that are true for documents
    that fail; ``outcomes`` maps names to conditions that mark documents to watch.
    Null conditions count as false.  Columns: part, filter_order, step, kept (after
    the step), removed (by it), redundant (failing it, but removed before),
    unique_fails (failing no other filter), <outcome>_lost (removed by it) and
    shapley (removed by this filter, summed over all orders).  An empty table gives
    no rows."""
    names, marks = list(filters), [*filters.values(), *outcomes.values()]
    n, total = len(filters), len(marks)
    marked = docs.select(part.alias("part"), *(c.alias(f"mark_{i}") for i, c in enumerate(marks))).withColumn("id", F.monotonically_increasing_id())
    ids = F.col("id").bitwiseAND((1 << RANGE_BITS) - 1).cast("int")
    lists = marked.groupBy("part", F.shiftright("id", RANGE_BITS).alias("id_range")).agg(
        F.count("*").alias("rows"), *(F.array_sort(F.collect_list(F.when(F.col(f"mark_{i}"), ids))).alias(f"list_{i}") for i in range(total))
    )
    lost = [f"{name}_lost" for name in outcomes]
    columns = ["part", "rows", "before", "filter", "gone", "removed", "failing", *lost]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (row.part, row.rows, *sizes)
                for row in batch.itertuples()
                for sizes in _sizes([getattr(row, f"list_{i}") for i in range(n)], [getattr(row, f"list_{i}") for i in range(n, total)])
            ]
            yield pd.DataFrame(found, columns=columns)

    schema = "part string, rows long, before int, filter int, " + ", ".join(f"{c} long" for c in columns[4:])
    sizes = lists.mapInPandas(measure, schema).groupBy("part", "before", "filter").agg(*(F.sum(c).alias(c) for c in ["rows", *columns[4:]]))

    own = Window.partitionBy("part", "filter")
    ways = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), F.bit_count("before") + 1)
    alone = F.expr("before + shiftleft(1, `filter`)") == (1 << n) - 1
    sizes = sizes.select("*", F.sum(ways * F.col("removed")).over(own).alias("shapley"), F.max(F.when(alone, F.col("removed"))).over(own).alias("unique_fails"))

    steps = [
        ("".join(names[i] for i in order), k + 1, sum(1 << i for i in order[:k]), order[k]) for order in permutations(range(n)) for k in range(n)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return sizes.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("rows") - F.col("gone") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley",
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n_words", "n_distinct", "n_capitals")]))
def text_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words, distinct words and capitals A-Z of each text."""
    for batch in batches:
        for texts in chunks(batch):
            words = split(texts, lower=False)
            own = np.repeat(np.arange(len(words)), np.diff(words.bounds))
            distinct = np.unique(own * (len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1)
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
            capitals = np.concatenate([[0], np.cumsum((letters >= ord("A")) & (letters <= ord("Z")))])[ends - ends[0]]
            counts = [np.diff(words.bounds), np.bincount(distinct, minlength=len(words)), np.diff(capitals)]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], ["n_words", "n_distinct", "n_capitals"])


def text_verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the five usual text filters, each true where the text fails.

    is_short: under 200 words; is_repetitive: under half of the words are distinct;
    is_shouting: over 3% capitals A-Z; has_markup: any of ``#$%&*|``; is_copy: equal to
    the text of a smaller doc_id.  Words stand between ASCII white space; null texts are
    empty.  A row without doc_id is no copy, and rows that repeat both id and text are
    not copies of each other."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        "lang",
        text_counts("text").alias("counts"),
        F.length(text).alias("n_chars"),
        text.rlike(r"[#$%&*|]").alias("has_markup"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    seen = stage(
        counted.select(
            "doc_id",
            "lang",
            (F.col("counts.n_words") < 200).alias("is_short"),
            (100 * F.col("counts.n_distinct") < 50 * F.col("counts.n_words")).alias("is_repetitive"),
            (100 * F.col("counts.n_capitals") > 3 * F.col("n_chars")).alias("is_shouting"),
            "has_markup",
            "digest",
        ),
        "text-verdicts",
    )
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return seen.join(first, ["doc_id", "digest"], "left").withColumn("is_copy", F.col("doc_id").isNotNull() & F.col("is_first").isNull()).drop("digest", "is_first")
