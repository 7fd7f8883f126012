"""Groups of words that differ by one letter, with the usual form of each.

The words form two tries, one read forwards and one backwards, whose nodes are
numbered.  A word cut at a letter is then a pair of integers: the node before the
letter and the node after it.  Two words that share the pair around a skipped letter
differ in that letter only; a word whose skipped pair is another word's uncut pair
has one letter more.  Joining on these pairs finds every word one edit away and
nothing else, so no distance is computed.

Sorted words are dealt to ranges of bounded size, and each range numbers its own
nodes.  A node that reaches into several ranges is the start of a word at which a
range begins; those few nodes get their numbers beforehand.

Words are runs of A-Z, a-z and the letters from U+00C0 to U+00FF; A-Z are lower-cased.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import bounded_sample, stage
from crease.llm.words import chunks

LETTERS = "A-Za-zÀ-ÿ"
RANGE_WORDS = 20_000  # words of one range, about
_SAMPLES = 8  # sampled words for each range
_HELD = 250_000  # distinct words that a task counts before it passes them on


def vocabulary(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, n): words of at least ``min_length`` letters that occur at least ``min_count`` times.  Null texts hold none."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for part in chunks(batch.column(0)):
                for text in pc.ascii_lower(part):
                    found.update(runs.findall(text.as_py()))
                if len(found) > _HELD:
                    yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def number_nodes(words: DataFrame, nodes: str, backwards: bool = False) -> DataFrame:
    """``words`` with a column ``nodes``: the trie node of each start of the word, the empty start first.

    Backwards, the nodes are those of its ends, the whole word first.  Equal starts
    have equal numbers and different starts different ones."""
    ranges = max(1, words.count() // RANGE_WORDS)
    sample = [r["word"][::-1] if backwards else r["word"] for r in bounded_sample(words.select("word"), "word", ranges * _SAMPLES).collect()]
    begins = sorted(sample)[_SAMPLES::_SAMPLES]
    shared = {start: -1 - i for i, start in enumerate(dict.fromkeys(b[:k] for b in ["", *begins] for k in range(len(b) + 1)))}

    kept = [*words.columns, nodes]

    @F.pandas_udf("int")
    def range_of(column: pd.Series) -> pd.Series:
        return column.map(lambda word: bisect_right(begins, word))

    def number(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        last, path, following, found = "", [shared[""]], int(group["word_range"].iloc[0]) << 40, []
        for word in group["key"]:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            del path[same + 1 :]
            for k in range(same + 1, len(word) + 1):
                known = shared.get(word[:k])
                path.append(following if known is None else known)
                following += known is None
            last = word
            found.append(path[::-1] if backwards else path[:])
        group[nodes] = found
        return group[kept]

    key = F.reverse("word") if backwards else F.col("word")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + f", {nodes} array<long>"
    keyed = words.withColumn("key", key).withColumn("word_range", range_of("key"))
    return keyed.groupBy("word_range").applyInPandas(number, schema)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every two words of ``words`` (word, n) that are one inserted, deleted or replaced letter apart, both ways.

    At most as many words as there are letters share a pair of nodes, so no key is hot."""
    numbered = stage(number_nodes(number_nodes(words, "starts"), "ends", backwards=True), "trie-nodes")
    length = F.size("starts") - 1
    cut = F.posexplode(F.arrays_zip(F.slice("starts", 1, length).alias("before"), F.slice("ends", 2, length).alias("after")))
    skipped = numbered.select("word", "n", cut.alias("at", "pair"))
    # Leaving out any letter of "ee" gives the same word, so only the first counts.
    first = (F.col("at") == 0) | (F.expr("substring(word, at + 1, 1)") != F.expr("substring(word, at, 1)"))
    skipped = skipped.select("word", "n", "pair.before", "pair.after", first.alias("is_first"))
    uncut = numbered.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(F.arrays_zip(F.col("starts").alias("before"), F.col("ends").alias("after"))))

    others = skipped.select("before", "after", F.col("word").alias("near"), F.col("n").alias("near_n"))
    replaced = skipped.join(others, ["before", "after"]).where("word <> near").select("word", "near", "near_n")
    shorter = skipped.where("is_first").join(uncut, ["before", "after"])
    both_ways = F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return replaced.union(shorter.select(both_ways))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each word of ``words`` (word, n).

    form is the most frequent near word (ties: first in code-point order) if it
    occurs at least ``ratio`` times as often, else null; root is reached by following
    forms to the last.  Columns: word, form, root, n, n_near, form_n."""
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that counts grow from a word to its form")
    words = stage(words, "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    found = stage(
        words.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps taken; counts grow along a chain, so chains are short
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
