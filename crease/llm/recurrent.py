"""Log-likelihood of whole texts under a gated recurrent language model.

The model factors a word into its class and the word within its class::

    P(word | before) = P(class | before) * P(word | class, before)

A gated recurrent unit reads the classes of the words before; its state gives a
softmax over classes and, within a class, one over the class's frequent words and
a place for all others.  It is trained by truncated backpropagation: gradients stop
at the edge of a window, but the state is carried into the next one.  Scoring
carries the state through a whole text in the same way, so every word is
predicted from all words before it.

Training reads every text and is spread over Spark tasks.  The texts are dealt to
learners of about equal size, so their number grows with the input.  Each round
gives every learner new text; then their weights are averaged.

The most frequent words have a class each; the others share classes by their last
letters, so words never seen in training have a class too.  A rare word's share
of its class's last place comes from counts over all training texts.

Words are runs of anything but ASCII white space, with A-Z lower-cased; an end
token closes each text.  A null text has the end token only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.common import stage
from crease.llm.words import chunks, split

END = 0  # class of the end token
OWN = 63  # words with a class each
CLASSES = 128
PLACES = 32  # choices within a class: place 0 stands for all words without one of their own
HIDDEN = 16
WINDOW = 32
STREAMS = (128, 512)  # fewest and most sequences trained side by side
STEPS = 250  # windows that a longer stream is cut into, if the number of sequences allows
TOGETHER = 1024  # texts scored side by side
FREQUENT = 150_000  # words whose counts every task holds; the counts of others are joined
SMOOTHING = 0.5
ROUNDS = 3  # times that the learners' weights are averaged
LEARNER_TOKENS = 4_000_000  # tokens that a learner reads in a round
PIECE = 1 << 16  # tokens of a text that stay together in training
FAN_IN = 256  # learners averaged in one task


class Gru:
    """Gated recurrent unit over classes, with a softmax over classes and one over the places within a class.

    Words come as codes: class * places + place.  The first ``single`` classes hold one word each."""

    def __init__(self, seed: int = 0, classes: int = CLASSES, hidden: int = HIDDEN, places: int = PLACES, single: int = OWN + 1):
        rng = np.random.default_rng(seed)
        self.places, self.single = places, single
        shapes = {
            "gates": (classes, 3 * hidden),
            "state": (hidden, 3 * hidden),
            "out": (hidden, classes),
            "bias": (classes,),
            "within": (classes, hidden, places),
            "within_bias": (classes, places),
        }
        self.weights = {k: (rng.standard_normal(s) * (0.0 if "bias" in k else 0.1)).astype(np.float32) for k, s in shapes.items()}

    def start_from(self, counts: np.ndarray) -> None:
        """Set the biases to the frequencies of the codes."""
        by_place = counts.reshape(-1, self.places) + 1.0
        by_class = by_place.sum(axis=1)
        self.weights["bias"] = np.log(by_class / by_class.sum()).astype(np.float32)
        self.weights["within_bias"] = np.log(by_place / by_class[:, None]).astype(np.float32)

    def step(self, h: np.ndarray, previous: np.ndarray) -> tuple[np.ndarray, tuple]:
        """State after reading the classes ``previous``, and what its gradient needs.  An end token clears the state."""
        size = h.shape[1]
        h = h * (previous != END)[:, None]
        a, b = self.weights["gates"][previous], h @ self.weights["state"]
        gates = 1 / (1 + np.exp(-(a[:, : 2 * size] + b[:, : 2 * size])))
        z, r = gates[:, :size], gates[:, size:]
        n = np.tanh(a[:, 2 * size :] + r * b[:, 2 * size :])
        return n + z * (h - n), (h, z, r, n, b[:, 2 * size :])

    def log_probabilities(self, states: np.ndarray, codes: np.ndarray, grads: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Natural log of each code's probability after its state.

        With ``grads``, adds there the gradients of the mean loss, those of the states under "states"."""
        classes, places = np.divmod(codes, self.places)
        found = self._choose(states, classes, "out", "bias", ..., slice(None), grads, len(codes))
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(len(self.weights["bias"]) + 1))
        for c in np.flatnonzero(np.diff(edges)):
            if c >= self.single:
                rows = order[edges[c] : edges[c + 1]]
                found[rows] += self._choose(states[rows], places[rows], "within", "within_bias", c, rows, grads, len(codes))
        return found

    def _choose(self, states, targets, name, bias, part, rows, grads, total) -> np.ndarray:
        """Log-probability of each target under the softmax with the weights ``name`` and ``bias`` at ``part``."""
        weights = self.weights[name][part]
        p = states @ weights + self.weights[bias][part]
        at = np.arange(len(p))
        chosen = p[at, targets]
        np.exp(p, out=p)
        sums = p.sum(axis=1)
        if grads is not None:
            p /= sums[:, None]
            p[at, targets] -= 1
            p /= total
            grads[name][part] += states.T @ p
            grads[bias][part] += p.sum(axis=0)
            grads["states"][rows] += p @ weights.T
        return chosen - np.log(sums)

    def window(self, h: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
        """Mean loss of a window of codes (steps × streams), its gradients, and the state to carry on."""
        kept, states, inputs = [], [], inputs // self.places
        for previous in inputs:
            h, memory = self.step(h, previous)
            kept.append(memory)
            states.append(h)
        flat = np.concatenate(states)
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()} | {"states": np.zeros_like(flat)}
        found = self.log_probabilities(flat, targets.ravel(), grads)
        into = grads.pop("states").reshape(len(inputs), -1, h.shape[1])
        carried, by_input = np.zeros_like(h), [None] * len(inputs)
        for t in range(len(inputs) - 1, -1, -1):
            before, z, r, n, b = kept[t]
            d = into[t] + carried
            dn = d * (1 - z) * (1 - n * n)
            dz, dr = d * (before - n) * z * (1 - z), dn * b * r * (1 - r)
            by_input[t] = np.hstack([dz, dr, dn])
            recurrent = np.hstack([dz, dr, dn * r])
            grads["state"] += before.T @ recurrent
            carried = (d * z + recurrent @ self.weights["state"].T) * (inputs[t] != END)[:, None]
        order = np.argsort(inputs, axis=None, kind="stable")
        classes, starts = np.unique(inputs.ravel()[order], return_index=True)
        grads["gates"][classes] = np.add.reduceat(np.concatenate(by_input)[order], starts)
        return float(-found.mean()), grads, h

    def train(self, codes: np.ndarray, least_steps: int = 200, rate: float = 0.004) -> None:
        """Fit to a stream of codes in which every text is followed by END, with Adam.

        Passes over the whole stream are repeated until ``least_steps`` windows are done."""
        wanted = min(max(len(codes) // (WINDOW * STEPS), STREAMS[0]), STREAMS[1])
        length = max(1, len(codes) // wanted)
        streams = min(wanted, len(codes) // length)
        if not streams:
            return
        codes = np.concatenate([[END], codes])
        rows = codes[np.arange(streams) * length + np.arange(length + 1)[:, None]]
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        done = 0
        while done < least_steps:
            h = np.zeros((streams, self.weights["state"].shape[0]), dtype=np.float32)
            for at in range(0, length, WINDOW):
                end = min(at + WINDOW, length)
                _, grads, h = self.window(h, rows[at:end], rows[at + 1 : end + 1])
                done += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    size = rate * np.sqrt(1 - 0.99**done) / (1 - 0.9**done)
                    self.weights[k] -= np.float32(size) * mean[k] / (np.sqrt(square[k]) + np.float32(1e-8))

    def score(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-likelihood of the codes of each text; text i is ``codes[bounds[i]:bounds[i + 1]]``."""
        lengths, total = np.diff(bounds), np.zeros(len(bounds) - 1)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(order), TOGETHER):
            group = order[start : start + TOGETHER]
            h = np.zeros((len(group), self.weights["state"].shape[0]), dtype=np.float32)
            previous = np.full(len(group), END)
            for at in range(0, lengths[group[0]], WINDOW):
                states, targets, owners = [], [], []
                for t in range(at, min(at + WINDOW, lengths[group[0]])):
                    group = group[: np.searchsorted(-lengths[group], -t, "left")]  # texts longer than t come first
                    h, _ = self.step(h[: len(group)], previous[: len(group)])
                    targets.append(codes[bounds[group] + t])
                    previous = targets[-1] // self.places
                    states.append(h)
                    owners.append(group)
                found = self.log_probabilities(np.concatenate(states), np.concatenate(targets))
                total += np.bincount(np.concatenate(owners), found, minlength=len(total))
        return total


@dataclass
class Vocabulary:
    """Words with a class or a place of their own, and their codes."""

    named: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, frequent: pa.Array) -> Vocabulary:
        """The first OWN words get a class each, later ones the free places of their classes."""
        shared = _ending_classes(frequent[OWN:])
        places = pd.Series(shared).groupby(shared).cumcount().to_numpy() + 1
        fits = places < PLACES
        own = np.arange(1, min(OWN, len(frequent)) + 1) * PLACES
        named = pa.concat_arrays([frequent[:OWN], frequent[OWN:].filter(pa.array(fits, pa.bool_()))])
        return cls(named, np.concatenate([own, (shared * PLACES + places)[fits]]).astype(np.int64))

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Code of each word, and whether the code stands for this word alone."""
        found = pc.fill_null(pc.index_in(words, self.named), -1).to_numpy()
        codes = _ending_classes(words) * PLACES
        codes[found >= 0] = self.codes[found[found >= 0]]
        return codes, found >= 0


def _ending_classes(words: pa.Array) -> np.ndarray:
    """Class shared by words with the same last letters."""
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    endings = pc.utf8_slice_codeunits(words, -3, 1 << 30).dictionary_encode()
    shared = np.array([zlib.crc32(e.encode()) % (CLASSES - OWN - 1) for e in endings.dictionary.to_pylist()], dtype=np.int64)
    return shared[endings.indices.to_numpy()] + OWN + 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                words = split(texts)
                n = np.bincount(words.codes, minlength=len(words.vocabulary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words.vocabulary.cast(pa.string()), pa.array(n)], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """A trained model: the recurrent unit, counts of frequent words, and the counted mass of each code."""

    gru: Gru
    vocabulary: Vocabulary
    frequent: pa.Array
    counts: np.ndarray
    mass: np.ndarray
    table: DataFrame  # (word, n) of all training words
    tokens: int  # training tokens, end tokens included
    distinct: int


def fit(docs: DataFrame, train_share: float = 1.0, least_tokens: int = 3_000_000) -> Model:
    """Train on ``docs`` (doc_id, text).

    Counts cover every text, and the recurrent unit learns from every text.  A caller
    who wants a quick trial can set a smaller ``train_share`` of documents, chosen by the
    hash of their ids; it is raised where it would hold fewer than ``least_tokens``."""
    table = stage(word_counts(docs), "word-counts")
    totals = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_docs = docs.count()
    top = table.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = top.column("word").combine_chunks().cast(pa.large_string())
    vocabulary = Vocabulary.of(frequent)

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * PLACES)
        for batch in batches:
            codes, _ = vocabulary.encode(batch.column(0).cast(pa.large_string()))
            total += np.bincount(codes, batch.column(1).to_numpy() + SMOOTHING, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["code", "mass"])

    by_code = table.mapInArrow(masses, "code long, mass double").groupBy("code").agg(F.sum("mass").alias("mass")).collect()
    mass = np.full(CLASSES * PLACES, SMOOTHING)  # what unseen words of a class share
    for row in by_code:
        mass[row["code"]] += row["mass"]
    gru = Gru()
    gru.start_from(np.where(np.arange(len(mass)) == END, n_docs, mass))
    tokens = totals[0] + n_docs
    share = min(1.0, max(train_share, least_tokens / max(tokens, 1)))
    if share < 1:
        docs = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < 1_000_000 * share)
    _learn(gru, docs, vocabulary, tokens * share)
    return Model(gru, vocabulary, frequent, top.column("n").to_numpy(), mass, table, tokens, totals[1] + (n_docs > 0))


def _learn(gru: Gru, docs: DataFrame, vocabulary: Vocabulary, tokens: float) -> None:
    """Train ``gru`` on about ``tokens`` tokens of ``docs`` in Spark tasks; only averaged weights reach the driver."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(0)):
                words = split(texts)
                codes, bounds = _with_ends(vocabulary.encode(words.vocabulary)[0][words.codes], words.bounds)
                texts = (codes[a:b].astype(np.uint16) for a, b in zip(bounds[:-1], bounds[1:]))
                pieces = [t[at : at + PIECE].tobytes() for t in texts for at in range(0, len(t), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["codes"])

    encoded = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(encode, "codes binary")
    pieces = stage(encoded.withColumn("piece", F.monotonically_increasing_id()), "word-codes")
    learners = max(1, math.ceil(tokens / (ROUNDS * LEARNER_TOKENS)))
    turn = F.pmod(F.xxhash64("piece"), F.lit(learners * ROUNDS)).cast("int")
    names, shapes = list(gru.weights), [w.shape for w in gru.weights.values()]
    schema = "weights binary, tokens double"

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, read = 0.0, 0.0
        for batch in batches:
            for row in batch.to_pylist():
                total = total + np.frombuffer(row["weights"], dtype=np.float32) * row["tokens"]
                read += row["tokens"]
        if read:
            yield pa.RecordBatch.from_pylist([{"weights": (total / read).astype(np.float32).tobytes(), "tokens": read}])

    for number in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], rate: float = 0.004 / 2**number) -> Iterator[pa.RecordBatch]:
            read = [np.frombuffer(c, dtype=np.uint16) for batch in batches for c in batch.column(0).to_pylist()]
            if read:
                codes = np.concatenate(read).astype(np.int64)
                gru.train(codes, rate=rate)
                weights = np.concatenate([w.ravel() for w in gru.weights.values()])
                yield pa.RecordBatch.from_pylist([{"weights": weights.tobytes(), "tokens": float(len(codes))}])

        dealt = pieces.where(turn % ROUNDS == number).repartitionById(learners, F.floor(turn / ROUNDS).cast("int")).select("codes")
        found, left = dealt.mapInArrow(learn, schema), learners
        while left > 1:
            left = -(-left // FAN_IN)
            found = found.repartition(left).mapInArrow(average, schema)
        for row in found.collect():  # one row, or none without text
            parts = np.split(np.frombuffer(row["weights"], dtype=np.float32), np.cumsum([np.prod(s) for s in shapes])[:-1])
            gru.weights = {k: w.reshape(s).copy() for k, w, s in zip(names, parts, shapes)}


def _with_ends(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same codes with END after each text."""
    return np.insert(codes, bounds[1:], END), bounds + np.arange(len(bounds))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row of ``docs``.

    score is the log10 probability of the text; base_score is the same under
    smoothed word frequencies alone, without classes or context."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.gru, model.vocabulary, model.frequent, model.counts, model.mass))
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known")]
        + [T.StructField(c, T.DoubleType()) for c in ("counted", "context")]
        + [T.StructField("rare", T.ArrayType(T.StringType()))]
    )

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gru, vocabulary, frequent, counts, mass = shared.value
        for batch in batches:
            done = 0
            for texts in chunks(batch.column(1)):
                words = split(texts)
                known = pc.fill_null(pc.index_in(words.vocabulary, frequent), -1).to_numpy()
                logs = np.where(known >= 0, np.log10(np.append(counts, 1)[known] + SMOOTHING), 0.0)
                codes, named = vocabulary.encode(words.vocabulary)
                within = np.where(named, logs, np.log10(mass)[codes])  # a word with a place of its own needs no counts
                owners = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
                total = lambda values: np.bincount(owners, values, minlength=len(texts))
                rare = known[words.codes] < 0
                context = gru.score(*_with_ends(codes[words.codes], words.bounds)) / np.log(10) - total(within[words.codes])
                offsets = np.concatenate([[0], np.cumsum(total(rare))]).astype(np.int32)
                columns = [
                    batch.column(0)[done : done + len(texts)],
                    pa.array(np.diff(words.bounds) + 1),
                    pa.array(total(~rare).astype(np.int64)),
                    pa.array(total(logs[words.codes])),
                    pa.array(context),
                    pa.ListArray.from_arrays(offsets, words.vocabulary.take(pa.array(words.codes[rare])).cast(pa.string())),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
                done += len(texts)

    read = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(evaluate, schema)
    rows = stage(read.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    n = F.coalesce("n", F.lit(0))
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.table, "word", "left").groupBy("row")
    rare = rare.agg(F.sum(F.log10(n + SMOOTHING)).alias("rare_counted"), F.count_if(n > 0).alias("rare_known"))
    ends = model.tokens - model.table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    whole = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        (counted + float(np.log10(ends + SMOOTHING)) - F.col("n_tokens") * whole).alias("base_score"),
        (counted + F.col("context")).alias("score"),
    )
