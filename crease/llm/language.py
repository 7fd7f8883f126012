"""Language identification by nearest centroid.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and scaled to
length one.  Each language has several centroids, found by spherical k-means, so
that different kinds of text in one language need not share a mean.  A text gets
the language of the centroid with the largest cosine.

The distance decides on rejection: a text whose cosine to every centroid is
below ``least_cosine`` resembles no known language.  Null texts and texts
without a letter get ``und`` and score 0, and count as rejected.  Equal texts
get equal answers, and ties between languages go to the first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import stage
from crease.llm.words import chunks

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
SIZES = (1, 2, 3)  # bytes in an n-gram
# Bytes as they count in n-grams: letters in lower case, bytes of non-ASCII letters as they are, all else a space.
_FOLDED = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def ngram_counts(text: bytes) -> np.ndarray:
    """Number of n-grams of ``text`` in each hashed dimension."""
    b = _FOLDED[np.frombuffer(text, dtype=np.uint8)]
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    code = np.zeros(len(b), dtype=np.uint32)
    for n in SIZES:
        if len(b) < n:
            break
        code = code[: len(b) - n + 1] * np.uint32(257) + b[n - 1 :] + np.uint32(1)
        total += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - 13), minlength=DIMENSIONS)
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def vector(text: bytes, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vector, with the root of a count as its term frequency."""
    return _unit(np.sqrt(ngram_counts(text)) * idf)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means with far-apart first centroids; gives at most ``k`` unit centroids."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(k, len(vectors)):
        farthest = np.argmin((vectors @ centroids.T).max(axis=1))
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        used = np.unique(nearest)
        centroids = _unit(np.stack([vectors[nearest == c].mean(axis=0) for c in used]))
    return centroids


@dataclass
class Centroids:
    """A fitted model: language of each centroid, the centroids as rows, and the IDF weights."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and cosine of the nearest centroid."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        cosines = self.centroids @ vector(text.encode("utf-8", "replace"), self.idf)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0.0, 1.0))

    def predictor(self) -> Column:
        """Function of a text column giving a struct of language and score."""
        model = self

        @F.arrow_udf("struct<language: string, score: double>")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [model.predict(t) for chunk in chunks(texts) for t in chunk.to_pylist()]
                yield pa.StructArray.from_arrays(
                    [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    ["language", "score"],
                )

        return predict


def fit(labelled: DataFrame, per_language: int = 500, centroids: int = 4) -> Centroids:
    """Fit centroids to ``labelled`` (doc_id, text, lang).

    Each language gives at most ``per_language`` texts, chosen by the hash of
    their ids.  Rows without text or language are left out; a language with one
    text has one centroid."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    # A hashed share of each language holds about twice the ids needed, so no task ranks all ids of a common language.
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    share = F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(1 << 30)) / (1 << 30)
    # One row for each language, of which the model itself holds several vectors.
    likely = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(share * F.col("size") < 2 * per_language)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = likely.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    # At most per_language ids of each language, so the texts need not be shuffled.
    sample = stage(known.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"), "language-sample")

    def document_frequency(rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((ngram_counts(t.encode("utf-8", "replace")) > 0).astype(np.int64) for t in rows["text"])
        return pd.DataFrame({"n": [len(rows)], "seen": [seen.tobytes()]})

    frequencies = sample.groupBy("lang").applyInPandas(document_frequency, "n long, seen binary").collect()
    if not frequencies:
        return Centroids([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS))
    seen = sum(np.frombuffer(r["seen"], dtype=np.int64) for r in frequencies)
    idf = (np.log((1 + sum(r["n"] for r in frequencies)) / (1 + seen)) + 0.1).astype(np.float32)

    def centres(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("doc_id")["text"]
        found = cluster(np.stack([vector(t.encode("utf-8", "replace"), idf) for t in ordered]), centroids)
        return pd.DataFrame({"lang": key[0], "k": range(len(found)), "centroid": [c.astype(np.float32).tobytes() for c in found]})

    fitted = sample.groupBy("lang").applyInPandas(centres, "lang string, k int, centroid binary").collect()
    fitted.sort(key=lambda r: (r["lang"], r["k"]))
    return Centroids([r["lang"] for r in fitted], np.stack([np.frombuffer(r["centroid"], dtype=np.float32) for r in fitted]), idf)


def identify(docs: DataFrame, model: Centroids, least_cosine: float = 0.05, text_col: str = "text") -> DataFrame:
    """``docs`` with language, language_score (cosine, 0 to 1) and is_rejected."""
    found = docs.withColumn("_found", model.predictor()(F.col(text_col)))
    language, score = F.col("_found.language"), F.col("_found.score")
    rejected = (language == UNDETERMINED) | (score < least_cosine)
    return found.withColumns({"language": language, "language_score": score, "is_rejected": rejected}).drop("_found")
