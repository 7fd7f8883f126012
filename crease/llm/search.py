"""Exact top-k search by inner product with block-at-a-time pruning.

A vector is a list of integer term weights, one for each dimension.  Vectors are
dealt into segments.  In a segment they are ordered so that similar ones are
neighbours and cut into blocks, ranges of that order.  A block keeps its vectors
as a forward index, and the largest and smallest weight of each term.

For a query, the sum over terms of the best that a block's weights can give
bounds every score in the block.  Blocks are scored in order of falling bounds
until the next bound is below the k-th best score so far.  A bounded sample of
vectors gives each query a first k-th score, which already rules out most blocks.

Queries are dealt into chunks, and each task takes one segment and one chunk, so
its size does not grow with the data.  Vectors that are null or have null or
non-finite components take no part.  Missing dimensions count as 0.  Ties go to
the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.common import bounded_sample, stage

SEGMENT = 8192  # vectors in a segment
CHUNK = 2048  # queries in a chunk
BLOCK = 128  # vectors in a block
SAMPLE = 2048  # vectors that give first thresholds
_EXACT = 2.0**53  # below this, sums of doubles are exact integers


def quantized(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, weights): each component times ``scale``, rounded down."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(vector_col).isNotNull() & whole).select(F.col(id_col).alias("id"), weights.alias("weights"))


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows padded with zeros to ``width``, as doubles if all their inner products are exact in them."""
    out = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out.astype(float) if float(np.abs(out).max(initial=0)) ** 2 * max(width, 1) < _EXACT / 4 else out


class Blocks:
    """Forward indexes and term bounds of the blocks of one segment."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        landmarks = weights[np.argsort(ids)[:: max(1, len(ids) // 32)]]
        nearest = np.argmax(weights @ landmarks.T, axis=1)
        order = np.lexsort((ids, nearest))
        self.ids, self.weights = ids[order], weights[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.largest = np.maximum.reduceat(self.weights, self.starts, axis=0)
        self.smallest = np.minimum.reduceat(self.weights, self.starts, axis=0)

    def search(self, own_id: int, query: np.ndarray, k: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the vectors that can be among the query's ``k`` best, its own left out."""
        bounds = self.largest @ np.maximum(query, 0) + self.smallest @ np.minimum(query, 0)
        ids, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.weights.dtype)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] < threshold:
                break
            part = slice(self.starts[b], self.starts[b] + BLOCK)
            found = self.weights[part] @ query
            good = (found >= threshold) & (self.ids[part] != own_id)
            if good.any():
                ids, scores = np.concatenate([ids, self.ids[part][good]]), np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    threshold = max(threshold, scores[-1])
        return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` vectors with the largest inner product with each query.

    Both tables have (id, weights).  A query never finds the vector with its own id."""
    vectors = stage(vectors, "search-vectors")
    sample = bounded_sample(vectors, "id", SAMPLE).toPandas()

    def with_threshold(batches):
        width = sample["weights"].map(len).max() if len(sample) else 0
        for batch in batches:
            size = max(width, batch["weights"].map(len).max() if len(batch) else 0)
            scores = (matrix(batch["weights"], size) @ matrix(sample["weights"], size).T).astype(float)
            scores[batch["id"].to_numpy()[:, None] == sample["id"].to_numpy()[None, :]] = -np.inf
            kth = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(batch), -np.inf)
            yield batch.assign(threshold=kth)

    asked = stage(queries.mapInPandas(with_threshold, "id long, weights array<long>, threshold double"), "search-queries")
    segments, chunks = (max(1, -(-df.count() // size)) for df, size in ((vectors, SEGMENT), (asked, CHUNK)))
    every_chunk, every_segment = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (chunks, segments))
    dealt = vectors.select("*", F.pmod(F.xxhash64("id"), F.lit(segments)).cast("int").alias("segment"), every_chunk.alias("chunk"))
    sent = asked.select("*", every_segment.alias("segment"), F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"))

    def search(documents: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(documents) and len(asked):
            width = max(documents["weights"].map(len).max(), asked["weights"].map(len).max())
            index = Blocks(documents["id"].to_numpy(), matrix(documents["weights"], width))
            for own_id, query, threshold in zip(asked["id"], matrix(asked["weights"], width), asked["threshold"]):
                ids, scores = index.search(own_id, query, k, threshold)
                found.append(pd.DataFrame({"query_id": own_id, "id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    keys = ["segment", "chunk"]
    local = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
