"""Assigning rows to shards by a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring.  A row belongs to the first
virtual node clockwise of its key's hash.  A shard takes no more rows than its
capacity, the mean number of rows rounded up or down; rows beyond it continue
clockwise to the next shard with room.  So shard sizes differ by one row at most,
and most rows keep the shard that plain consistent hashing gives them.

The ring is divided into a fixed number of cells.  The rows of each cell are
counted with a partial aggregate, and the walk along the ring handles cells, not
rows.  Its result, a few ranges of rows for each cell, joins back to the rows.

The hash covers id, size and checksum, so rows with null or repeated ids spread
as well.  Null texts have no bytes and the checksum of an empty text.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crease.llm.common import stage

CELL_BITS = 16


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order."""
    return sorted((xxh64_intdigest(f"{s}/{v}") >> (64 - CELL_BITS), s) for s in range(shards) for v in range(per_shard))


def walk(counts: dict[int, int], shards: int, per_shard: int = 128) -> list[tuple[int, int, int, int, int]]:
    """Divide the rows of each cell among shards.

    Gives (cell, first row, end row, shard, the shard's rows before these)."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    ring = virtual_nodes(shards, per_shard)
    cells = [cell for cell, _ in ring]
    following = list(range(len(ring)))  # next virtual node whose shard has room, shortened as shards fill

    def open_node(i: int) -> int:
        passed = []
        while room[ring[i][1]] == 0:
            passed.append(i)
            i = (following[i] + (following[i] == i)) % len(ring)
        for p in passed:
            following[p] = i
        return i

    taken = [0] * shards
    ranges = []
    for cell in sorted(counts):
        at, node = 0, bisect_left(cells, cell) % len(ring)
        while at < counts[cell]:
            node = open_node(node)
            shard = ring[node][1]
            n = min(room[shard], counts[cell] - at)
            ranges.append((cell, at, at + n, shard, taken[shard]))
            room[shard] -= n
            taken[shard] += n
            at += n
    return ranges


def assign(docs: DataFrame, shards: int, per_shard: int = 128, overhead: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row; slot numbers a shard's rows from 0.

    ``size`` is the text's UTF-8 bytes plus ``overhead``."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    hashed = stage(rows.withColumn("_hash", F.xxhash64("doc_id", "size", "text_crc32")), "shard-keys")
    hashed = hashed.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - CELL_BITS).cast("int"))
    counts = {r["_cell"]: r["count"] for r in hashed.groupBy("_cell").count().collect()}  # 2^CELL_BITS rows at most
    ranges = spark.createDataFrame(walk(counts, shards, per_shard), "_cell int, _first long, _end long, shard int, _before long")
    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_hash", "doc_id")) - 1
    numbered = hashed.withColumn("_place", place.cast("long"))
    # At most one range for each cell and one more for each shard that fills up: bounded by CELL_BITS and shards.
    inside = (numbered["_cell"] == ranges["_cell"]) & (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_end"))
    placed = numbered.join(F.broadcast(ranges), inside)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_place") - F.col("_first")).alias("slot"))
