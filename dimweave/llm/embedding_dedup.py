"""Near duplicates among embeddings: all pairs whose cosine reaches a threshold.

Vectors are turned so that their leading dimensions hold most of their length (principal
components; turning changes no cosine). Blocks of vectors are compared tile by tile: first over the
leading dimensions, where the lengths of what is left bound the rest of the product. Only pairs
that can still reach the threshold are finished, in double precision. Blocks keep their size however
many vectors there are; large tables are compared in several passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.components import connected_components, local_forest
from dimweave.sources.warehouse import durable, work_root

#: Vectors that the principal components are taken from at most. They set the speed, not the result.
FIT_ROWS = 10_000
#: Vectors of a block, about; a task compares two blocks.
BLOCK_ROWS = 8192
#: Blocks of a range. A pass compares two ranges, so it copies each of their vectors so many times at most.
RANGE_BLOCKS = 64
#: Vectors of one side of a tile while it is compared.
TILE = 1024


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision from a list column; shorter ones are filled with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)  # first, so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _plain(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes, those along which a bounded sample of ``vectors`` reaches farthest first."""
    some = vectors.select("embedding").limit(FIT_ROWS).toArrow().column(0).combine_chunks()
    rows = unit_rows(_plain(some), width)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, leading: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(i, j)`` with ``a[i] @ b[j] >= least``; both are turned to the principal axes."""
    rest = [np.sqrt(np.maximum(0, (m[:, leading:] ** 2).sum(axis=1))) for m in (a, b)]
    bound = a[:, :leading] @ b[:, :leading].T + np.outer(*rest)
    i, j = np.nonzero(bound >= least - 1e-9)
    keep = [np.einsum("ij,ij->i", a[i[s:s + 65536]], b[j[s:s + 65536]]) >= least for s in range(0, len(i), 65536)]
    good = np.concatenate([np.empty(0, bool), *keep])
    return i[good], j[good]


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other rows whose cosine with it reaches ``threshold``, ``component_id``
    is the smallest id reachable through such links, and ``kept`` marks the row that has that id.
    Vectors that are NULL, empty, all zero or hold a NULL or non-finite number link with nothing,
    and vectors of different lengths do not link. Equal vectors are compared once, together.
    Repeated rows count as others. A NULL id is never the smallest, unless its group has no other.
    """
    rows = rows.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = (rows.where(good).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members"))
               .withColumn("node", F.monotonically_increasing_id()))
    classes = durable(classes)
    total, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    compared = _compare(classes, width, -(-total // BLOCK_ROWS), threshold) if total else None
    result = classes.withColumn("links", F.lit(0)).withColumn("component", F.col("node"))
    if total:
        links = compared.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
        groups = connected_components(compared.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
        result = (classes.join(links, "node", "left").join(groups, "node", "left")
                  .withColumn("links", F.coalesce("links", F.lit(0))).withColumn("component", F.coalesce("component", "node")))
    smallest = result.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = result.join(smallest, "component").select(
        F.col("embedding"), (F.col("links") + F.col("members") - 1).alias("links"), "component_id")
    linked = rows.where(good).join(result, "embedding").select("vec_id", F.col("links").alias("n_links"), "component_id")
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def tiles(classes: DataFrame, blocks: int) -> Iterator[DataFrame]:
    """``classes`` pass by pass, with ``block`` and ``tile``: each two blocks meet in one tile of one pass.

    Neither a tile nor the copies of a pass grow with the table; there are more passes instead.
    """
    placed = classes.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    ranges = [(start, min(start + RANGE_BLOCKS, blocks) - 1) for start in range(0, blocks, RANGE_BLOCKS)]
    block = F.col("block")
    for first, second in combinations_with_replacement(ranges, 2):
        others = F.when(block.between(*first), F.sequence(*map(F.lit, second))).otherwise(F.sequence(*map(F.lit, first)))
        tile = F.transform(others, lambda q: F.least(block, q) * blocks + F.greatest(block, q))
        yield placed.where(block.between(*first) | block.between(*second)).withColumn("tile", F.explode(tile))


def _compare(classes: DataFrame, width: int, blocks: int, threshold: float) -> DataFrame:
    """``(node, links, other)``: rows that each node links with in a tile, and links that connect them.

    Every pass adds its rows to one table on shared storage.
    """
    spark = classes.sparkSession
    axes = spark.sparkContext.broadcast(principal_axes(classes, width))
    path = f"{work_root(spark)}/dimweave/materialized/{uuid.uuid4().hex}"

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, members, block = (table.column(c).to_numpy() for c in ("node", "members", "block"))
        column = _plain(table.column("embedding").combine_chunks())
        sizes = np.diff(column.offsets.to_numpy())
        turned = unit_rows(column, width) @ axes.value
        first = block == block.min()
        sides = (np.flatnonzero(first), np.flatnonzero(~first))
        same = not len(sides[1])
        if same:
            sides = sides[0], sides[0]
        links, left, right = np.zeros(len(node), np.int64), [], []
        for s in range(0, len(sides[0]), TILE):
            for t in range(s if same else 0, len(sides[1]), TILE):
                a, b = sides[0][s:s + TILE], sides[1][t:t + TILE]
                i, j = close_pairs(turned[a], turned[b], max(1, width // 4), threshold)
                i, j = a[i], b[j]
                fit = (sizes[i] == sizes[j]) & ((i < j) | (not same))
                i, j = i[fit], j[fit]
                np.add.at(links, i, members[j])
                np.add.at(links, j, members[i])
                i, j = local_forest(i, j)
                left.append(i)
                right.append(j)
        i, j = local_forest(np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(links)
        nothing = pa.nulls(len(linked), pa.int64())
        return pa.table({"node": pa.chunked_array([node[linked], node[i]]),
                         "links": pa.chunked_array([links[linked], np.zeros(len(i), np.int64)]),
                         "other": pa.chunked_array([nothing, pa.array(node[j])])})

    for placed in tiles(classes.select("node", "members", "embedding"), blocks):
        found = placed.groupBy("tile").applyInArrow(compare, "node bigint, links bigint, other bigint")
        found.write.mode("append").parquet(path)
    return spark.read.schema("node bigint, links bigint, other bigint").parquet(path)
