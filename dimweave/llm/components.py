"""Connected components of a link table, in Spark from end to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.sources.warehouse import durable


def local_forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``left[i]``-``right[i]`` reduced to one link from each node to its group's smallest.

    Used inside tasks, so that a dense group leaves the task as a star and never as all its pairs.
    """
    if not len(left):
        return left, right
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of longs to ``(node, component)``: each linked node and its group's smallest.

    Alternates two steps until nothing changes: every node sends its larger neighbours to its
    smallest neighbour, then its smaller ones. Each step is an aggregation (partial sums before
    the shuffle) and a join that adaptive execution may split, so a node with very many links
    does not land in one task. Each round is written to shared storage, which also ends its
    lineage. Repeated and self links are harmless; an empty table gives an empty result.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = durable(pairs.distinct())
    while not _only_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(smallest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = durable(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _only_stars(pairs: DataFrame) -> bool:
    """Whether every linked node has one link, to a node that has no smaller neighbour itself."""
    centres = pairs.select(F.col("b").alias("a"), F.lit(0).alias("links")).distinct()
    links = pairs.select("a", F.lit(1).alias("links")).unionByName(centres)
    return links.groupBy("a").agg(F.count("*").alias("roles")).where("roles > 1").isEmpty()
