"""Exact duplicates: rows whose whole texts are equal, found without trusting a digest and without a hot task.

Copies are combined where they are read, then by digest and salt, and the winners of the salts once more. Texts are
compared whole each time. Only digests with a large share of the rows are salted, so a text crosses the
network once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.sources.warehouse import durable

#: A digest is hot with more than one in so many rows. So at most as many digests are hot, and their list is small.
HOT_SHARE = 10_000
#: Groups that a hot digest's copies are combined in first.
SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)`` for every row of ``docs``.

    Rows with equal texts form a group, and that with the largest id stays (``keep_id``). NULL counts as an
    empty text. Texts must be identical to the last byte; nothing is normalised. Ids should be unique: repeated
    rows count in ``group_size``, and all rows with the id that stays are ``kept``. A NULL id stays only in a
    group without other ids. ``digest`` only deals the work out: texts that share one are told apart.
    """
    text_column = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), text_column.alias("text"))
    digests = durable(rows.select("doc_id", digest(F.col("text")).alias("digest")))
    total = digests.count()
    hot = durable(digests.groupBy("digest").count().where(F.col("count") > total / HOT_SHARE)
                  .select("digest", F.lit(True).alias("hot")))

    # The part that a row is read in is its salt: copies within it are combined before they are sent.
    salt = F.when(F.col("hot"), F.spark_partition_id() % SALTS).otherwise(-1)
    salted = (rows.withColumn("digest", digest(F.col("text"))).join(F.broadcast(hot), "digest", "left").withColumn("salt", salt)
              .groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    winners = (salted.where("salt >= 0").groupBy("digest", "text")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    winners = winners.unionByName(salted.where("salt < 0").drop("salt"))

    # How many different texts a digest has shows whether it stands for one of them.
    groups = durable(winners.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")))
    single, shared = groups.where("texts = 1").drop("texts"), groups.where("texts > 1").select("digest")
    is_hot = F.broadcast(hot.select("digest"))
    found = (digests.join(is_hot, "digest", "left_anti").join(single, "digest")
             .unionByName(digests.join(is_hot, "digest", "left_semi").join(F.broadcast(single.join(is_hot, "digest", "left_semi")), "digest")))
    if not shared.isEmpty():
        own = rows.withColumn("digest", digest(F.col("text"))).join(shared, "digest", "left_semi")
        found = found.unionByName(own.join(winners, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
