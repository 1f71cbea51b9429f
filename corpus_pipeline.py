"""Prepares a corpus for training: each stage works on what the stage before it kept.

    from corpus_pipeline import run
    run(spark, "hdfs:///landing/2024-04-01")

The folder holds the tables ``documents``, ``labels`` and ``benchmark`` as Parquet. All stages but
the last return the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimweave.llm import decontaminate, personal_data, queries, sentencepiece_stream, simhash, toxicity
from dimweave.sources.warehouse import work_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less likely toxic than not."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose fingerprints lie close."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words, or the whole, of an evaluation text."""
    return decontaminate.decontaminate(docs, queries.table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    return personal_data.mask_personal_data(docs, length="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ``ids`` of their texts."""
    return sentencepiece_stream.encode(docs, queries.tokenizer_model("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; each result is written before the next reads it."""
    folder = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
