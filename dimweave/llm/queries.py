"""The operators applied to whole tables of a landing folder, one Parquet table for each name.

Every function takes the session and the folder, reads the tables it names and returns one row
for each row it judges.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm import (
    decontaminate,
    embedding_dedup,
    exact_dedup,
    html_text,
    license_scan,
    personal_data,
    sentencepiece_stream,
    simhash,
    token_files,
    toxicity,
    url_filter,
    whitening,
)
from dimweave.sources.warehouse import work_root

#: Share of documents kept out of every fit: those whose remainder by this number is 0.
HELD_OUT = 5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def digest(parts) -> Column:
    """SHA-256 of an array of texts joined by commas, in lowercase hex."""
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the evaluation texts, and from which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.col("contamination.items")
    return found.select("doc_id", F.col("contamination.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"), digest(items).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = tokenizer_model("piece_bpe_32k.model")
    encoded = sentencepiece_stream.encode(docs, model).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))
    return sentencepiece_stream.decode(encoded, model)


def tokenizer_model(name: str) -> bytes:
    """A file of the folder that the environment variable TOKENIZER_DIR names, read by the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(doc_id) -> Column:
    """Whether a document is kept out of fits, told by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents that are not held out."""
    return toxicity.fit(docs, table(spark, folder, "labels").where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document, counted by kind."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "personal_data")

    def named(spans) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))

    base = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), digest(named(base)).alias("base_sha256"),
                        F.array_join(named(F.col("personal_data")), ",").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


#: Which hosts and paths are allowed or blocked, whatever the models say.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest rule that fits or else by the URL models."""
    judged = url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document, exact and misspelled."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return license_scan.summary(license_scan.find_notices(docs).select("doc_id", license_scan.RESULT))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to Arrow files and reads each document's place and checksum back."""
    target = f"{work_root(spark)}/token_files/{uuid.uuid4().hex}"
    definition = tokenizer_model("byte_bpe_50k.json").decode()
    parts = token_files.write_token_files(table(spark, folder, "documents"), definition, target, end_id=2)
    return token_files.read_documents(parts)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.95)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, of which the newest stays."""
    found = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four leading components of all."""
    found = whitening.whiten(table(spark, folder, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
