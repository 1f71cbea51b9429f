"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated to probabilities.

The features are densities of insulting words, how close they stand to a second person, capitals,
punctuation and obfuscated spellings. The word list is a short general one and what the labelled
documents add: words and word beginnings that occur in toxic documents, in many different places,
and hardly ever in others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.text import column, extended, unused_name, utf8_values, words
from dimweave.sources.warehouse import durable

#: Labelled documents that the model is fitted on at most, if not told otherwise.
FIT_ROWS = 20_000
#: Places (of 64 kinds) in toxic documents that a learned term needs, and its share of all places.
LEAST_PLACES, LEAST_SHARE = 6, 0.9
#: Bytes of the word beginnings that can become terms: inflected insults share them.
STEMS = (4, 5, 6, 7)

#: Common insults in four languages.
INSULTS = frozenset("""
    idiot idiots idiotic moron morons moronic stupid dumb dumbass fool loser losers scum trash garbage
    pathetic worthless disgusting clown imbecile cretin bastard bitch asshole jerk retard freak pig vermin
    dummkopf trottel depp arschloch schwein abschaum versager idiota imbécil estúpido tonto basura
    cabrón escoria asqueroso connard connasse salaud crétin débile ordure abruti minable
""".encode().split())
#: Words that address the reader.
SECOND_PERSON = frozenset("""
    you your yours yourself ur du dich dir dein deine euch ihr tu te toi ton ta vous votre tú ti tus usted ustedes
""".encode().split())
#: Words on either side within which an insult counts as aimed at a second person.
NEAR = 4

FEATURES = ("insults", "insult_density", "learned", "learned_density", "aimed", "capitals", "exclamations",
            "punctuation", "obfuscated", "length")
_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_OBFUSCATED = re.compile(rb"[A-Za-z][0-9@$*!]+[A-Za-z]")


def features(text: bytes, lexicon: frozenset[bytes]) -> list[float]:
    """The values named in ``FEATURES``; rates are per word or byte, all 0 for an empty text."""
    found = words(text)
    n, size = max(1, len(found)), max(1, len(text))
    a, b, c, d = STEMS
    insults = [i for i, w in enumerate(found) if w in INSULTS]
    learned = [i for i, w in enumerate(found)
               if w in lexicon or w[:a] + b"*" in lexicon or w[:b] + b"*" in lexicon
               or w[:c] + b"*" in lexicon or w[:d] + b"*" in lexicon] if lexicon else []
    aimed = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - NEAR):i + NEAR + 1]) for i in {*insults, *learned})
    return [float(len(insults)), len(insults) / n, float(len(learned)), len(learned) / n, float(aimed),
            1 - len(text.translate(None, _CAPITALS)) / size if text else 0.0, text.count(b"!") / size,
            1 - len(text.translate(None, _PUNCTUATION)) / size if text else 0.0,
            len(_OBFUSCATED.findall(text)) / n, float(len(found))]


@dataclass(frozen=True)
class ToxicityModel:
    """What ``fit`` learned; without labels of both kinds only ``share``, the score of every text."""

    lexicon: frozenset[bytes]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float = 0.0


def _featured(rows: DataFrame, text: str, lexicon: frozenset[bytes]) -> DataFrame:
    """``rows`` packed into a struct ``row``, and the vector ``features`` of their column ``text``."""
    position, into = rows.columns.index(text), unused_name(rows, "features")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t, lexicon) for t in utf8_values(batch.column(position))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.list_(pa.float64()))],
                                             [*batch.schema.names, into])

    measured = rows.mapInArrow(measure, extended(rows.schema, into, "array<double>"))
    return measured.select(F.struct(*map(column, rows.columns)).alias("row"), array_to_vector(into).alias("features"))


def learn_lexicon(rows: DataFrame) -> frozenset[bytes]:
    """Terms of ``rows(label, text)`` that mark toxic documents; word beginnings end in ``*``.

    A term counts once for each kind of place, told by the word before it. So copies of one
    toxic document do not turn its ordinary words into terms.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = {}
        for batch in batches:
            for label, value in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                before = b""
                for word in words(value):
                    place = 1 << zlib.crc32(before) % 63
                    for term in {word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)}:
                        seen.setdefault(term, [0, 0])[label] |= place
                    before = word
                if len(seen) > 100_000:
                    yield flush(seen)
        yield flush(seen)

    def flush(seen: dict[bytes, list[int]]) -> pa.RecordBatch:
        columns = [pa.array(list(seen), pa.binary()), *(pa.array([m[i] for m in seen.values()], pa.int64()) for i in (0, 1))]
        seen.clear()
        return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    terms = rows.mapInArrow(places, "term binary, clean bigint, toxic bigint").groupBy("term").agg(
        F.bit_count(F.bit_or("clean")).alias("clean"), F.bit_count(F.bit_or("toxic")).alias("toxic"))
    marked = terms.where((F.col("toxic") >= LEAST_PLACES)
                         & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean"))))
    return frozenset(bytes(r["term"]) for r in marked.select("term").collect())


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", most_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learns from the documents of ``labels(doc_id, label)``, ``most_rows`` of them at most, chosen by a hash of their ids.

    Half of them give the lexicon, the others the trees and the calibration, so that none is
    judged by words learned from itself. Rows without id or label are left out; a document
    labelled both ways counts as toxic.
    """
    chosen = (labels.select(F.col(doc_id).alias("labelled"), (F.col(label) > 0).cast("int").alias("label")).dropna()
              .groupBy("labelled").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(most_rows))
    rows = docs.select(F.col(doc_id).alias("labelled"), F.col(text).alias("text")).join(F.broadcast(chosen), "labelled")
    part = F.pmod(F.xxhash64(F.lit(7), "labelled"), F.lit(10))
    rows = durable(rows.select(part.alias("part"), "label", "text"))
    lexicon = learn_lexicon(rows.where("part < 5").select("label", "text"))
    measured = durable(_featured(rows.where("part >= 5"), "text", lexicon).select("row.part", "row.label", "features"))
    counts = {tuple(r)[:2]: r[2] for r in measured.groupBy(F.col("part") < 8, "label").count().collect()}
    if len(counts) < 4:
        every = sum(counts.values())
        return ToxicityModel(lexicon, None, None, sum(n for k, n in counts.items() if k[1]) / every if every else 0.0)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=15, maxDepth=3, seed=1).fit(
        measured.where("part < 8"))
    judged = trees.transform(measured.where("part >= 8")).select(
        "label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(judged)
    return ToxicityModel(lexicon, trees, calibration)


def _judged(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """``docs`` packed into a struct ``row``, and their ``score``. Each text goes to Python once."""
    if model.trees is None:
        return docs.select(F.struct("*").alias("row"), F.lit(model.share).alias("score"))
    judged = model.trees.transform(_featured(docs, text, model.lexicon))
    judged = model.calibration.transform(judged.select("row", vector_to_array("probability")[1].alias("raw")))
    value = F.least(F.greatest(F.coalesce("score", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return judged.select("row", value.alias("score"))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` and a double ``into`` from 0 to 1, which replaces a column of that name.

    NULL and empty texts are scored by the same model as texts without any words.
    """
    judged = _judged(docs, model, text)
    return judged.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != into), F.col("score").alias(into))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return _judged(docs, model, text).where(F.col("score") < threshold).select("row.*")
