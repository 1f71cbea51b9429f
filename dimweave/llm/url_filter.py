"""URL filter: host and path rules first, then two character models of accepted and rejected URLs.

The models are smoothed variable-order Markov models: the chance of a character is taken after the
longest context seen, smoothed by all shorter ones. A URL that no rule fits is judged by the
difference of its log-likelihoods divided by its length, against a threshold calibrated on URLs
that the counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.llm.text import utf8_values
from dimweave.sources.warehouse import durable

#: Characters of context at most.
ORDER = 5
#: Bits of a run for each of its bytes: 256 bytes and the start of the URL.
BITS = 9
#: URLs whose runs a task holds at a time.
URLS = 2000
#: The kinds of URLs that are counted.
KINDS = ("accepted", "rejected")
#: Runs whose weights every task holds, most frequent first. Any other run is less than one in so many
#: of all runs, so no task of the join with the other weights gets many rows of one run.
COMMON = 1 << 16
#: Parts of a weight's whole number for 1.
UNIT = float(1 << 32)
#: Weight of the shorter contexts' estimate, in characters seen.
SMOOTHING = 2.0
#: One in so many labelled URLs calibrates the threshold and is not counted.
CALIBRATION = 5
#: Scores are calibrated in steps of 1 / STEPS, from -LIMIT to LIMIT.
STEPS, LIMIT = 200, 5.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://``: the host in lower case (A-Z), and the path; else both empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(F.regexp_extract(rest, r"^[^/]*", 0), upper, upper.lower()), F.regexp_extract(rest, r"(?s)/.*", 0)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and its verdict; NULL if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, found).otherwise(choice)
    return choice


def _runs(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined ``urls``: its URL, and the run of it and the ``ORDER`` bytes before it.

    A run is a number of ``BITS`` for each byte, the last byte lowest; 0 stands for what is before the URL.
    """
    sizes = np.array([len(u) for u in urls], dtype=np.int64)
    owner = np.repeat(np.arange(len(urls)), sizes)
    data = np.frombuffer(b"".join(urls), dtype=np.uint8).astype(np.int64) + 1
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    runs = data.copy()
    for back in range(1, ORDER + 1):
        runs[back:] |= np.where(place[back:] >= back, data[:-back], 0) << (BITS * back)
    return owner, runs


def _last(run: Column, size: int) -> Column:
    """The last ``size`` bytes of a run."""
    return run.bitwiseAND(F.lit((1 << BITS * size) - 1))


def _count_runs(rows: DataFrame) -> DataFrame:
    """``(run, accepted, rejected, asked)``: how often each run of ``rows(url, accepted)`` is in URLs of each kind.

    ``asked`` counts the URLs whose ``accepted`` is NULL.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), URLS):
                part = batch.slice(start, URLS)
                kind = part.column(1).cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)
                owner, runs = _runs(list(utf8_values(part.column(0))))
                found, at = np.unique(runs, return_inverse=True)
                sums = [np.bincount(at[kind[owner] == k], minlength=len(found)) for k in (1, 0, -1)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *sums)], ["run", *KINDS, "asked"])

    counted = rows.select("url", "accepted").mapInArrow(count, "run bigint, accepted bigint, rejected bigint, asked bigint")
    return _summed(counted, F.col("run"))


def _summed(counts: DataFrame, run: Column) -> DataFrame:
    return counts.groupBy(run.alias("run")).agg(*[F.sum(c).alias(c) for c in (*KINDS, "asked")])


@dataclass(frozen=True)
class UrlModel:
    """``counts(run, accepted, rejected, asked)`` of all runs seen, and the threshold."""

    counts: DataFrame
    threshold: float = 0.0


def _pair_chances(counts: DataFrame) -> DataFrame:
    """``(pair, accepted_chance, rejected_chance)``: of each byte after each other byte, or at the start.

    There are no more pairs than bytes allow, whatever was counted, so the driver works them out.
    """
    size = 1 << BITS
    pairs = _summed(counts, _last(F.col("run"), 2)).toArrow()
    chances = []
    for kind in KINDS:
        seen = np.zeros(size * size)
        seen[pairs.column("run").to_numpy()] = pairs.column(kind).to_numpy()
        seen = seen.reshape(size, size)
        single = (seen.sum(axis=0) + SMOOTHING / 256) / (seen.sum() + SMOOTHING)
        chances.append(((seen + SMOOTHING * single) / (seen.sum(axis=1, keepdims=True) + SMOOTHING))[:257, 1:257].ravel())
    pair = (np.arange(257)[:, None] * size + np.arange(1, 257)).ravel()
    return counts.sparkSession.createDataFrame(pa.table([pair, *chances], ["pair", *[f"{kind}_chance" for kind in KINDS]]))


def _weights(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """``(run, asked, weight)`` for every run of ``asked``: what its last byte adds to a URL's score.

    Every different run is one row here, however many URLs hold it. Many of them share a context of two
    bytes, but there are few such contexts, so their totals are broadcast. Weights are whole numbers, so
    that a URL's sum does not depend on the order of its rows.
    """
    run = F.col("run")
    context = _last(F.shiftright(run, BITS), 2)
    totals = _summed(counts, context).select(run.alias("context"), *[F.col(kind).alias(f"{kind}_total") for kind in KINDS])
    rows = _summed(asked.unionByName(counts), run).withColumns({"pair": _last(run, 2), "context": context})
    rows = (rows.join(F.broadcast(_pair_chances(counts)), "pair").join(F.broadcast(totals), "context", "left")
            .fillna(0, [f"{kind}_total" for kind in KINDS]))
    for order in range(2, ORDER + 1):
        windows = {"seen": Window.partitionBy(_last(run, order + 1))}
        if order > 2:
            windows["total"] = Window.partitionBy(_last(F.shiftright(run, BITS), order))
        rows = rows.withColumns({f"{kind}_{role}": F.sum(kind).over(window) for kind in KINDS
                                 for role, window in windows.items()})
        rows = rows.withColumns({f"{kind}_chance": (F.col(f"{kind}_seen") + SMOOTHING * F.col(f"{kind}_chance"))
                                 / (F.col(f"{kind}_total") + SMOOTHING) for kind in KINDS})
    weight = (F.log("accepted_chance") - F.log("rejected_chance")) * UNIT
    return rows.where("asked > 0").select("run", "asked", F.round(weight).cast("long").alias("weight"))


def fit(labelled: DataFrame) -> UrlModel:
    """Learns from all rows of ``labelled(url, accepted)``; rows with a NULL are left out.

    Every run is counted on its own, in a table that grows with the URLs and never leaves the
    executors. Without URLs of both kinds every other URL scores 0.
    """
    rows = labelled.select("url", F.col("accepted").cast("int").alias("accepted")).dropna()
    apart = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0
    counts = durable(_count_runs(rows.where(~apart)))
    if not all(counts.agg(*[F.sum(kind) for kind in KINDS]).first()):
        return UrlModel(counts.limit(0))
    judged = score(rows.where(apart), UrlModel(counts))
    step = F.round(F.greatest(F.least("url_score", F.lit(LIMIT)), F.lit(-LIMIT)) * STEPS).cast("int")
    steps = judged.groupBy(step.alias("step"), "accepted").count().collect()
    return UrlModel(counts, _threshold([tuple(r) for r in steps]))


def _threshold(steps: list[tuple[int, int, int]]) -> float:
    """The score from which accepting URLs gives the best mean accuracy of both kinds."""
    size = int(LIMIT * STEPS)
    found = np.zeros((2, 2 * size + 2))
    for step, accepted, count in steps:
        found[accepted, step + size] += count
    if not found.sum(axis=1).all():
        return 0.0
    shares = found / found.sum(axis=1, keepdims=True)
    below = np.cumsum(shares, axis=1) - shares
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[len(best) // 2] - size - 0.5) / STEPS)


def _common_weights(weights: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ``COMMON`` most frequent runs in order, and their weights; a number above all runs ends them."""
    found = weights.orderBy(F.desc("asked"), "run").limit(COMMON).toArrow()
    runs = np.append(found.column("run").to_numpy(), np.iinfo(np.int64).max)
    order = np.argsort(runs)
    return runs[order], np.append(found.column("weight").to_numpy(), 0)[order]


def score(rows: DataFrame, model: UrlModel, url: str = "url", into: str = "url_score") -> DataFrame:
    """``rows`` and the double ``into``, which replaces a column of that name; NULL and empty give 0.

    It is the difference of the log-likelihoods by byte, above 0 for URLs like the accepted. Each
    different URL is scored once: its common runs where it is read, the others by a join with their weights.
    """
    kept = rows.drop(into)
    urls = durable(kept.select(F.col(url).alias("url")).where("url <> ''").distinct()
                   .withColumn("id", F.monotonically_increasing_id()))
    asked = _count_runs(urls.withColumn("accepted", F.lit(None).cast("int")))
    weights = durable(_weights(asked, model.counts))
    common = rows.sparkSession.sparkContext.broadcast(_common_weights(weights))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, worth = common.value
        for batch in batches:
            for start in range(0, len(batch), URLS):
                part = batch.slice(start, URLS)
                owner, runs = _runs(list(utf8_values(part.column(0))))
                at = np.searchsorted(known, runs)
                other = known[at] != runs
                sums = np.add.reduceat(np.where(other, 0, worth[at]), np.flatnonzero(np.diff(owner, prepend=-1)))
                ends = np.cumsum(np.bincount(owner[other], minlength=len(part)))
                others = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(runs[other]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sums), others], ["url", "id", "weight", "others"])

    parts = durable(urls.mapInArrow(split, "url string, id bigint, weight bigint, others array<bigint>"))
    others = (parts.select("id", F.explode("others").alias("run")).join(weights.select("run", "weight"), "run")
              .groupBy("id").agg(F.sum("weight").alias("more")))
    total = F.col("weight") + F.coalesce("more", F.lit(0))
    scores = parts.join(others, "id", "left").select(F.col("url").alias("\0url"),
                                                     (total / UNIT / F.octet_length("url")).alias("\0score"))
    return (kept.join(scores, kept[url] == scores["\0url"], "left")
            .select(kept["*"], F.coalesce(scores["\0score"], F.lit(0.0)).alias(into)))


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, url_score``, which replace columns of those names.

    The URLs that a rule fits teach the models which URLs are accepted; the models judge the rest.
    A NULL URL has an empty host and path, fits no rule and scores 0.
    """
    added = ("host", "path", "rule", "verdict", "url_score")
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*[c for c in pages.columns if c not in added or c == url]).alias("row"),
                        F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    model = fit(rows.where("fit IS NOT NULL").select("url", (F.col("fit.verdict") == "allow").alias("accepted")))
    own = F.when(F.col("url_score") >= model.threshold, "allow").otherwise("block")
    return score(rows, model).select("row.*", "host", "path", F.col("fit.rule").alias("rule"),
                                     F.coalesce("fit.verdict", own).alias("verdict"), "url_score")
