"""Spelling variants: words that differ by one inserted, deleted or replaced character, grouped by their usual form.

Every word's edits are tried against Bloom filters of the whole vocabulary, one for each word length, which
all tasks hold. Only edits that a filter lets through are shuffled, to an exact join with the vocabulary that
removes the false ones. The filters are blocked: all bits of a word lie in one block of 64 bytes, and a
letter's part in a word's hash can be taken out and put back, so an edit costs no new hashing of the word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.sources.warehouse import durable

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that share a block of 512 bits, on average.
BLOCK_WORDS = 16
LANES = 8
#: Blocks that all tasks hold at a time (64 MB). Larger vocabularies are tried in several passes.
PASS_BLOCKS = 1 << 20
#: Characters of words whose edits are tried at a time in a task.
CHUNK = 1 << 17


def words_of(docs: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """``docs`` without the text, one row for each run of at least ``least`` letters in it: ``word``, with A-Z lower-cased.

    A column of that name is replaced. NULL and empty texts have no words.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: the different words long and frequent enough, and how often each occurs."""
    long_enough = words.where(F.length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, different for different ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_parts(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """What a letter at a place adds to its word's hash; a word's hash is the XOR of its letters' parts."""
    return _mixed((places.astype(np.uint64) << np.uint64(32)) + codes.astype(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class Shards:
    """Where the filter of each word length lies in one row of blocks."""

    first: dict[int, int]
    blocks: dict[int, int]
    total: int

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        place = ((hashes >> np.uint64(32)) * np.uint64(self.blocks[length])) >> np.uint64(32)
        return place.astype(np.int64) + self.first[length]


def shards(words: DataFrame) -> Shards:
    """A filter for each length, in proportion to its words; the driver reads one row for each length."""
    first, blocks, total = {}, {}, 0
    for length, count in sorted(words.groupBy(F.length("word")).count().collect()):
        first[length], blocks[length] = total, -(-count // BLOCK_WORDS)
        total += blocks[length]
    return Shards(first, blocks, total)


def lane_bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    """The bit that a word sets in one of the eight 64-bit lanes of its block."""
    return np.uint64(1) << ((hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(16 + 6 * lane)) & np.uint64(63))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``words`` and code points of words of equal length, a bounded number of characters at a time."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[group[0]]) if len(group) else 0
        step = max(1, CHUNK // max(1, length))
        for start in range(0, len(group) if length else 0, step):
            part = group[start:start + step]
            codes = np.frombuffer("".join([texts[i] for i in part]).encode("utf-32-le"), np.uint32)
            yield part, codes.reshape(len(part), length)


def filter_blocks(words: DataFrame, placed: Shards, low: int, high: int) -> np.ndarray:
    """The blocks from ``low`` to ``high`` of the filters; Spark combines the words' bits, the driver gets the blocks."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in by_length(batch.column(0)):
                hashes = np.bitwise_xor.reduce(letter_parts(codes, np.arange(codes.shape[1])), axis=1)
                block = placed.block(hashes, codes.shape[1])
                inside = (block >= low) & (block < high)
                lanes = [lane_bits(hashes[inside], lane).view(np.int64) for lane in range(LANES)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (block[inside], *lanes)], ["block", *names])

    names = [f"lane{lane}" for lane in range(LANES)]
    rows = words.select("word").mapInArrow(bits, "block bigint, " + ", ".join(f"{n} bigint" for n in names))
    found = rows.groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names]).toArrow()
    blocks = np.zeros((high - low, LANES), np.uint64)
    place = found.column("block").to_numpy() - low
    for lane, name in enumerate(names):
        blocks[place, lane] = found.column(name).to_numpy().view(np.uint64)
    return blocks


@dataclass(frozen=True)
class Filters:
    """The blocks from ``low`` on of the filters of a vocabulary."""

    placed: Shards
    blocks: np.ndarray
    low: int

    def reach(self, length: int) -> bool:
        """Whether any of these blocks belongs to words of this length."""
        first, count = self.placed.first.get(length, 0), self.placed.blocks.get(length, 0)
        return first < self.low + len(self.blocks) and first + count > self.low and count > 0

    def hits(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Places of the hashes that may be those of words; most others fall out at the first lanes."""
        block = self.placed.block(hashes, length) - self.low
        left = np.flatnonzero((block >= 0) & (block < len(self.blocks)))
        for lane in range(LANES):
            left = left[(self.blocks[block[left], lane] & lane_bits(hashes[left], lane)) != 0]
        return left


def edits(codes: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``codes``, words of one length, and an edit of each that may be a word.

    Edits are deletions and replacements by a smaller letter. Of two words that differ by one character one
    always leads to the other in this way, and in one way only.
    """
    count, length = codes.shape
    places = np.arange(length)
    parts = letter_parts(codes, places)
    whole = np.bitwise_xor.reduce(parts, axis=1)
    if filters.reach(length):
        without = whole[:, None] ^ parts
        for letter in alphabet:
            row, place = np.nonzero(codes > letter)
            found = filters.hits(without[row, place] ^ letter_parts(letter, places)[place], length)
            changed = codes[row[found]]
            changed[np.arange(len(found)), place[found]] = letter
            yield row[found], changed
    if filters.reach(length - 1):
        before = np.bitwise_xor.accumulate(parts, axis=1) ^ parts
        moved = letter_parts(codes, np.maximum(places - 1, 0))
        after = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1] ^ moved
        differs = np.ones(codes.shape, bool)  # deleting either of two equal neighbours gives the same
        differs[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, place = np.nonzero(differs)
        found = filters.hits((before ^ after)[row, place], length - 1)
        left = places[None, :-1] + (places[None, :-1] >= place[found][:, None])
        yield row[found], codes[row[found][:, None], left]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: each two words of a vocabulary that differ by one character, in one order."""
    placed = shards(words)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), np.uint32)
    context = words.sparkSession.sparkContext
    found = None
    for low in range(0, max(placed.total, 1), PASS_BLOCKS):
        high = min(low + PASS_BLOCKS, placed.total)
        filters = context.broadcast(Filters(placed, filter_blocks(words, placed, low, high), low))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, codes in by_length(batch.column(0)):
                    for row, edited in edits(codes, alphabet, filters.value):
                        if len(row):
                            texts = np.ascontiguousarray(edited).view(f"<U{edited.shape[1]}").ravel().tolist()
                            taken = batch.take(pa.array(rows[row]))
                            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(texts, pa.string())], ["word", "n", "near"])

        part = words.select("word", "n").mapInArrow(probe, "word string, n bigint, near string")
        found = part if found is None else found.unionByName(part)
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of a vocabulary ``(word, n)``.

    ``n_near`` counts the words that differ from ``word`` by one inserted, deleted or replaced character. Its
    ``form`` is the most frequent of them (of equal ones the first in code-point order) if that is at least
    ``ratio`` times as frequent as the word, else NULL. ``root`` is the end of the chain of forms, or the word
    itself. ``ratio`` must exceed 1, so that chains end. Each word must occur once. An empty word is
    near no other, and an empty table gives an empty result.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    words = durable(words.select("word", "n"))
    pair, turned = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    both = near_words(words).select(F.inline(F.array(pair, turned)))
    every = both.unionByName(words.withColumns({"near": F.lit(None).cast("string"), "near_n": F.lit(None).cast("bigint")}))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    grouped = every.groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = durable(grouped.select("word", F.when(usual, F.col("best.form")).alias("form"), "n", "n_near",
                                   F.when(usual, -F.col("best.less")).alias("form_n")))

    # Frequencies grow by the ratio at every step, which bounds the length of a chain; each round doubles the steps.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, ratio) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        roots = durable(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
