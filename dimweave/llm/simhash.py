"""Near duplicates by SimHash: word-shingle fingerprints that differ in a few bits.

Fingerprints are split into blocks. Two of them that differ in at most ``distance`` bits agree
on all but ``distance`` blocks at least (pigeonhole), so joining on every choice of ``KEY_BLOCKS``
out of ``distance + KEY_BLOCKS`` blocks finds every close pair; the Hamming distance is then
verified. Exact copies share a fingerprint and are compared once. A key that very many different
fingerprints share is cut into tiles, so that no task gets more than two tiles' rows of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.llm.components import connected_components, local_forest
from dimweave.llm.text import column, extended, unused_name, utf8_values
from dimweave.sources.warehouse import durable, stored

#: Blocks that a key is made of: more make keys more selective, and each fingerprint has more keys.
KEY_BLOCKS = 2
#: Rows of one key that are compared with each other in one piece.
TILE_ROWS = 1024


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, ASCII white space splits words, repeated shingles count each time, and
    a text of fewer words is one shingle. A bit is set if over half the hashes have it.
    """
    found = text.lower().split()
    if not found:
        return 0
    line, ends = b" ".join(found), []
    at = -1
    for word in found:
        at += len(word) + 1
        ends.append(at)
    digest = xxhash.xxh64_intdigest
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(line[s:e], 42) for s, e in zip(starts, ends[shingle - 1:])] or [digest(line, 42)],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        rows = hashes[part:part + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, into: str = "fingerprint") -> DataFrame:
    """``docs`` and a long column ``into``, which replaces a column of that name."""
    rows = docs.drop(into)
    position = rows.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle) for t in utf8_values(batch.column(position))], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, into])

    schema = extended(rows.schema, into, "long")
    return rows.mapInArrow(add, schema)


def block_keys(prints: Column, distance: int, key_blocks: int = KEY_BLOCKS) -> Column:
    """An array of keys, one of which at least is shared by any two prints within ``distance`` bits."""
    count = distance + key_blocks
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, key_blocks)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), prints.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct ``prints(fingerprint)`` within ``distance`` bits.

    Not every close pair has a link of its own; close pairs are always connected through links.
    """
    keyed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), distance)).alias("key"))
    hot = (keyed.groupBy("key").count().where(F.col("count") > TILE_ROWS)
           .select("key", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    # Row r of a hot key belongs to part p and meets every part q in tile (min(p, q), max(p, q)).
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda q: F.least(part, q) * F.col("parts") + F.greatest(part, q)))
    placed = keyed.join(hot, "key", "left").select("fingerprint", F.explode(tiles).alias("tile"), "key")
    placed = placed.select("fingerprint", F.xxhash64("key", "tile").alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(1).to_numpy()])
            values = np.concatenate([values, batch.column(0).to_numpy()])
            if len(keys):
                whole = np.searchsorted(keys, keys[-1])  # the last key may go on in the next batch
                yield from _linked(keys[:whole], values[:whole], distance)
                keys, values = keys[whole:], values[whole:]
        yield from _linked(keys, values, distance)

    return placed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def _linked(keys: np.ndarray, values: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Links between rows of equal keys; ``keys`` are sorted."""
    at, shift = np.arange(len(keys)), 1
    left, right, held = [], [], 0
    while True:
        at = at[:np.searchsorted(at, len(keys) - shift)]
        at = at[keys[at] == keys[at + shift]]
        if not len(at):
            break
        close = at[np.bitwise_count((values[at] ^ values[at + shift]).view("u8")) <= distance]
        left.append(values[close])
        right.append(values[close + shift])
        held += len(close)
        if held > 2_000_000:  # keeps a forest in place of the pairs found so far
            a, b = local_forest(np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], 0
        shift += 1
    if left:
        a, b = local_forest(np.concatenate(left), np.concatenate(right))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """``(fingerprint, component_id, kept)`` of each distinct fingerprint in ``prints(doc_id, fingerprint)``.

    ``component_id`` is the smallest document id of its group; ``kept`` is the one fingerprint
    of the group that stands for it.
    """
    distinct = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first"))
    return grouped.join(first, "component").select(
        "fingerprint", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("kept"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable through fingerprints that
    differ in at most ``distance`` bits. NULL and empty texts have fingerprint 0 and group with
    each other. A NULL id stays NULL and is never the smallest, unless its group has no other.
    Repeated rows each get a row. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = durable(with_fingerprints(rows, "text", shingle).select("doc_id", "fingerprint"))
    return prints.join(_groups(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id.

    All columns are kept as they are, whatever their names. Of rows that repeat both id and
    fingerprint one stays, and so does one row of a group whose ids are all NULL. The rows are
    stored once with their fingerprints, so that no text is read by Python twice.
    """
    into = unused_name(docs, "fingerprint")
    rows = stored(with_fingerprints(docs, text, shingle, into))
    own = rows.select(column(doc_id).alias("doc_id"), F.col(into).alias("fingerprint"))
    kept = _groups(own, distance).where("fingerprint = kept").select("kept", "component_id")
    packed = rows.select(F.col(into).alias("fingerprint"), column(doc_id).alias("doc_id"),
                         F.struct(*map(column, docs.columns)).alias("row"))
    stay = packed.join(kept, (F.col("fingerprint") == F.col("kept")) & F.col("doc_id").eqNullSafe(F.col("component_id")))
    repeat = F.row_number().over(Window.partitionBy("fingerprint", "doc_id").orderBy("fingerprint"))
    return stay.select("row", repeat.alias("repeat")).where("repeat = 1").select("row.*")
