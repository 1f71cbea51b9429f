"""Benchmark decontamination: documents that contain passages of evaluation texts.

The evaluation texts are cut into windows of consecutive words. Their hash set is broadcast and
every document's own windows are looked up in it, word by word verified, in one pass without a
shuffle. A set larger than ``INDEX_BYTES`` is split into as many blocks, each one pass.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.text import column, extended, unused_name, utf8_values, words
from dimweave.sources.warehouse import durable

#: Bytes of windows that one broadcast holds at most.
INDEX_BYTES = 16 << 20
RESULT = "contamination"
RESULT_TYPE = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowIndex:
    """Windows of evaluation texts by length, found through a hash and verified word by word."""

    def __init__(self, rows: Iterable[tuple[str, str | None]]):
        items: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for window, item in rows:
            items[tuple(window.encode().split())].update([] if item is None else [item])
        self.ids: dict[bytes, int] = {}
        for window in items:
            for word in window:
                self.ids.setdefault(word, len(self.ids) + 1)
        self.factors = np.random.default_rng(0).integers(1, 2**63, 1 + max(map(len, items), default=0), dtype="u8") | 1
        by_length = defaultdict(list)
        for window in items:
            by_length[len(window)].append(window)
        self.tables = []
        for length, windows in by_length.items():
            rows_ = np.array([[self.ids[w] for w in window] for window in windows], dtype="u8")
            keys = self._hash(rows_)
            order = np.argsort(keys, kind="stable")
            self.tables.append((length, keys[order], rows_[order], [sorted(items[windows[i]]) for i in order]))

    def _hash(self, rows: np.ndarray) -> np.ndarray:
        return (rows * self.factors[:rows.shape[1]]).sum(axis=1, dtype="u8")

    def hits(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans ``[start, end)`` covered by windows, merged, and the items they come from."""
        get = self.ids.get
        ids = np.array([get(w, 0) for w in found], dtype="u8")
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        spans, items = [], set()
        for length, keys, rows, owners in self.tables:
            starts = np.flatnonzero(known[length:] - known[:-length] == length) if len(ids) >= length else ()
            for part in range(0, len(starts), 65536):
                at = starts[part:part + 65536]
                own = ids[at[:, None] + np.arange(length)]
                hashes = self._hash(own)
                first, last = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
                for i in np.flatnonzero(last > first):
                    for k in range(first[i], last[i]):
                        if np.array_equal(rows[k], own[i]):
                            spans.append((int(at[i]), int(at[i]) + length))
                            items.update(owners[k])
        return merged(spans), items


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def item_windows(benchmark: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct ``(words, item)``: each run of ``window`` words of an item, or its few words whole."""
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1))):
                found = words(value)
                runs = {b" ".join(found[i:i + window]).decode() for i in range(max(1, len(found) - window + 1))}
                runs = sorted(runs - {""})
                yield pa.RecordBatch.from_arrays([pa.array(runs, pa.string()), pa.array([item] * len(runs), pa.string())],
                                                 ["words", "item"])

    return rows.mapInArrow(cut, "words string, item string").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, into: str = RESULT) -> DataFrame:
    """``docs`` and a column ``into`` of ``n_words``, hit word ``spans`` and their ``items``.

    Words are lower-cased (A-Z) runs of ASCII letters and digits and non-ASCII characters. NULL
    and empty texts have no words and no hits, and so have all documents if ``benchmark`` has no
    words. An item without an id marks words but is not listed. ``spans`` are merged and count
    words from 0, end exclusive; ``items`` are distinct and sorted as text. A column of ``docs``
    that is called ``into`` is replaced; the others stay, and so do repeated rows.
    """
    spark = docs.sparkSession
    windows = durable(item_windows(benchmark, item_id, item_text, window))
    size = windows.agg(F.sum(F.octet_length("words") + 32)).first()[0] or 0
    blocks = 1 + size // INDEX_BYTES
    block = F.pmod(F.xxhash64("words", "item"), F.lit(blocks))
    docs = docs.drop(into)
    position = docs.columns.index(text)
    schema = extended(docs.schema, into, RESULT_TYPE)
    for number in range(blocks):
        index = spark.sparkContext.broadcast(WindowIndex(map(tuple, windows.where(block == number).collect())))
        docs = docs.mapInArrow(_scanner(index, position, into), schema)
        if number + 1 < blocks:
            docs = durable(docs)
    return docs


def _scanner(index, position: int, into: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, names = batch.columns, batch.schema.names
            before = [None] * len(batch)
            if names[-1] == into:
                before, columns, names = columns[-1].to_pylist(), columns[:-1], names[:-1]
            results = []
            for value, last in zip(utf8_values(batch.column(position)), before):
                found = words(value)
                spans, items = index.value.hits(found)
                if last:
                    spans = merged([*spans, *((s["start"], s["end"]) for s in last["spans"])])
                    items.update(last["items"])
                results.append({"n_words": len(found), "spans": [{"start": s, "end": e} for s, e in spans],
                                "items": sorted(items)})
            yield pa.RecordBatch.from_arrays([*columns, pa.array(results, _RESULT)], [*names, into])

    return scan


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from each span's first word to its last."""
    value, out, done = text.encode(), [], 0
    at = [m.span() for m in _WORD.finditer(value)]
    for start, end in spans:
        out.append(value[done:at[start][0]])
        done = at[end - 1][1]
    return b"".join([*out, value[done:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages; columns as before.

    ``remove="documents"`` drops each document with a hit; ``remove="spans"`` keeps them all and
    cuts the passages out of their texts. Texts without a hit stay as they are, NULL included.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    into = unused_name(docs, RESULT)
    found = find_contamination(docs, benchmark, text, item_id, item_text, window, into)
    if remove == "documents":
        return found.where(F.size(f"{into}.spans") == 0).drop(into)

    @F.udf("string")
    def cut(value, spans):
        return cut_passages(value, [(s.start, s.end) for s in spans]) if spans else value

    clean = cut(column(text), f"{into}.spans")
    return found.select(*(clean.alias(c) if c == text else column(c) for c in docs.columns))
