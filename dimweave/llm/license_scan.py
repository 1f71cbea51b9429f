"""License notices in text, also misspelled ones.

A notice that occurs in whole words with at most ``k`` edits holds one of ``k + 1`` pieces of it unchanged
(pigeonhole). One pass finds all pieces; around each, bounded-error matching verifies the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.llm.text import extended, utf8_values, words


@dataclass(frozen=True)
class Notice:
    """A notice in lower case, its words separated by single spaces, and the edits it may have."""

    label: str
    text: str
    edits: int = 0


#: Looked for word by word.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)
#: Looked for with about one edit in ten characters.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", 4),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", 4),
    Notice("cc-by", "licensed under a creative commons attribution", 4),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("reserved", "all rights reserved", 1),
)
RESULT = "notices"
RESULT_TYPE = ("struct<n_words:bigint,"
               "found:array<struct<label:string,start:bigint,end:bigint,edits:int,similarity:double,exact:boolean>>>")
_FOUND = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32()),
                    ("similarity", pa.float64()), ("exact", pa.bool_())])
_RESULT = pa.struct([("n_words", pa.int64()), ("found", pa.list_(_FOUND))])


class Scanner:
    """Finds ``notices`` in lines of words."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices, self.patterns = notices, []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, notice in enumerate(notices):
            text = notice.text if notice.edits else f" {notice.text} "
            cuts = [len(text) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(text[a:b], []).append((n, a))
            self.patterns.append(regex.compile(f"(?b)(?<= )(?:{regex.escape(text)}){{e<={notice.edits}}}(?= )"))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def scan(self, found: list[bytes]) -> list[dict]:
        """The notices in a text's words: label, words ``[start, end)``, edits and similarity."""
        line = f" {b' '.join(found).decode()} "
        out, done = [], [0] * len(self.notices)
        for last, (size, uses) in self.automaton.iter(line):
            for n, offset in uses:
                notice, start = self.notices[n], last + 1 - size - offset
                if not notice.edits:
                    out.append((notice, start + 1, start + 1 + len(notice.text), 0))
                elif start + notice.edits >= done[n]:
                    low = max(0, done[n], start - notice.edits)
                    match = self.patterns[n].search(line, low, start + len(notice.text) + notice.edits + 1)
                    if match:
                        done[n] = match.end()
                        out.append((notice, *match.span(), sum(match.fuzzy_counts)))
        if not out:
            return []
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), dtype="<u4") == 32)
        return [{"label": notice.label, "start": (first := int(np.searchsorted(spaces, start, "right")) - 1),
                 "end": first + len(line[start:end].split()), "edits": edits,
                 "similarity": 1 - edits / len(notice.text), "exact": not notice.edits}
                for notice, start, end, edits in out]


@lru_cache(maxsize=4)
def _scanner(notices: tuple[Notice, ...]) -> Scanner:
    return Scanner(notices)


def find_notices(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """``docs`` and a column ``notices`` of ``n_words`` and the notices ``found``.

    Words are lower-cased (A-Z) runs of ASCII letters and digits and non-ASCII characters. Every
    place counts; a place can belong to several notices. ``exact`` tells word-by-word phrases from
    notices that may have edits. NULL and empty texts have no words. A column of ``docs`` that is
    called ``notices`` is replaced.
    """
    rows = docs.drop(RESULT)
    position = rows.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(notices)
        for batch in batches:
            found = map(words, utf8_values(batch.column(position)))
            results = [{"n_words": len(f), "found": scanner.scan(f)} for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(results, _RESULT)], [*batch.schema.names, RESULT])

    return rows.mapInArrow(scan, extended(rows.schema, RESULT, RESULT_TYPE))


def summary(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row for each document: its words, its exact phrases and all labels, comma-joined."""
    base = F.filter(f"{RESULT}.found", lambda n: n["exact"])

    def labels(notices) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform(base, lambda n: n["start"])
    best = F.array_max(F.transform(f"{RESULT}.found", lambda n: n["similarity"]))
    return found.select(F.col(doc_id), F.col(f"{RESULT}.n_words").alias("n_words"),
                        F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col(f"{RESULT}.found")).alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"))
