"""SentencePiece encoding and decoding by a streaming Viterbi search.

The pieces of a byte-pair model are not chosen by the best sum of scores: a sequence is the
model's own if every two neighbours are what the model makes of their joined text. So the search
scores a step from piece to piece as allowed or not. Exactly one path then reaches each boundary.
It keeps a window of boundaries as wide as the longest piece, and commits pieces as soon as the
paths of all boundaries in the window lead through one of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.llm.text import encode_pieces, extended

SPACE = "▁"
#: A word after its spaces, or a line break. No piece reaches over a segment's ends, so all paths
#: meet there, and the ids of a segment can be remembered.
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}\\n]*|[^{SPACE}\\n]+|\\n")
#: Characters of segments that a Python worker remembers.
REMEMBERED = 3_000_000
#: Pairs of pieces that a Python worker remembers, as a power of two.
PAIR_BITS = 22
#: Texts that are encoded or decoded together.
TOGETHER = 200
#: Stands for a character that is no piece of the model.
UNKNOWN = -1


class StreamingEncoder:
    """Ids of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.pieces = [processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        self.ranks = {self.pieces[i]: -processor.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if processor.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model has no byte fallback")
        if any(len(_SEGMENT.findall(piece)) > 1 for piece in self.ranks):
            raise ValueError("the model has pieces that go on after a space or reach over a line break")
        self.sizes = [len(p) for p in self.pieces] + [1]  # the last is UNKNOWN's
        self.widths = np.array(self.sizes)
        self.widest = max(map(len, self.ranks))
        self.codes = [i.to_bytes(4, "little") for i in range(size)]
        often = Counter(self.ranks.values())
        self.tied = {piece for piece, rank in self.ranks.items() if often[rank] > 1}  # such as runs of spaces
        self.endings = ahocorasick.Automaton()  # finds all pieces that end at each boundary
        #: What stands at the end and at the start of each piece while it is being joined from its
        #: characters, each with the rank of the join that takes it up.
        self.tails: dict[str, list[tuple[str, float]]] = {}
        self.heads: dict[str, list[tuple[str, float]]] = {}
        for i in sorted(plain, key=lambda i: self.ranks[self.pieces[i]]):
            self._add_joins(self.pieces[i])
        for i in plain:
            if self.pieces[i] in self.tails:
                self.endings.add_word(self.pieces[i], i)
        self.endings.make_automaton()
        self.longer = ahocorasick.Automaton()  # the same without single characters, which have a table
        self.characters = np.full(0x110000, UNKNOWN, dtype=np.int32)
        for piece, i in self.endings.items():
            if len(piece) > 1:
                self.longer.add_word(piece, i)
            else:
                self.characters[ord(piece)] = i
        self.longer.make_automaton()
        #: Judged pairs, each in the one place that its hash gives: the pair's number, then 1 if allowed.
        self.steps = np.full(1 << PAIR_BITS, -1, dtype=np.int64)
        #: The same for one pair at a time.
        self.allowed_step = lru_cache(maxsize=100_000)(self._stay_apart)
        #: Ids of segments met lately, and of those met before them: frequent ones are never forgotten.
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.held = 0

    def merged(self, text: str, least: int = 1) -> list[str]:
        """The pieces of a short text: the best-ranked neighbours are joined first, leftmost on ties.

        Joining stops when ``least`` pieces are left.
        """
        parts = list(text)
        while len(parts) > least:
            ranks = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranks:
                break
            i = min(ranks)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _add_joins(self, piece: str) -> None:
        """Fills ``tails`` and ``heads``; a piece that no joins lead to is left out, as no text gives it."""
        parts, rank = self.merged(piece, least=2), self.ranks[piece]
        if len(parts) > 2:
            return
        self.tails[piece] = self.heads[piece] = [(piece, math.inf)]
        if len(parts) == 2:
            if any(len(part) > 1 and self.ranks[part] > rank for part in parts):
                raise ValueError("the model ranks a piece before its parts")
            self.heads[piece] = [(piece, math.inf), (parts[0], rank), *self.heads.get(parts[0], [])[1:]]
            self.tails[piece] = [(piece, math.inf), (parts[1], rank), *self.tails.get(parts[1], [])[1:]]

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece of ``right`` may follow that of ``left``; all may follow ``UNKNOWN``."""
        pairs = left << 20 | right
        found = self.steps[self._place(pairs)]
        answers = (left == UNKNOWN) | (found & 1 == 1)
        missing = np.flatnonzero((left != UNKNOWN) & (found >> 1 != pairs))
        if len(missing):
            new, where = np.unique(pairs[missing], return_inverse=True)
            judged = np.array([self._stay_apart(pair >> 20, pair & 0xFFFFF) for pair in new.tolist()])
            self.steps[self._place(new)] = new << 1 | judged
            answers[missing] = judged[where]
        return answers

    @staticmethod
    def _place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether joining the characters of both never joins some of the one to some of the other."""
        pair, ranks = [self.pieces[left], self.pieces[right]], self.ranks
        if not self.tied.isdisjoint(pair):
            return self.merged("".join(pair)) == pair
        for tail, tail_taken in self.tails[pair[0]]:
            for head, head_taken in self.heads[pair[1]]:
                joined = tail + head
                if joined in ranks and ranks[joined] < tail_taken and ranks[joined] <= head_taken:
                    return False
        return True

    def search_all(self, segments: list[str]) -> list[bytes]:
        """The ids of segments that fit the window, searched side by side: each round judges one boundary of all.

        All paths meet at a segment's end, so they are followed back from there.
        """
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = "\n".join(segments)  # no piece reaches over the line breaks
        single = self.characters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        known = np.flatnonzero(single != UNKNOWN)
        found = np.fromiter(chain.from_iterable(self.longer.iter(text)), np.int64).reshape(-1, 2)[::-1]
        ends = np.concatenate([known, found[:, 0]]) + 1
        pieces = np.concatenate([single[known], found[:, 1]])
        depth = ends - np.repeat(starts, sizes + 1)[ends - 1]
        order = np.argsort(depth, kind="stable")  # at one boundary the longest piece comes last, and wins
        ends, pieces = ends[order], pieces[order]
        last = np.full(len(text) + 1, UNKNOWN, dtype=np.int64)
        rounds = np.cumsum(np.bincount(depth)).tolist()
        for begin, stop in zip(rounds, rounds[1:]):
            end, piece = ends[begin:stop], pieces[begin:stop]
            fits = self.allowed(last[end - self.widths[piece]], piece)
            last[end[fits]] = piece[fits]
        chosen = np.zeros(len(last), dtype=bool)
        at, origin = starts + sizes, starts
        while len(at):
            chosen[at] = True
            at = at - self.widths[last[at]]
            at, origin = at[at > origin], origin[at > origin]
        cuts = (4 * np.cumsum(chosen))[starts + sizes].tolist()
        ids = last[chosen].astype("<i4").tobytes()
        odd = np.logical_or.reduceat(chosen & (last == UNKNOWN), starts).tolist()
        return [b"".join(self.search(segment)) if unknown else ids[begin:end]
                for segment, unknown, begin, end in zip(segments, odd, [0, *cuts], cuts)]

    def search(self, text: str) -> Iterator[bytes]:
        """The ids of ``text`` in order, each as soon as no later character can change it."""
        sizes, allowed = self.sizes, self.allowed_step
        done = 0  # boundary up to which pieces are committed
        last = [UNKNOWN]  # last[k]: the piece that ends at boundary done + k, at first the one before it all
        for at, piece in self.endings.iter(text):
            end = at + 1 - done
            if end >= len(last):
                if end > self.widest and (meet := self._meeting(last)):
                    yield self._path(text, done, last, meet)
                    done, last, end = done + meet, last[meet:], end - meet
                last.extend([UNKNOWN] * (end + 1 - len(last)))
            elif last[end] != UNKNOWN:
                continue
            start = end - sizes[piece]
            if start >= 0:
                if last[start] == UNKNOWN or allowed(last[start], piece):
                    last[end] = piece
        last.extend([UNKNOWN] * (len(text) - done + 1 - len(last)))
        yield self._path(text, done, last, len(last) - 1)

    def _path(self, text: str, done: int, last: list[int], at: int) -> bytes:
        """The ids on the path to boundary ``at``; characters that the model lacks give their bytes."""
        found = []
        while at:
            piece = last[at]
            if piece != UNKNOWN:
                found.append(self.codes[piece])
            else:
                found.append(b"".join(self.codes[self.bytes[b]] for b in text[done + at - 1].encode()))
            at -= self.sizes[piece]
        return b"".join(reversed(found))

    def _meeting(self, last: list[int]) -> int:
        """The last boundary that the paths of all boundaries in the window share."""
        live = (1 << len(last)) - (1 << len(last) - self.widest)  # one bit for each boundary
        while live & (live - 1):
            at = live.bit_length() - 1
            live = live ^ 1 << at | 1 << at - self.sizes[last[at]]
        return live.bit_length() - 1

    def _starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where segments start: at each run of spaces, and before and after each line break."""
        space, line = data == 32, data == 10
        return np.flatnonzero((space[1:] & ~space[:-1]) | line[1:] | line[:-1]) + 1

    def _codes(self, segments: list[str]) -> list[bytes]:
        """The ids of segments; only those that are not remembered are searched."""
        if self.held > REMEMBERED // 2:
            self.earlier, self.recent, self.held = self.recent, {}, 0
        unmet = [segment for segment in segments if segment not in self.recent]
        self.held += sum(map(len, unmet))
        new = []
        for segment, ids in zip(unmet, map(self.earlier.get, unmet)):
            if ids is None:
                new.append(segment)
            else:
                self.recent[segment] = ids
        short = [segment for segment in new if len(segment) <= self.widest]
        if short:
            self.recent.update(zip(short, self.search_all([segment.replace(" ", SPACE) for segment in short])))
        for segment in new:
            if len(segment) > self.widest:
                self.recent[segment] = b"".join(self.search(segment.replace(" ", SPACE)))
        return [self.recent[segment] for segment in segments]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a segment that several texts share is searched once."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        codes, bounds = encode_pieces(marked, self._starts, self._codes)
        return pa.ListArray.from_arrays(pa.array((bounds // 4).astype(np.int32)), pa.array(codes.view("<i4")))


@lru_cache(maxsize=2)
def _piece_values(model: bytes) -> pa.Array:
    """The UTF-8 bytes that each id stands for; control ids stand for none."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def value(i: int) -> bytes:
        if processor.is_control(i) or processor.is_unknown(i):
            return b""
        piece = processor.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace(SPACE, " ").encode()

    return pa.array([value(i) for i in range(processor.get_piece_size())], pa.large_binary())


def _texts(values: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    found = values.take(ids.flatten())
    if not len(found):
        return pa.array([""] * len(ids), pa.string())
    _, ends, data = found.buffers()
    bounds = np.frombuffer(ends, np.int64)[np.cumsum([0, *sizes])]
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), data])
    texts = pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> StreamingEncoder:
    """One encoder for each Python worker, so that tasks share what it remembers."""
    return StreamingEncoder(model)


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` and an array ``into`` of the ids that the SentencePiece ``model`` gives each text.

    ``model`` is the content of a model file. NULL and empty texts have no ids. A column named
    ``into`` is replaced.
    """
    rows = docs.drop(into)
    position = rows.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                ids = encoder.encode(part.column(position))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, into])

    return rows.mapInArrow(add, extended(rows.schema, into, "array<int>"))


def decode(rows: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``rows`` and the text ``into`` of their ``ids``; NULL ids give an empty text.

    It equals the encoded text, but for the model's space mark (U+2581), which becomes a space.
    """
    kept = rows.drop(into)
    position = kept.columns.index(ids)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = _piece_values(shared.value)
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(values, part.column(position))],
                                                 [*part.schema.names, into])

    return kept.mapInArrow(add, extended(kept.schema, into, "string"))


def read_model(docs: DataFrame, path: str) -> bytes:
    """The content of a model file that Spark can read."""
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select(F.col("content")).first()[0])
