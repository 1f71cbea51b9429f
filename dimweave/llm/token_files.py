"""Token ids on disk as Arrow files of equal-length sequences, ready for training.

All documents' ids follow each other in the order of their document ids, each document closed by
an end id, and are cut into sequences of one length. A part has two Arrow IPC files: ``*.arrow``
with fixed-size lists ``ids`` and ``mask`` (false only in the padding of the last sequence), whose
memory can be mapped and sliced without copying, and ``*.docs.arrow`` with each document's place.

Every task attempt writes files of its own name; the list of parts names those of the attempts
that succeeded, so retried and duplicate tasks do no harm.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from dimweave.llm.text import encode_pieces
from dimweave.sources.warehouse import durable

#: Sequences of one record batch.
BATCH = 512
#: Characters of text pieces whose ids a Python worker remembers.
REMEMBERED = 16_000_000
#: Texts that are encoded together.
TOGETHER = 2000
#: First bytes of the white space characters beyond ASCII, and of many others.
_MAYBE_SPACE = [0xC2, 0xE1, 0xE2, 0xE3]
PARTS = "part int, path string, n_ids bigint, n_docs bigint"


class PieceTokenizer:
    """A tokenizer of the ``tokenizers`` library that encodes each different piece of text once."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        plain = not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in parts.get("added_tokens", ()))
        #: Only then are pieces independent of each other.
        self.cuts = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                     and not before.get("add_prefix_space") and not parts.get("normalizer") and plain)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Which ids begin with a space; byte-level vocabularies write it as this letter.
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token[:1] == "Ġ"]] = True
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Spaces before other characters of their text: a byte-level tokenizer always starts a new token there."""
        if not self.cuts:
            return np.empty(0, np.int64)
        spaces = data == 32
        spaces[ends[ends > 0] - 1] = False  # what follows there is another text
        spaces = np.flatnonzero(spaces)
        after = data[spaces + 1]
        return spaces[(after > 32) & ~np.isin(after, _MAYBE_SPACE)]

    def _codes(self, pieces: list[str]) -> list[bytes]:
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = [piece for piece in pieces if piece not in self.known]
        self.held += sum(map(len, new))
        if self.cuts:
            # Words after a single space are encoded as one text: each starts where an id has a space.
            parted: tuple[list[str], list[str]] = [], []
            for piece in new:
                parted[piece[0] == " " and piece.count(" ") == 1 and piece[1:2].strip() != ""].append(piece)
            new, joined = parted
            for start in range(0, len(joined), 1000):
                some = joined[start:start + 1000]
                ids = np.array(self._encoded(["".join(some)])[0].ids, dtype=self.type)
                bounds = [*(np.flatnonzero(self.spaced[ids]) * self.type.itemsize).tolist(), ids.nbytes]
                codes = ids.tobytes()
                self.known.update(zip(some, [codes[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        for start in range(0, len(new), 5000):
            some = new[start:start + 5000]
            self.known.update(zip(some, [np.array(found.ids, dtype=self.type).tobytes() for found in self._encoded(some)]))
        return [self.known[piece] for piece in pieces]

    def _encoded(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, without special tokens, and the bounds of each text's ids."""
        codes, bounds = encode_pieces(texts, self._starts, self._codes)
        return codes.view(self.type), bounds // self.type.itemsize


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> PieceTokenizer:
    return PieceTokenizer(definition)


class SequenceWriter:
    """Cuts a stream of ids into fixed-size lists of one Arrow file."""

    def __init__(self, sink, kind: np.dtype, length: int):
        self.length, self.kind = length, kind
        value = pa.from_numpy_dtype(kind)
        self.schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= BATCH * self.length:
            self._flush(self.waiting - self.waiting % (BATCH * self.length))

    def _flush(self, count: int) -> None:
        ids = np.concatenate([*self.held, np.empty(0, self.kind)])
        self.held, self.waiting = [ids[count:]], len(ids) - count
        for start in range(0, count, BATCH * self.length):
            part = ids[start:min(count, start + BATCH * self.length)]
            padding = -len(part) % self.length
            mask = np.ones(len(part) + padding, dtype=bool)
            mask[len(part):] = False
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length)
                     for v in (np.pad(part, (0, padding)), mask)]
            self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.written += count

    def close(self) -> int:
        self._flush(self.waiting)
        self.file.close()
        return self.written


class TokenFile:
    """Random access to the sequences of one part; arrays are views of the file's memory."""

    def __init__(self, path: str):
        store, name = _store(path)
        self.reader = ipc.open_file(store.open_input_file(name))
        self.length = self.reader.schema.field("ids").type.list_size
        self.documents = ipc.open_file(store.open_input_file(name.removesuffix(".arrow") + ".docs.arrow"))
        self._last: tuple[int, np.ndarray] | None = None

    def _batch(self, number: int) -> np.ndarray:
        if self._last is None or self._last[0] != number:
            lists = self.reader.get_batch(number).column(0)
            self._last = number, lists.flatten().to_numpy(zero_copy_only=True)
        return self._last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of one sequence."""
        batch, row = divmod(number, BATCH)
        ids = self._batch(batch)[row * self.length:(row + 1) * self.length]
        return ids, self.reader.get_batch(batch).column(1)[row].values

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from ``start`` on, in as many pieces as the batches that hold them."""
        step = BATCH * self.length
        while count > 0:
            batch, offset = divmod(start, step)
            part = self._batch(batch)[offset:offset + count]
            yield part
            start, count = start + len(part), count - len(part)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    store, name = fs.FileSystem.from_uri(path)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(store, fs.LocalFileSystem) else store), name


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", length: int = 2048) -> DataFrame:
    """Writes the ids of all ``docs`` below ``folder`` and returns the parts in order.

    ``tokenizer`` is a definition of the ``tokenizers`` library, ``folder`` one that all executors
    share. NULL and empty texts consist of the end id. Documents stand in the order of their ids,
    NULL first; of equal ids, in the order of their texts. The result has ``part, path, start``
    (ids in all parts before), ``n_ids, n_docs``; an empty table gives no parts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, index = _tokenizer(shared.value), None, None
        done = rows = 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                some = batch.slice(start, TOGETHER)
                if not len(some):
                    continue
                if out is None:
                    store, name = _store(path)
                    store.create_dir(os.path.dirname(name), recursive=True)
                    sinks = [store.open_output_stream(n) for n in (name, name.removesuffix(".arrow") + ".docs.arrow")]
                    out = SequenceWriter(sinks[0], encoder.type, length)
                    places = pa.schema([("doc_id", some.schema.types[0]), ("start", pa.int64()), ("n_tokens", pa.int64())])
                    index = ipc.new_file(sinks[1], places)
                ids, bounds = encoder.encode(some.column(1).fill_null(""))
                out.add(np.insert(ids, bounds[1:], end_id))
                sizes = np.diff(bounds) + 1
                starts = done + np.cumsum([0, *sizes[:-1]])
                index.write_batch(pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], schema=places))
                done, rows = done + int(sizes.sum()), rows + len(some)
        if out is not None:
            out.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_ids": done, "n_docs": rows}],
                                             schema=pa.schema([("part", pa.int32()), ("path", pa.string()),
                                                               ("n_ids", pa.int64()), ("n_docs", pa.int64())]))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    written = durable(ordered.mapInArrow(write, PARTS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    return written.select("part", "path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_docs")


def read_documents(parts: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, read from the files of ``parts``.

    ``start`` counts the ids of all documents before; the checksum covers the document's ids as
    little-endian unsigned 32-bit numbers, its end id included.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                for number in range(file.documents.num_record_batches):
                    places = file.documents.get_batch(number)
                    sums = []
                    for start, count in zip(places.column(1).to_pylist(), places.column(2).to_pylist()):
                        total = 0
                        for ids in file.ids(start, count):
                            total = zlib.crc32(ids.astype("<u4"), total)
                        sums.append(total)
                    starts = pa.array(places.column(1).to_numpy() + before, pa.int64())
                    yield pa.RecordBatch.from_arrays([places.column(0), starts, places.column(2), pa.array(sums, pa.int64())],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = parts.select("path", "start").repartition(count, "path")
    return spread.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
