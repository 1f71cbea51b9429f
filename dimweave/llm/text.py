"""Reading text columns of Arrow batches as UTF-8 bytes, and splitting them into words.

Working on bytes keeps ASCII rules exact (only A-Z are lower-cased, only ASCII white space
splits) and uses Python's C-speed ``bytes`` methods.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Lower-cases A-Z and turns every ASCII character that is not a letter or digit into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                   for c in range(256))


def utf8_values(column: pa.Array, rows: int = 500) -> Iterator[bytes]:
    """The values of a text column as bytes, NULL as empty; a few hundred are held at a time."""
    binary = column.cast(pa.large_binary())
    for start in range(0, len(binary), rows):
        for value in binary.slice(start, rows).to_pylist():
            yield value or b""


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def encode_pieces(texts: pa.Array, cuts: Callable[[np.ndarray, np.ndarray], np.ndarray],
                  codes_of: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all ``texts`` in one array of bytes, and the bounds of each text's codes in it.

    ``cuts`` gets the UTF-8 bytes of all texts and where each text ends, and tells where new pieces
    start, besides at the start of each text.
    ``codes_of`` gets each different piece once. No text may be NULL.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    if not len(data):
        return data, np.zeros(len(bounds), np.int64)
    bounds = bounds - bounds[0]
    marks = np.zeros(len(data) + 1, dtype=bool)
    marks[cuts(data, bounds[1:])] = marks[bounds] = True
    starts = np.flatnonzero(marks[:-1])
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    codes = pa.array(codes_of(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
    ends = np.frombuffer(codes.buffers()[1], np.int64)[:len(starts) + 1]
    return np.frombuffer(codes.buffers()[2] or b"", np.uint8), ends[np.searchsorted(starts, bounds)]


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(name: str) -> Column:
    """The column of just this name, also if it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def extended(schema: StructType, name: str, kind: str) -> StructType:
    """``schema`` and one more column, whose type is written as in SQL."""
    return StructType([*schema, *StructType.fromDDL(f"`{name}` {kind}")])
