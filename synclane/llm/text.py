"""Shared ways to cut texts into words, in columns and inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A word is any run of characters other than ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"

# Texts are handed to vectorised code in groups of about so many bytes, so a
# task's memory does not follow the number or length of its rows.
SLICE_BYTES = 2_000_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text, in order; an array without empty entries."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def byte_words(text: str | None) -> list[bytes]:
    """The lower-cased words of one text as UTF-8.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at exactly the
    six ASCII white-space characters, so this equals ``words(lower_ascii(text))``.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            if size and size + (n or 0) > most:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text") -> DataFrame:
    """Apply ``work`` to bounded slices of ``df`` on the executors."""
    def run(batches):
        for piece in slices(batches, text):
            yield work(piece)

    return df.mapInArrow(run, schema)


def filter_slices(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``df`` for which ``keep`` is true, decided where they are read."""
    def run(batches):
        for piece in slices(batches, text):
            yield piece.filter(pa.array(keep(piece)))

    return df.mapInArrow(run, df.schema)


_LOWER_BYTES = np.arange(256, dtype=np.uint8)
_LOWER_BYTES[65:91] += 32


def joined_bytes(batch: pa.RecordBatch, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as lower-cased bytes with a space before each and at the end, and their starts.

    ``starts`` has one entry more than the batch has rows; the text of row i
    lies between starts[i] + 1 and starts[i + 1]. Null is the empty text.
    """
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(text).to_pylist()]
    data = np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return _LOWER_BYTES[data], starts


def gram_slots(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A number below 2^bits for the ``size`` bytes from each position, the last eight left out."""
    n, gram = len(data) - 8, np.full(len(data) - 8, size, np.uint64)
    for i in range(size):
        gram = gram << np.uint64(8) | data[i:n + i]
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls in one of ``folds`` even groups, by its id's text alone."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
