"""Packing documents into training sequences of a fixed number of words.

Best fit: pieces go, largest first, into the fullest sequence with room. A
sequence notes the duplicate clusters and the sources it holds in bitmaps, and
the search moves on to the next larger gap until a sequence is compatible: no
cluster twice, and only so many pieces of one source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.llm.text import byte_words, slices

SEQUENCE_WORDS = 2048
PIECES_OF_A_SOURCE = 8
# Documents packed at a time in a task; sequences under this fill are packed once more with the next ones.
WINDOW_ROWS, GOOD_FILL = 4096, 0.95

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class Piece:
    doc_id: int | None
    source: str | None
    cluster: int
    first_word: int
    n_words: int
    text: str
    again: bool = False


@dataclass
class Bin:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    clusters: int = 0
    sources: list[int] = field(default_factory=list)


def cut(text: str, n_words: int, length: int) -> list[tuple[int, int, str]]:
    """(first word, words, text) of pieces of ``length`` words or fewer; together they are the text."""
    if n_words <= length:
        return [(0, n_words, text)]
    at = [m.start() for i, m in enumerate(WORD.finditer(text)) if i % length == 0][1:]
    ends = [0, *at, len(text)]
    return [(i * length, min(length, n_words - i * length), text[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:]))]


def best_fit(pieces: list[Piece], length: int, per_source: int) -> list[Bin]:
    """Pack pieces, largest first, each into the tightest compatible bin."""
    bit: dict = {}
    bins: list[Bin] = []
    gaps: list[tuple[int, int]] = []  # (room, bin), least room first
    for piece in sorted(pieces, key=lambda p: -p.n_words):
        cluster = 1 << bit.setdefault(piece.cluster, len(bit))
        source = 1 << bit.setdefault((piece.source,), len(bit))
        at = bisect_left(gaps, (piece.n_words, -1))
        while at < len(gaps) and (bins[gaps[at][1]].clusters & cluster or bins[gaps[at][1]].sources[-1] & source):
            at += 1
        if at < len(gaps):
            _, i = gaps.pop(at)
        else:
            i = len(bins)
            bins.append(Bin(length, sources=[0] * per_source))
        b = bins[i]
        b.pieces.append(piece)
        b.room -= piece.n_words
        b.clusters |= cluster
        level = next(n for n, held in enumerate(b.sources) if not held & source)
        b.sources[level] |= source
        if b.room:
            insort(gaps, (b.room, i))
    return bins


def pack(docs: DataFrame, length: int = SEQUENCE_WORDS, per_source: int = PIECES_OF_A_SOURCE,
         cluster: str | None = None) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text, source) into sequences.

    One row for each piece: doc_id, source, sequence_id, slot (place in the
    sequence, from 0), first_word, n_words, sequence_words and the piece's
    text. Longer texts are cut; their pieces in order make the text again.
    The integer column ``cluster``, if named, holds each row's duplicate
    cluster. Where it is null or none is named, equal texts are one, case and
    spacing aside. The pieces of one text belong to one cluster. A null text is empty and
    takes a slot without words; a null source is a source. Other columns are
    ignored. Nothing is shuffled: each task packs the rows it reads, a window
    at a time, and the last sequences of a task may stay partly empty.
    """
    def run(batches):
        task, made, pool = TaskContext.get().partitionId(), 0, []

        def flush(final: bool):
            nonlocal made, pool
            bins, pool = best_fit(pool, length, per_source), []
            rows = []
            for b in bins:
                if not final and b.room > (1 - GOOD_FILL) * length and not any(p.again for p in b.pieces):
                    for p in b.pieces:
                        p.again = True
                    pool += b.pieces
                    continue
                rows += [(p.doc_id, p.source, task << 40 | made, slot, p.first_word, p.n_words, length - b.room, p.text)
                         for slot, p in enumerate(b.pieces)]
                made += 1
            for i in range(0, len(rows), 2000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[i:i + 2000]), TYPES)], NAMES)

        size = 0
        for batch in slices(batches):
            for doc_id, source, text, known in zip(*[c.to_pylist() for c in batch.columns]):
                words = byte_words(text)
                own = (known,) if known is not None else xxhash.xxh64_intdigest(b" ".join(words))
                pool += [Piece(doc_id, source, own, *piece) for piece in cut(text or "", len(words), length)]
            size += batch.num_rows
            if size >= WINDOW_ROWS or sum(len(p.text) for p in pool) > 40_000_000:
                yield from flush(False)
                size = 0
        yield from flush(True)

    known = (F.col(cluster) if cluster else F.lit(None)).cast("bigint").alias("cluster")
    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text", known).mapInArrow(run, SCHEMA)


NAMES = ["doc_id", "source", "sequence_id", "slot", "first_word", "n_words", "sequence_words", "text"]
TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
SCHEMA = ("doc_id bigint, source string, sequence_id bigint, slot int, first_word bigint, n_words bigint, "
          "sequence_words bigint, text string")
