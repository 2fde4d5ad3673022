"""Token ids of documents in compressed files that can be searched without unpacking them.

A file holds a run of documents as a wavelet matrix: one plane of bits for each
binary digit of the ids, from the highest down, where every plane is sorted by
the digit before it, zeros first. Counting ones up to a place (rank) leads from
a token to its place in the next plane, and finding the n-th one (select) leads
back. So a file tells the token at a place, how often a token occurs in a span
and where its n-th occurrence stands, reading a few blocks of each plane only.
Blocks are compressed on their own.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from synclane.llm.text import slices
from synclane.sources.sinks import stage

MAGIC = b"WAVEMTX1"
# Magic, tokens, planes and bytes of the document list.
HEAD = struct.Struct("<8s3Q")
# Bits of a plane that are compressed together.
BLOCK = 1 << 16
# A file is closed once it holds so many tokens; documents stay whole.
FILE_TOKENS = 1 << 22
# Words whose ids a task remembers, besides as many from before.
KNOWN_WORDS = 1 << 19

# Byte-level tokenizers never join what these pieces part: a word before a space or
# punctuation, punctuation before white space, a single line break, and else all up to the next space.
LATIN = "A-Za-zÀ-ÖØ-öø-ʯ"
PIECES = re.compile(rf" ?[{LATIN}]+(?=[ .,;:!?\n]|$)|[.,;:!?]+(?=[ \n]|$)|\n(?=\S)|\s*\S+(?:[^\S ]\s*\S*)*|\s+")
PLAIN = re.compile(rf" ?[{LATIN}]+")


def byte_symbols() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class Encoder(dict):
    """Ids of texts by a tokenizer file, as 32-bit little-endian bytes.

    Words repeat, so byte-level tokenizers encode each piece once and look it up after that. For other
    tokenizers the whole text is one piece.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        pre = self.tokenizer.pre_tokenizer
        state = getattr(pre, "__getstate__", lambda: b"")() if type(pre).__name__ == "ByteLevel" else b""
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = (
            b'"add_prefix_space":false' in state and b'"use_regex":true' in state and self.tokenizer.normalizer is None
            and not any(PLAIN.match(t) or re.search(r"\s", t) for t in added))
        self.symbols = byte_symbols()
        self.model = self.tokenizer.model
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece) or self._ids(piece)
        if len(piece) < 64:
            if len(self) >= KNOWN_WORDS:  # words used since the last change stay known
                self.earlier = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def _ids(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():  # one word, which the vocabulary's model takes as it is
            plain = piece.isascii()  # of such a word only the space has another symbol
            symbols = piece.replace(" ", self.symbols[32]) if plain else piece.encode().decode("latin-1").translate(self.symbols)
            found = self.model.tokenize(symbols)
            return b"".join([token.id.to_bytes(4, "little") for token in found])
        return np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_piece:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@cache
def encoder(path: str) -> Encoder:
    """A task's encoder, which later tasks of the same process go on with."""
    return Encoder(path)


def pack(ids: np.ndarray, docs: pa.RecordBatch) -> bytes:
    """A file's content: at least one id, and ``docs`` (doc_id, end) in order."""
    width = max(int(ids.max()).bit_length(), 1)
    rest = ids.astype(np.uint16 if width <= 16 else np.uint32)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    blocks, ones = [], []
    for shift in range(width - 1, -1, -1):
        zero, one = [], []
        for at in range(0, len(rest), BLOCK):
            part = rest[at:at + BLOCK]
            bits = (part & part.dtype.type(1 << shift)) != 0
            blocks.append(squeeze(np.packbits(bits)))
            ones.append(int(np.count_nonzero(bits)))
            # Taking places is much faster than a mask where zeros and ones alternate.
            zero.append(part.take(np.flatnonzero(~bits)))
            one.append(part.take(np.flatnonzero(bits)))
        rest = np.concatenate(zero + one)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(docs)
    listed = sink.getvalue().to_pybytes()
    sizes = np.array([len(b) for b in blocks], "<i8")
    return b"".join([HEAD.pack(MAGIC, len(ids), width, len(listed)), sizes.tobytes(), np.array(ones, "<i8").tobytes(), listed, *blocks])


class TokenFile:
    """One file, read block by block. ``file`` is an open ``pyarrow`` file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, self.size, self.width, listed = HEAD.unpack(file.read_at(HEAD.size, 0))
        if magic != MAGIC:
            raise ValueError("not a token file")
        n = -(-self.size // BLOCK)
        tables = np.frombuffer(file.read_at(16 * self.width * n, HEAD.size), "<i8").reshape(2, self.width, n)
        self.docs_at, self.listed = HEAD.size + tables.nbytes, listed
        self.starts = self.docs_at + listed + np.concatenate([[0], np.cumsum(tables[0])])
        # Ones of a plane before each block, and in the whole plane at the end.
        self.ones = np.pad(np.cumsum(tables[1], axis=1), ((0, 0), (1, 0)))
        self.zeros = self.size - self.ones[:, -1]
        self.block = cache(self._block)

    def _block(self, plane: int, block: int) -> np.ndarray:
        at = plane * (self.ones.shape[1] - 1) + block
        packed = self.file.read_at(int(self.starts[at + 1] - self.starts[at]), int(self.starts[at]))
        count = min(BLOCK, self.size - block * BLOCK)
        return np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8), count=count).view(bool)

    def documents(self) -> pa.RecordBatch:
        """(doc_id, end): where the ids of each document end."""
        return pa.ipc.open_stream(self.file.read_at(self.listed, self.docs_at)).read_next_batch()

    def rank(self, plane: int, at: int) -> int:
        """Ones of a plane before a place."""
        block, rest = divmod(at, BLOCK)
        return int(self.ones[plane, block]) + (int(self.block(plane, block)[:rest].sum()) if rest else 0)

    def select(self, plane: int, bit: int, n: int) -> int:
        """Place of the n-th one or zero of a plane, from 0."""
        before = self.ones[plane] if bit else np.minimum(np.arange(self.ones.shape[1]) * BLOCK, self.size) - self.ones[plane]
        block = int(np.searchsorted(before, n, "right")) - 1
        return block * BLOCK + int(np.flatnonzero(self.block(plane, block) == bool(bit))[n - before[block]])

    def token(self, at: int) -> int:
        """The token at a place."""
        value = 0
        for plane in range(self.width):
            bit = int(self.block(plane, at // BLOCK)[at % BLOCK])
            ones = self.rank(plane, at)
            at = int(self.zeros[plane]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the token's occurrences between two places stand after the last plane."""
        for plane in range(self.width):
            low, high = self.rank(plane, start), self.rank(plane, stop)
            if token >> self.width - 1 - plane & 1:
                start, stop = int(self.zeros[plane]) + low, int(self.zeros[plane]) + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs from one place up to another."""
        if token >> self.width:
            return 0
        low, high = self._span(token, start, self.size if stop is None else stop)
        return high - low

    def locate(self, token: int, n: int) -> int:
        """Place of a token's n-th occurrence, from 0."""
        if not 0 <= n < self.count(token):
            raise IndexError(f"token {token} has no occurrence {n}")
        at = self._span(token, 0, 0)[0] + n
        for plane in range(self.width - 1, -1, -1):
            bit = token >> self.width - 1 - plane & 1
            at = self.select(plane, bit, at - int(self.zeros[plane]) if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, np.uint16 if self.width <= 16 else np.uint32)
        for plane in range(self.width - 1, -1, -1):
            above, zeros, digit = np.empty_like(ids), int(self.zeros[plane]), ids.dtype.type(1 << self.width - 1 - plane)
            for block, (before, after) in enumerate(pairwise(self.ones[plane].tolist())):
                bits, at = self._block(plane, block), block * BLOCK
                part = above[at:at + BLOCK]
                part[np.flatnonzero(~bits)] = ids[at - before:at + len(bits) - after]
                part[np.flatnonzero(bits)] = ids[zeros + before:zeros + after] | digit
            ids = above
        return ids.astype("<u4")


def open_file(path: str) -> TokenFile:
    store, inside = pafs.FileSystem.from_uri(path)
    return TokenFile(store.open_input_file(inside))


FILES = "part int, part_start bigint, n_tokens bigint, n_docs bigint, path string"


def write_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) by ascending doc_id into files under ``folder``.

    Every document is followed by ``end_id``; a null text is empty, and a null
    doc_id comes first. Rows that share a doc_id are kept, ordered by text.
    Returns one row a file: path, n_docs, n_tokens and ``start``, the tokens of
    all files before it. An empty table gives no file. A file's name is its
    own, so a task that runs again leaves the listed files as they are.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, end = TaskContext.get().partitionId(), encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        store, inside = pafs.FileSystem.from_uri(folder)
        ids, names, ends, begun = bytearray(), [], [], 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{part:06}-{uuid.uuid4().hex}.wm"
            listed = pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(ends, pa.int64())], ["doc_id", "end"])
            with store.open_output_stream(f"{inside}/{name}") as out:
                out.write(pack(np.frombuffer(ids, "<u4"), listed))
            return pa.RecordBatch.from_pylist([{"part": part, "part_start": begun, "n_tokens": len(ids) // 4,
                                                "n_docs": len(names), "path": f"{folder}/{name}"}], schema)

        schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                            ("n_docs", pa.int64()), ("path", pa.string())])
        for batch in slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids += encode(text or "") + end
                names.append(doc_id)
                ends.append(len(ids) // 4)
                if ends[-1] >= file_tokens:
                    store.create_dir(inside, recursive=True)
                    yield close()
                    begun += ends[-1]
                    ids, names, ends = bytearray(), [], []
        if names:
            store.create_dir(inside, recursive=True)
            yield close()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = stage(ordered.mapInArrow(write, FILES))
    # One number for each task that wrote.
    sizes = sorted(tuple(r) for r in files.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = zip([p for p, _ in sizes], accumulate([n for _, n in sizes], initial=0))
    starts = docs.sparkSession.createDataFrame(list(before), "part int, before bigint")
    return files.join(starts, "part").select("path", "n_docs", "n_tokens", (F.col("before") + F.col("part_start")).alias("start"))


def read_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in ``files`` (path, start).

    ``ids`` holds the document's token ids, its end included, as 32-bit
    little-endian numbers, and ``start`` counts the ids of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = open_file(path)
                docs, ids = file.documents(), file.tokens()
                ends = docs.column("end").to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                for rows in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(starts >> 19)) + 1):
                    low, high = starts[rows[0]], ends[rows[-1]]
                    offsets = pa.array(np.append(starts[rows], high) * 4 - low * 4, pa.int64())
                    texts = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(ids[low:high].tobytes())])
                    yield pa.RecordBatch.from_arrays(
                        [docs.column("doc_id").slice(rows[0], len(rows)), pa.array(starts[rows] + first), texts.cast(pa.binary())],
                        ["doc_id", "start", "ids"])

    return _spread(files).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def find_tokens(files: DataFrame, tokens: list[int]) -> DataFrame:
    """(path, token, occurrences, first): how often each token occurs in each file, and where first.

    ``first`` counts from the start of all files; it is null where the token doesn't occur.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                file = open_file(path)
                counts = [file.count(t) for t in tokens]
                first = [start + file.locate(t, 0) if n else None for t, n in zip(tokens, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(tokens), pa.string()), pa.array(tokens, pa.int32()), pa.array(counts, pa.int64()),
                     pa.array(first, pa.int64())], ["path", "token", "occurrences", "first"])

    return _spread(files).mapInArrow(find, "path string, token int, occurrences bigint, first bigint")


def _spread(files: DataFrame) -> DataFrame:
    """The file list dealt over tasks; the rows are small, but the files are not."""
    spark = files.sparkSession
    return files.select("path", "start").repartition(max(1, min(files.count(), 64 * spark.sparkContext.defaultParallelism)))
