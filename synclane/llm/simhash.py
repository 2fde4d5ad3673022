"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint falls into three segments. Each is read as a word of the
binary Golay code, whose 4,096 codewords lie so evenly that every 23-bit word
has exactly one within distance 3. Two segments that differ in one bit share a
codeword when one side lists its nearest and the other all within distance 4
(six at most). With up to four differing bits in all, either two segments
differ in one bit at most, or one segment is equal and the others differ in
two bits each. Keys for both cases bring every close pair together in some
bucket; the real distance is then computed.
"""

from __future__ import annotations

from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.llm.graph import components
from synclane.llm.text import byte_words, map_slices
from synclane.sources.sinks import stage

MAX_BITS = 4
SHINGLE_WORDS = 4

# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code.
GENERATOR = 0b101011100011
# First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A bucket above this size is dealt out as pairs of parts.
BUCKET_ROWS = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' hashes, repeats
    included. A text of fewer words is one shingle; one without words gives 0.
    """
    words = byte_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    n = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], ">u8")
    bits, total = np.zeros(64, np.int64), len(hashes)
    for i in range(0, total, 65_536):
        bits += np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int32)
    return int(np.packbits(2 * bits > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; a null text counts as empty."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        fps = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), work, "doc_id bigint, fp bigint")


@cache
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error of weight 3 or less, and the five of weight 4.

    Only syndromes of weight-3 errors have errors of weight 4; others hold -1.
    """
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    single = [remainder(1 << i) for i in range(23)]
    near, far, found = np.zeros(2048, np.int64), np.full((2048, 5), -1, np.int64), [0] * 2048
    for weight in range(1, 5):
        for bits in combinations(range(23), weight):
            syndrome = error = 0
            for i in bits:
                syndrome, error = syndrome ^ single[i], error | 1 << i
            if weight < 4:
                near[syndrome] = error
            else:
                far[syndrome, found[syndrome]] = error
                found[syndrome] += 1
    return near, far


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit indices of the nearest codeword and of the five at distance 4 (or -1)."""
    near, far = error_patterns()
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << bit - 11), rest)
    others = far[rest]
    return (words ^ near[rest]) >> 11, np.where(others < 0, -1, (words[:, None] ^ others) >> 11)


def bucket_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every bucket of every fingerprint, as (row, key) arrays.

    Any two fingerprints that differ in ``MAX_BITS`` bits or fewer share a key.
    """
    bits = fps.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    coded = [codewords(p) for p in parts]
    rows, keys = [], []

    def add(kind: int, key: np.ndarray, use: np.ndarray | None = None) -> None:
        at = np.arange(len(fps)) if use is None else np.flatnonzero(use)
        rows.append(at)
        keys.append(key[at] | kind << 40)

    for kind, (x, y) in enumerate(combinations(range(3), 2)):
        (near_x, far_x), (near_y, far_y) = coded[x], coded[y]
        add(kind, near_x << 12 | near_y)
        for i in range(5):
            add(kind, far_x[:, i] << 12 | near_y, far_x[:, i] >= 0)
            add(kind, near_x << 12 | far_y[:, i], far_y[:, i] >= 0)
    # One segment is equal, and the next differs in two bits: a third of it is equal.
    for x in range(3):
        for third in range(3):
            add(3 + 3 * x + third, parts[x] << 8 | parts[(x + 1) % 3] >> 7 * third & (255 if third == 2 else 127))
    return np.concatenate(rows), np.concatenate(keys)


def _forest(fps: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links from the least id of every group that close pairs of one bucket form to its others."""
    left, links = np.arange(len(fps)), []
    while len(left):
        group, found, left = [], [left[0]], left[1:]
        while found:
            at = found.pop()
            group.append(at)
            close = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            found += left[close].tolist()
            left = left[~close]
        least = ids[group].min()
        links += [(least, i) for i in ids[group].tolist() if i != least]
    return links


def _bucket_links(batches, max_bits: int):
    """Links within each bucket of rows that arrive in bucket order."""
    names = ["bucket", "low", "high", "fp", "rep"]
    kept = None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = [batch.column(n).to_numpy() for n in names]
            kept = new if kept is None else [np.concatenate(x) for x in zip(kept, new)]
        if kept is None or not len(kept[0]):
            continue
        starts = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in kept[:3]], axis=0)]))
        if batch is None:
            ends = np.append(starts[1:], len(kept[0]))
        else:  # the last bucket may go on in the next batch
            starts, ends = starts[:-1], starts[1:]
        fps, ids = kept[3].view(np.uint64), kept[4]
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits]
        a, b = [ids[pairs]], [ids[pairs + 1]]
        for i, j in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
            if links := _forest(fps[i:j], ids[i:j], max_bits):
                x, y = zip(*links)
                a.append(np.array(x)), b.append(np.array(y))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])
        done = ends[-1] if len(ends) else 0
        kept = [x[done:] for x in kept]


def near_links(reps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in ``max_bits`` bits or fewer.

    ``reps`` holds one row (fp, rep) for each distinct fingerprint. The links
    are a spanning forest of each bucket, so they connect what all close pairs
    connect without listing them. A bucket above ``BUCKET_ROWS`` is split into
    parts, and each pair of parts is searched by its own task.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")

    def key(batches):
        for batch in batches:
            rows, keys = bucket_keys(batch.column("fp").to_numpy())
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("fp").take(at), batch.column("rep").take(at)], ["bucket", "fp", "rep"])

    keyed = reps.mapInArrow(key, "bucket bigint, fp bigint, rep bigint")
    large = keyed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS).select(
        F.col("bucket").alias("_large"), F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (
        keyed.join(stage(large), F.col("bucket") == F.col("_large"), "left").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp", "rep")
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    )
    return dealt.mapInArrow(lambda batches: _bucket_links(batches, max_bits), "a bigint, b bigint").distinct()


def shared_ids(prints: DataFrame, reps: DataFrame) -> DataFrame:
    """Links (a, b) between the fingerprints of rows that share a doc_id, by the ids that stand for them."""
    several = prints.groupBy("doc_id").agg(F.min("fp").alias("first"), F.max("fp").alias("last")).where(
        "doc_id is not null and first != last")
    pairs = stage(prints.join(several, "doc_id").where("fp != first").select("fp", "first").distinct())
    far = reps.select(F.col("fp").alias("first"), F.col("rep").alias("a"))
    return pairs.join(reps, "fp").join(far, "first").select("a", F.col("rep").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    Documents link if their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the least doc_id reachable over links, itself included.
    Texts without words have fingerprint 0 and link like others. Rows that
    share a doc_id count as one document, which links all their fingerprints. A null doc_id names no component of
    its own, but its row gets that of its fingerprint. An empty table gives an
    empty result, and other columns are ignored.
    """
    prints = stage(fingerprints(docs, shingle_words))
    reps = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    roots = components(near_links(reps.where("rep is not null"), max_bits).unionByName(shared_ids(prints, reps)))
    ids = stage(
        reps.join(roots, F.col("rep") == F.col("node"), "left")
        .select("fp", F.coalesce("root", "rep").alias("component_id")))
    return prints.join(ids, "fp", "left").select("doc_id", "fp", "component_id")


def fingerprint_text(fp: str = "fp") -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
