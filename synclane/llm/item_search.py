"""The documents that answer given items best, found without an index of the documents.

All terms of the items make one Aho-Corasick automaton, which finds every term
in one pass over a text. Terms are guarded by a boundary on both sides, so that
none is found within a longer word. A first pass over the documents counts how
many hold each term; a second counts the terms of each document and scores it
for the items that they belong to. Nothing is stored for a document, and a task
hands on the best documents of each item only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclane.llm.text import slices

# Items whose texts make up so many bytes are searched together; more take further passes.
ITEM_BYTES = 8_000_000
# Scores that a task holds at once, and candidates that it keeps for each place of a ranking.
SCORES, SPARE = 4_000_000, 8
# A ranking is merged from so many parts, so that none grows with all tasks.
PARTS = 64

# ASCII letters, digits and all bytes of other characters belong to terms; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def guarded(text: bytes | None) -> bytes:
    """A text with its terms in lower case and a space at least on either side of each."""
    return b" " + (text or b"").translate(TERM_BYTES) + b" "


def item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each item, in blocks of a bounded size. Rows that share an item_id are one item."""
    block, size = {}, 0
    for item, text in items.select("item_id", "text").where("item_id is not null").orderBy("item_id").toLocalIterator():
        if size > ITEM_BYTES and item not in block:
            yield block
            block, size = {}, 0
        terms = guarded((text or "").encode()).split()
        block.setdefault(item, set()).update(terms)
        size += len(text or "")
    if block:
        yield block


def automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the numbers of all terms in a guarded text."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


class Counted:
    """Term counts of a slice of documents: one entry for each document and term in it."""

    def __init__(self, texts: list[bytes | None], finder: ahocorasick.Automaton):
        docs, terms, counts, lengths = [], [], [], []
        for doc, text in enumerate(texts):
            plain = guarded(text)
            space = np.frombuffer(plain, np.uint8) == 32
            lengths.append(np.count_nonzero(space[:-1] & ~space[1:]))
            held = Counter(map(itemgetter(1), finder.iter(plain.decode("latin-1"))))
            docs += [doc] * len(held)
            terms += held
            counts += held.values()
        self.docs, self.terms, self.counts, self.lengths = (np.array(x, np.int64) for x in (docs, terms, counts, lengths))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def term_statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with a term at all, all their terms with repeats, and the documents that hold each of ``terms``."""
    def tally(batches):
        if not terms:
            return
        finder, held = automaton(terms), np.zeros(len(terms) + 2, np.int64)
        for batch in slices(batches):
            found = Counted(_texts(batch), finder)
            held[2:] += np.bincount(found.terms, minlength=len(terms))
            held[:2] += np.count_nonzero(found.lengths), found.lengths.sum()
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["at", "n"])

    sums = docs.select("text").mapInArrow(tally, "at bigint, n bigint").groupBy("at").agg(F.sum("n"))
    held = np.zeros(len(terms) + 2, np.int64)
    for at, n in sums.collect():  # one row for each term of the items
        held[at] = n
    return int(held[0]), int(held[1]), held[2:]


class Ranking:
    """The best documents of each item seen so far, smaller ids first among equal scores."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items)
        self.held = [np.empty(0, np.int64) for _ in range(3)]

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        self.held = [np.concatenate(x) for x in zip(self.held, (items, docs, scores))]
        if len(self.held[0]) > SPARE * self.top * len(self.least):
            self.prune()

    def prune(self) -> list[np.ndarray]:
        items, docs, scores = self.held
        order = np.lexsort((docs, -scores, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        self.held = [x[order][place < self.top] for x in self.held]
        last = place == self.top - 1
        self.least[items[last]] = scores[order][last]
        return self.held


def _search(docs: DataFrame, block: dict[int, set[bytes]], top: int) -> DataFrame:
    """The best documents of each item in every task, as (item_id, doc_id, score)."""
    ids, terms = list(block), sorted(set().union(*block.values()))
    n_docs, n_terms, held = term_statistics(docs, terms)
    number = {t: i for i, t in enumerate(terms)}
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    # The items of every term, one term after the other.
    pairs = np.array(sorted((number[t], i) for i, item in enumerate(ids) for t in block[item]), np.int64).reshape(-1, 2)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))

    def score(found: Counted) -> np.ndarray:
        """Scores by document and item. All are whole numbers below 2^53, so sums in doubles are exact."""
        norm = 50 + 50 * found.lengths * n_docs // n_terms
        share = 1_000_000_000 * found.counts // (1000 * found.counts + 20 * norm[found.docs])
        fan = np.diff(starts)[found.terms]
        entry = np.repeat(np.arange(len(fan)), fan)
        item = pairs[starts[found.terms][entry] + np.arange(len(entry)) - (np.cumsum(fan) - fan)[entry], 1]
        cells = found.docs[entry] * len(ids) + item
        values = (weights[found.terms] * share)[entry]
        return np.bincount(cells, values, len(found.lengths) * len(ids)).reshape(-1, len(ids))

    def rank(batches):
        if not n_terms:
            return
        finder, best = automaton(terms), Ranking(len(ids), top)
        for batch in slices(batches):
            for at in range(0, batch.num_rows, max(SCORES // len(ids), 1)):
                part = batch.slice(at, max(SCORES // len(ids), 1))
                scores = score(Counted(_texts(part), finder))
                rows, items = np.nonzero(scores >= best.least)
                best.add(items, part.column("doc_id").to_numpy()[rows], scores[rows, items].astype(np.int64))
        items, found, scores = best.prune()
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in items.tolist()], pa.int64()), pa.array(found), pa.array(scores)], ["item_id", "doc_id", "score"])

    named = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    return named.mapInArrow(rank, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(items: DataFrame, docs: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item by score, those above 0 only.

    ``items`` has (item_id, text) and ``docs`` (doc_id, text). Equal scores go
    by ascending doc_id, and rows that share a doc_id are ranked one by one.
    Null texts have no terms; documents without an id count in the statistics
    but aren't listed, and items without an id aren't searched. Empty tables
    give an empty result, and other columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    for block in item_blocks(items):
        found = found.unionByName(_search(docs, block, top))
    order = [F.desc("score"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    near = found.withColumn("_place", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("_place") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
