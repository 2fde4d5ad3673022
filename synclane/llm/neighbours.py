"""Nearest neighbours of a query set, found through low-dimensional projections.

Vectors are projected on a few random directions with stable (normal)
coefficients, so a projected distance, over the real one and squared, follows a
chi-square law. A kd-tree over the projections yields candidates from near to
far; real distances are computed until a nearer neighbour would have shown up
by now with high probability.

The upper levels of the tree, drawn from a bounded sample, deal all vectors to
cells. A query first searches the cell that it lies in. The distances found
there tell which other cells it can still gain from, and it goes to those only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synclane.sources.sinks import stage

DIRECTIONS = 8
LEAF_ROWS = 64
# Chance, at most, that a true neighbour is still unseen when a search stops.
MISS = 0.03
# Vectors in a cell, about; cells at most; and vectors sampled for each cell to place its borders.
CELL_ROWS, CELLS, SAMPLE_ROWS = 8_192, 4_096, 64
# Numbers that the vectors, or the queries, of one search hold about: larger groups are split between tasks.
SEARCH_VALUES = 8_000_000


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable of even freedom stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < share else (low, x)
    return high


REACH = chi_square_quantile(1 - MISS, DIRECTIONS)


def directions(width: int) -> np.ndarray:
    """The directions that vectors of this width are projected on."""
    return np.random.default_rng(0).standard_normal((width, DIRECTIONS))


def box_gaps(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Squared distance from a projected point to each box."""
    return (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(1)


def few_of_each(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Row numbers of the ``most`` smallest ids of every distinct vector, each id once."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel()
    same = np.unique(whole, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    order = order[np.append(True, (np.diff(same[order]) != 0) | (np.diff(ids[order]) != 0))]
    group = same[order]
    return np.sort(order[np.arange(len(group)) - np.searchsorted(group, group) < most])


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows at the median of their widest direction until leaves are small."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    own = points[rows]
    order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
    return kd_leaves(points, rows[order[:len(rows) // 2]]) + kd_leaves(points, rows[order[len(rows) // 2:]])


class Index:
    """A kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.directions = directions(vectors.shape[1])
        points = vectors @ self.directions
        leaves = kd_leaves(points, np.arange(len(ids)))
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.repeats = len(np.unique(ids)) < len(ids)
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.array([points[x].min(0) for x in leaves])
        self.high = np.array([points[x].max(0) for x in leaves])

    def search(self, own_id: int, query: np.ndarray, k: int, bound: float = math.inf) -> list[tuple[float, int]]:
        """The k nearest (distance, id) found up to ``bound``, without ``own_id``; ties to smaller ids."""
        gap = box_gaps(self.low, self.high, query @ self.directions)
        best_d, best_i = np.zeros(0), np.zeros(0, np.int64)
        order = np.argsort(gap, kind="stable")
        for leaf in range(0, len(order), 4):
            if gap[order[leaf]] > REACH * bound ** 2:
                break
            rows = np.concatenate([np.arange(self.ends[x - 1] if x else 0, self.ends[x]) for x in order[leaf:leaf + 4]])
            rows = rows[self.ids[rows] != own_id]
            d = np.append(best_d, np.sqrt(((self.vectors[rows] - query) ** 2).sum(1)))
            i = np.append(best_i, self.ids[rows])
            first = np.lexsort((i, d))
            if self.repeats:
                first = first[np.sort(np.unique(i[first], return_index=True)[1])]
            first = first[:k]
            best_d, best_i = d[first], i[first]
            if len(best_d) == k:
                bound = min(bound, best_d[-1])
        near = best_d <= bound
        return list(zip(best_d[near].tolist(), best_i[near].tolist()))


def borders(points: np.ndarray, cells: int, first: int = 0) -> tuple | int:
    """A tree of (direction, border, cells below it, cells above it); its leaves are cell numbers from ``first``."""
    if cells == 1 or len(points) < 2:
        return first
    way = int(np.argmax(np.ptp(points, axis=0)))
    values = np.unique(points[:, way])
    if len(values) == 1:
        return first
    middle = max(1, int(np.searchsorted(values, np.median(points[:, way]))))
    border, half = float(values[middle - 1] + values[middle]) / 2, cells // 2
    below = points[:, way] < border
    return way, border, borders(points[below], half, first), borders(points[~below], cells - half, first + half)


def cell_of(tree: tuple | int, points: np.ndarray) -> np.ndarray:
    """The cell that each projected point lies in."""
    if isinstance(tree, int):
        return np.full(len(points), tree)
    way, border, low, high = tree
    below, cell = points[:, way] < border, np.empty(len(points), np.int64)
    cell[below], cell[~below] = cell_of(low, points[below]), cell_of(high, points[~below])
    return cell


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one width as the rows of a matrix, in double precision."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) of vectors that have a direction: not null, not zero, all finite."""
    v = F.col("embedding")
    if vectors.schema["embedding"].dataType.simpleString() != "array<float>":
        v = v.cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))


def draw_borders(rows: DataFrame, n_rows: int, width: int) -> tuple | int:
    """Borders of the cells for so many vectors, from about ``SAMPLE_ROWS`` of them a cell."""
    cells = min(CELLS, -(-n_rows // CELL_ROWS))
    if cells < 2:
        return 0

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                held = matrix(batch.column("v"))
                points = held[few_of_each(batch.column("vec_id").to_numpy(), held, 1)] @ directions(width)
                yield pa.RecordBatch.from_arrays([pa.array(points.tolist(), pa.list_(pa.float64()))], ["at"])

    parts = 1 << 30
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) < cells * SAMPLE_ROWS / n_rows * parts)
    got = sample.mapInArrow(project, "at array<double>").toArrow()["at"].combine_chunks()
    return borders(np.unique(matrix(got), axis=0), cells) if len(got) else 0


def measure_cells(rows: DataFrame, tree: tuple | int, width: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors, least and greatest projected values) of every cell; a cell without vectors is out of reach."""
    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                held = matrix(batch.column("v"))
                points = held[few_of_each(batch.column("vec_id").to_numpy(), held, k + 1)] @ directions(width)
                cell = cell_of(tree, points)
                found = [(int(c), way, float(x.min()), float(x.max()), len(x))
                         for c in np.unique(cell) for way, x in enumerate(points[cell == c].T)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["cell", "way", "low", "high", "n"])

    sides = rows.mapInArrow(measure, "cell bigint, way bigint, low double, high double, n bigint")
    got = sides.groupBy("cell", "way").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).toArrow()
    cell, way = got["cell"].to_numpy(), got["way"].to_numpy()
    n_cells = int(cell.max()) + 1 if len(cell) else 1
    held, low, high = np.zeros(n_cells, np.int64), np.full((n_cells, DIRECTIONS), np.inf), np.full((n_cells, DIRECTIONS), np.inf)
    held[cell], low[cell, way], high[cell, way] = got["n"].to_numpy(), got["low"].to_numpy(), got["high"].to_numpy()
    return held, low, high


def deal(ids: np.ndarray, cell: np.ndarray, own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, share, turn): each row has one of its cell's ``own`` shares, and meets all ``other`` ones in turn."""
    share = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % own[cell]
    copies = other[cell]
    row = np.repeat(np.arange(len(cell)), copies)
    return row, share[row], np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)


Goals = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def search_cells(rows: DataFrame, asked: DataFrame, tree: tuple | int, held: np.ndarray, width: int, k: int, goals: Goals) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest vectors in each cell that a query goes to.

    ``asked`` holds (vec_id, v, bound); ``goals`` takes projected queries and
    their bounds and gives (query, cell) pairs. Cells with many vectors or
    queries are split, and each pair of parts is searched by its own task.
    """
    most = max(1, SEARCH_VALUES // max(1, width))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            if batch.num_rows:
                yield batch, *goals(matrix(batch.column("v")) @ directions(width), batch.column("bound").to_numpy())

    def count(batches):
        for _, _, cell in sent(batches):
            found, n = np.unique(cell, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    parts, crowds = np.maximum(1, -(-held // most)), np.ones(len(held), np.int64)
    for cell, n in asked.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        crowds[cell] = -(-n // most)

    def marked(batch, row, *marks):
        return pa.RecordBatch.from_arrays(
            [*batch.take(pa.array(row)).columns, *map(pa.array, marks)], [*batch.schema.names, "cell", "part", "crowd"])

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("v"))
                kept = few_of_each(batch.column("vec_id").to_numpy(), vectors, k + 1)
                cell = cell_of(tree, vectors[kept] @ directions(width))
                row, part, crowd = deal(batch.column("vec_id").to_numpy()[kept], cell, parts, crowds)
                yield marked(batch, kept[row], cell[row], part, crowd)

    def send(batches):
        for batch, query, cell in sent(batches):
            row, crowd, part = deal(batch.column("vec_id").to_numpy()[query], cell, crowds, parts)
            yield marked(batch, query[row], cell[row], part, crowd)

    def search(some: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and wanted.num_rows:
            ids, vectors = some["vec_id"].to_numpy(), matrix(some["v"].combine_chunks())
            kept = few_of_each(ids, vectors, k + 1)
            index = Index(ids[kept], vectors[kept])
            queries = zip(wanted["vec_id"].to_pylist(), matrix(wanted["v"].combine_chunks()), wanted["bound"].to_pylist())
            for own, query, bound in queries:
                found += [(own, i, d) for d, i in index.search(own, query, k, bound)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    keys, marks = ("cell", "part", "crowd"), ", cell bigint, part bigint, crowd bigint"
    v = f"vec_id bigint, v {rows.schema['v'].dataType.simpleString()}"
    queries = asked.mapInArrow(send, f"vec_id bigint, v {asked.schema['v'].dataType.simpleString()}, bound double{marks}")
    return rows.mapInArrow(place, v + marks).groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k nearest; an id found twice counts with its least distance."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors to each query.

    Both tables hold (vec_id, embedding); other columns are ignored. A query's
    own id is no candidate; fewer candidates give fewer rows. Vectors that are
    null, zero or not finite take no part, nor do those of another length than
    the most frequent one. Repeated rows count once, and an id with several
    vectors is as near as the nearest of them. Of equal vectors, only the k + 1
    with the smallest ids are searched, as no others can be in a result.
    """
    rows = usable(vectors)
    common = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n_rows = (common["width"], common["count"]) if common else (0, 0)
    rows, asked = rows.where(F.size("v") == width), usable(queries).where(F.size("v") == width)
    tree = draw_borders(rows, n_rows, width)
    held, low, high = measure_cells(rows, tree, width, k)

    def home(points, bounds):
        cell = cell_of(tree, points)
        known = np.flatnonzero(cell < len(held))
        return known, cell[known]

    def in_reach(points, bounds):
        own = cell_of(tree, points)
        goals = [np.flatnonzero(box_gaps(low, high, at) <= REACH * min(bound, 1e150) ** 2) for at, bound in zip(points, bounds)]
        query, cell = np.repeat(np.arange(len(goals)), [len(g) for g in goals]), np.concatenate(goals)
        other = (cell != own[query]) & (held[cell] > 0)
        return query[other], cell[other]

    first = stage(best(search_cells(rows, asked.withColumn("bound", F.lit(math.inf)), tree, held, width, k, home), k))
    bounds = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = asked.join(bounds, "vec_id", "left").select("vec_id", "v", F.coalesce("bound", F.lit(math.inf)).alias("bound"))
    others = search_cells(rows, bounded, tree, held, width, k, in_reach)
    return best(first.drop("rank").unionByName(others), k)
