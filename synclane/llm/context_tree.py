"""Log-probabilities of texts by context-tree weighting.

A text is written as lower-case words between single spaces, and each byte as
eight yes-or-no choices. Every context of up to five bytes before a byte, across
spaces too, counts how its choices fell in the training texts and estimates the
next one after Krichevsky and Trofimov. No depth is picked: a context mixes its
own estimate with those of the longer contexts below it, weighted by how well
each would have told the training texts.

The counts are a distributed table of grams (a byte and the five before it) that
grows with the corpus. It is cut by the last three bytes of the context, so that
one task sees every longer context below them and weighs all those depths in one
pass. What is left above, contexts of at most two bytes, is small in any corpus
and weighed once for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.llm.text import byte_words, slices
from synclane.sources.sinks import stage

DEPTH = 5
# Contexts up to so many bytes are weighed together: at most 65,536, with 255 choices each.
TOP = 2
# A context that saw fewer choices is left to the shorter one that it ends in.
LEAST_SEEN = 2
# So many of the most frequent words and grams, at most, go to all tasks; longer words never do.
COMMON, COMMON_BYTES = 1 << 18, 64
COMMON_GRAMS = 1 << 20
# The pseudo-count of every word in the unigram model.
SMOOTHING = 0.1
# Distinct words, and grams, that a task remembers at a time.
REMEMBERED = 300_000
GRAMS_HELD = 2_000_000
# Grams weighed at a time, about; those with the same last three bytes of context (2^24 at most) stay together.
GRAMS_WEIGHED = 50_000
# Places where a gram may stand in a task's table of common grams.
PROBES = 4
# Bytes of text scored at a time, about.
SCORED_BYTES = 300_000
END = b""


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, moved up to where it is exact."""
    y, below = x + 7, x
    for i in range(1, 7):
        below = below * (x + i)
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + series - np.log(below)


def log_block(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    """Krichevsky-Trofimov log-probability of all choices seen."""
    return log_gamma(no + 0.5) + log_gamma(yes + 0.5) - log_gamma(no + yes + 1.0) - np.log(np.pi)


def next_yes(no: np.ndarray, yes: np.ndarray) -> np.ndarray:
    return (yes + 0.5) / (no + yes + 1)


def grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(text, gram) for every byte after a text's opening space.

    A gram is a number of the DEPTH bytes before a byte and the byte itself;
    bytes before the opening space count as 0. Each text ends with a space
    after its last word's.
    """
    gap = bytes(DEPTH)
    parts = [gap + b" " + b" ".join([*words, END]) + b" " if words else gap + b"  " for words in texts]
    data = bytes(7) + b"".join(parts)
    # The eight bytes that end at each place, as one number.
    last = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    use = np.ones(len(last), bool)
    for i in range(DEPTH + 1):
        use[np.cumsum(sizes) - sizes + i] = False
    return np.repeat(np.arange(len(parts)), sizes - DEPTH - 1), last[use] & (1 << 8 * DEPTH + 8) - 1


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, gram, n, due) of texts (text, learn): n in those to learn from, due in all.

    A row counts a word or a gram, and either may have several rows. Each text
    is closed by one empty word; only words to learn from are counted.
    """
    def count(batches):
        words, held, size = Counter(), [], 0

        def merged():
            key, own = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return key, np.bincount(own, np.concatenate([n for _, n in held]), len(key)).astype(np.int64)

        def gram_rows(key, n):
            return pa.RecordBatch.from_arrays([pa.nulls(len(key), pa.binary()), pa.array(key >> 1), pa.array(n * (key & 1)), pa.array(n)], COUNTED)

        def word_rows():
            n = pa.array(list(words.values()), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), n, n], COUNTED)

        for batch in slices(batches):
            texts, learn = [byte_words(t) for t in batch.column("text").to_pylist()], np.array(batch.column("learn").to_pylist(), bool)
            of, gram = grams(texts)
            held.append(np.unique(gram << 1 | learn[of], return_counts=True))
            size += len(held[-1][0])
            if size > GRAMS_HELD:
                held = [merged()]
                size = len(held[0][0])
                if size > GRAMS_HELD // 2:
                    yield gram_rows(*held[0])
                    held, size = [], 0
            for text, own in zip(texts, learn):
                if own:
                    words.update(text)
                    words[END] += 1
            if len(words) > REMEMBERED:
                yield word_rows()
                words.clear()
        if held:
            yield gram_rows(*merged())
        yield word_rows()

    return docs.select("text", "learn").mapInArrow(count, "word binary, gram bigint, n bigint, due bigint")


COUNTED = ["word", "gram", "n", "due"]


@dataclass
class Level:
    """Contexts of one length, a row for each choice that they saw.

    A choice is numbered by its context's bytes, then eight bits for the choices
    made so far in the byte. ``no`` and ``yes`` count how it fell; of these,
    ``long_no`` and ``long_yes`` fell in longer contexts that are kept, whose
    log-probabilities add up to ``below``.
    """

    at: np.ndarray
    no: np.ndarray
    yes: np.ndarray
    below: np.ndarray
    long_no: np.ndarray
    long_yes: np.ndarray

    def __post_init__(self):
        own, split = log_block(self.no, self.yes), self.long_no + self.long_yes > 0
        self.rest = self.no - self.long_no, self.yes - self.long_yes
        longer = self.below + log_block(*self.rest)
        self.kept = self.no + self.yes >= LEAST_SEEN
        # The log-probability of all choices seen, and the weight of the context's own estimate.
        self.whole = np.where(split, np.logaddexp(own, longer) - np.log(2), own)
        self.stop = np.where(split, np.exp(own - self.whole) / 2, 1.0)

    def shorter(self, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The contexts of ``depth`` bytes that these end in, each one's place among them, and the fields of their level."""
        at, place = np.unique(self.at & (1 << 8 * depth + 8) - 1, return_inverse=True)
        values = self.no, self.yes, self.kept * self.whole, self.kept * self.no, self.kept * self.yes
        return place, [at, *[np.bincount(place, v, len(at)) for v in values]]

    def read(self, chance: np.ndarray, mixed: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same three for these contexts, from those of the shorter ones, row by row.

        They are the chance of a yes where no longer context is kept, the part
        of it that is settled by now, and the weight left to longer contexts.
        """
        own, rest = next_yes(self.no, self.yes), next_yes(*self.rest)
        settled = mixed + open_ * self.stop * own
        left = open_ * (1 - self.stop)
        return np.where(self.kept, settled + left * rest, chance), settled, left


def climb(level: Level, depth: int, last: int) -> tuple[list[Level], list[np.ndarray], list[np.ndarray]]:
    """Levels from ``depth`` bytes down to ``last``, how each is placed in the next, and the fields of the one after."""
    levels, places = [level], []
    while True:
        place, fields = levels[-1].shorter(depth - 1)
        places.append(place)
        depth -= 1
        if depth < last:
            return levels, places, fields
        levels.append(Level(*fields))


def descend(levels: list[Level], places: list[np.ndarray], state: Sequence[np.ndarray]) -> Sequence[np.ndarray]:
    """Read the levels of ``climb`` from the shortest contexts, which start from ``state``, to the longest."""
    for level, place in zip(reversed(levels), reversed(places)):
        state = level.read(*[s[place] for s in state])
    return state


def weigh(gram: np.ndarray, n: np.ndarray) -> tuple[list[Level], list[np.ndarray], list[np.ndarray]]:
    """The levels of all contexts of more than TOP bytes; the first place list is of each gram's eight choices."""
    bit = np.arange(8)[:, None]
    at, place = np.unique(gram & ~255 | 1 << bit | (gram & 255) >> 8 - bit, return_inverse=True)
    up, place = gram >> 7 - bit & 1, place.reshape(8, -1)
    falls = [np.bincount(place.ravel(), (n * side).ravel(), len(at)) for side in (1 - up, up)]
    levels, places, fields = climb(Level(at, *falls, *np.zeros((3, len(at)))), DEPTH, TOP + 1)
    return levels, [place, *places], fields


def by_context(seen: DataFrame, work: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to groups of grams that hold all grams of their contexts' last TOP + 1 bytes."""
    enough = GRAMS_WEIGHED

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= enough:
                table = pa.Table.from_batches(held).combine_chunks()
                context = table["context"].to_numpy()
                done = int(np.searchsorted(context, context[-1]))
                if done:
                    yield work({c: table[c].to_numpy()[:done] for c in table.column_names})
                held, size = table.slice(done).to_batches(), 0
        if held:
            table = pa.Table.from_batches(held)
            if table.num_rows:
                yield work({c: table[c].to_numpy() for c in table.column_names})

    context = F.shiftright("gram", 8).bitwiseAND((1 << 8 * TOP + 8) - 1)
    return seen.withColumn("context", context).repartition("context").sortWithinPartitions("context").mapInArrow(run, schema)


def gram_scores(seen: DataFrame) -> DataFrame:
    """(gram, due, score): log10 probability of each gram's byte after its context.

    ``seen`` has gram (once each), n and due; n may be 0.
    """
    fields = ["at", "no", "yes", "below", "long_no", "long_yes"]
    top = by_context(
        seen, lambda own: pa.RecordBatch.from_arrays([pa.array(x) for x in weigh(own["gram"], own["n"])[2]], fields),
        "at bigint, " + ", ".join(f"{f} double" for f in fields[1:]),
    ).groupBy("at").agg(*[F.sum(f).alias(f) for f in fields[1:]]).toArrow().sort_by("at")
    levels, places, _ = climb(Level(*[top[f].to_numpy() for f in fields]), TOP, 0)
    start = np.array([0.5]), np.array([0.0]), np.array([1.0])
    shared = seen.sparkSession.sparkContext.broadcast((levels[0].at, *descend(levels, places, start)))

    def score(own):
        levels, places, fields = weigh(own["gram"], own["n"])
        top_at, *state = shared.value
        state = descend(levels, places[1:], [s[np.searchsorted(top_at, fields[0])] for s in state])
        bit, chance = np.arange(8)[:, None], state[0][places[0]]
        scores = np.log10(np.where(own["gram"] >> 7 - bit & 1, chance, 1 - chance)).sum(0)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (own["gram"], own["due"], scores)], ["gram", "due", "score"])

    return by_context(seen, score, "gram bigint, due bigint, score double")


def most_frequent(counts: DataFrame, n: str, most: int) -> Column:
    """Whether a row is among the ``most`` largest by column ``n``; rows about equal to the first one left out aren't."""
    grade = F.floor(F.log2(n) * 8)
    sizes = sorted(counts.where(F.col(n) > 0).groupBy(grade.alias("grade")).count().collect(), reverse=True)
    lowest, held = None, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        lowest = row["grade"]
    return F.lit(False) if lowest is None else (F.col(n) > 0) & (grade >= lowest)


class GramTable:
    """Scores of common grams, found by a few looks at a hashed place."""

    def __init__(self, gram: np.ndarray, score: np.ndarray):
        self.bits = len(gram).bit_length() + 2
        self.gram, self.score = np.full(1 << self.bits, -1), np.zeros(1 << self.bits)
        for probe in range(PROBES):
            at = self.place(gram, probe)
            free = self.gram[at] < 0
            self.gram[at[free]] = gram[free]
            own = self.gram[at] == gram
            self.score[at[own]] = score[own]
            gram, score = gram[~own], score[~own]

    def place(self, gram: np.ndarray, probe: int) -> np.ndarray:
        hashed = gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        return hashed.astype(np.int64) + probe & (1 << self.bits) - 1

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each gram, 0 if not held, and the places of those not held."""
        score, left = np.zeros(len(gram)), np.arange(len(gram))
        for probe in range(PROBES):
            at = self.place(gram[left], probe)
            own = self.gram[at] == gram[left]
            score[left[own]] = self.score[at[own]]
            left = left[~own]
        return score, left


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by models of those where ``learn`` is true.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (the smoothed unigram model's log10
    probability), score (the context tree's, of the running text) and
    bits_per_byte (the tree's code length). A null text is an end alone, and
    with nothing to learn from every choice is even. Common words and grams are
    scored where the text is read; only rarer ones meet their counts and scores
    in a join.
    """
    none = F.lit(0).cast("bigint")
    counted = stage(count_tokens(docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))))
    words = stage(counted.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_common = (F.octet_length("word") <= COMMON_BYTES) & most_frequent(words, "n", COMMON)
    common = words.where(is_common).toArrow()
    counts = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))
    floor = total + SMOOTHING * (distinct + 1)

    seen = stage(counted.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("due").alias("due")))
    scores = stage(gram_scores(seen))
    often = scores.where(most_frequent(scores, "due", COMMON_GRAMS)).select("gram", "score").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((counts, often["gram"].to_numpy(), often["score"].to_numpy()))

    def work(batches):
        counts, *known = shared.value
        known = GramTable(*known)
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, most=SCORED_BYTES):
            texts = [byte_words(t) for t in batch.column("text").to_pylist()]
            of, gram = grams(texts)
            for text in texts:
                text.append(END)
            n, sizes = len(texts), np.array([len(t) for t in texts])
            text = np.repeat(np.arange(n), sizes)
            tokens = [w for t in texts for w in t]
            seen = np.array([counts.get(w, 0) for w in tokens], np.int64)
            base = np.where(seen > 0, np.log10((seen + SMOOTHING) / floor) if total else 0, 0)
            score, left = known.find(gram)
            rows = row + np.arange(n)
            row += n
            no_number, no_score = pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64())
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), batch.column("doc_id"), no_number, no_number, no_number, pa.array(sizes),
                pa.array(np.bincount(text, seen > 0, n).astype(np.int64)), pa.array(np.bincount(of, minlength=n)),
                pa.array(np.bincount(text, base, n)), pa.array(np.bincount(of, score, n))], PARTS)
            rare = Counter((int(text[i]), tokens[i]) for i in np.flatnonzero(seen == 0))
            keys = np.array([xxhash.xxh64_intdigest(w, 42) for _, w in rare], np.uint64).view(np.int64)
            order = left[np.lexsort((gram[left], of[left]))]
            first = np.flatnonzero(np.diff(of[order], prepend=-1) | np.diff(gram[order], prepend=-1))
            for owner, word, own_gram, times in (
                    (np.array([i for i, _ in rare], np.int64), keys, None, np.array(list(rare.values()), np.int64)),
                    (of[order[first]], None, gram[order[first]], np.diff(first, append=len(order)))):
                m = len(owner)
                no_number, no_score = pa.nulls(m, pa.int64()), pa.nulls(m, pa.float64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[owner]), no_number, no_number if word is None else pa.array(word),
                    no_number if own_gram is None else pa.array(own_gram), pa.array(times),
                    no_number, no_number, no_number, no_score, no_score], PARTS)

    parts = stage(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        work, ", ".join(f"{c} {'double' if 'score' in c else 'bigint'}" for c in PARTS)))
    rarer = words.where(~is_common).groupBy(F.xxhash64("word").alias("word")).agg(F.sum("n").alias("n"))
    n = F.coalesce("n", none)
    rare_words = parts.where("word is not null").select("row", "word", "times").join(rarer, "word", "left").select(
        "row", F.when(n > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10((n + SMOOTHING) / floor)).alias("base_score"))
    rare_grams = parts.where("gram is not null").select("row", "gram", "times").join(scores, "gram").select(
        "row", (F.col("times") * F.col("score")).alias("score"))
    every = parts.where("times is null").drop("word", "gram", "times").unionByName(
        rare_words, allowMissingColumns=True).unionByName(rare_grams, allowMissingColumns=True)
    return every.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in PARTS[5:]],
    ).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


PARTS = ["row", "doc_id", "word", "gram", "times", "n_tokens", "n_known", "n_bytes", "base_score", "score"]
