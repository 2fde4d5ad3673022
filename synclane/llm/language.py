"""Languages of a text as a mixture.

Every word is taken to come from one language, with a likelihood from its
character n-grams. Expectation-maximisation finds each text's shares of the
languages; languages are added while the likelihood, less a penalty for each,
still rises, so a stray word doesn't add a language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.llm.text import filter_slices, gram_slots, joined_bytes, map_slices, slices

GRAM_BYTES = 4
SLOT_BITS = 16
# Labelled documents that a language is learned from, about, picked by a hash of their id.
SAMPLE_ROWS = 4_000
UNKNOWN = "und"
# Shares have settled when a step moves none by more than this.
SETTLED = 0.005


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_share: np.ndarray  # (language, slot): log-probability of an n-gram


def train(docs: DataFrame) -> Model:
    """Learn n-gram shares from documents (doc_id, text, lang) with a language.

    Each language gives about ``SAMPLE_ROWS`` documents, or all it has.
    """
    known = docs.where(F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("doc_id").alias("dice"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Model([], np.zeros((0, 1 << SLOT_BITS)))
    rate = F.create_map(*[F.lit(x) for k in names for x in (k, min(1.0, SAMPLE_ROWS / sizes[k]))])
    sample = known.where(F.col("dice") / 2.0**64 + 0.5 < F.element_at(rate, F.col("lang"))).select("text", "lang")

    def count(batches):
        seen = np.zeros((len(names), 1 << SLOT_BITS), np.int64)
        for batch in slices(batches):
            data, starts = joined_bytes(batch)
            slots = gram_slots(data, GRAM_BYTES, SLOT_BITS)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                seen[names.index(lang)] += np.bincount(slots[starts[i]:starts[i + 1]], minlength=1 << SLOT_BITS)
        lang, slot = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(slot), pa.array(seen[lang, slot])], ["lang", "slot", "n"])

    got = sample.mapInArrow(count, "lang bigint, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.full((len(names), 1 << SLOT_BITS), 0.5)
    np.add.at(seen, (got["lang"].to_numpy(), got["slot"].to_numpy()), got["n"].to_numpy())
    return Model(names, np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32))


def mixtures(likely: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language shares of each text, from (word, language) log-likelihoods.

    Text i owns the words from cuts[i] to cuts[i + 1], one at least. Returns
    the shares, the number of languages chosen and the log-likelihood of each
    word under its text's mixture.
    """
    n_words = np.diff(cuts)
    text = np.repeat(np.arange(len(n_words)), n_words)
    p = np.exp(likely - likely.max(1, keepdims=True))

    def fit(share: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares once they have settled, and the log-likelihood, of the texts in ``rows``."""
        done, told, left = share.copy(), np.empty(len(rows)), np.arange(len(rows))
        q = p if len(rows) == len(n_words) else p[np.isin(text, rows)]
        while len(left):
            n = n_words[rows[left]]
            own, starts = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
            part = q * done[left][own]
            sums = part.sum(1, keepdims=True) + 1e-300
            told[left] = np.add.reduceat(np.log(sums[:, 0]), starts)
            new = np.add.reduceat(part / sums, starts) / n[:, None]
            moving = np.abs(new - done[left]).max(1) > SETTLED
            done[left] = new
            left, q = left[moving], q[np.repeat(moving, n)]
        return done, told

    k, rising = likely.shape[1], np.arange(len(n_words))
    every, _ = fit(np.full((len(n_words), k), 1 / k), rising)
    rank = np.argsort(np.argsort(-every, 1, "stable"), 1)
    best, best_score, chosen = every.copy(), np.full(len(n_words), -np.inf), np.ones(len(n_words), int)
    for size in range(1, k + 1):
        start = np.where(rank[rising] < size, every[rising] + 1e-6, 0)
        share, score = fit(start / start.sum(1, keepdims=True), rising)
        score = score - size * (1 + np.log(n_words[rising] + 1))
        better = score > best_score[rising]
        rising = rising[better]
        best[rising], best_score[rising], chosen[rising] = share[better], score[better], size
        if not len(rising):
            break
    return best, chosen, np.log((p * best[text]).sum(1) + 1e-300) + likely.max(1)


def found_languages(batch: pa.RecordBatch, model: Model) -> pa.RecordBatch:
    """What ``identify`` tells about each text of a batch."""
    fit, shares = np.full(batch.num_rows, np.nan), np.zeros((batch.num_rows, len(model.languages)))
    lang, score, count = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
    rows = [i for i, t in enumerate(batch.column("text").to_pylist()) if t and any(map(str.isalpha, t))] if model.languages else []
    if rows:
        data, starts = joined_bytes(batch.take(pa.array(rows)))
        space = (data == 32) | (data >= 9) & (data <= 13)
        at = np.flatnonzero(space[:-9] & ~space[1:-8])  # the white space before each word
        slots = gram_slots(data, GRAM_BYTES, SLOT_BITS)
        likely = np.stack([np.add.reduceat(share[slots], at) for share in model.log_share], 1)
        cuts = np.append(np.searchsorted(at, starts[:-1]), len(at))
        share, sizes, told = mixtures(likely, cuts)
        top = share.argmax(1)
        for i, best in zip(rows, top.tolist()):
            lang[i] = model.languages[best]
        score[rows], count[rows] = np.minimum(1, share.max(1)), sizes
        shares[rows] = np.minimum(1, share)
        letters = np.maximum.reduceat((data[:-8] >= 97) & (data[:-8] <= 122) | (data[:-8] >= 128), at)
        n_grams = np.add.reduceat(letters * np.diff(at, append=len(slots)), cuts[:-1])
        fit[rows] = np.add.reduceat(letters * told, cuts[:-1]) / np.maximum(n_grams, 1) + SLOT_BITS * np.log(2)
    row, of = np.nonzero(shares)
    ends = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
    by_language = pa.MapArray.from_arrays(
        pa.array(ends), pa.array([model.languages[i] for i in of], pa.string()), pa.array(shares[row, of]))
    return pa.RecordBatch.from_arrays(
        [pa.array(lang), pa.array(score), pa.array(count), by_language, pa.array(fit, from_pandas=True)],
        ["lang_pred", "score", "n_languages", "shares", "fit"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score, n_languages, shares, fit) for every row.

    ``shares`` maps each language of the text to its share of the words;
    ``lang_pred`` has the largest and ``score`` is that share. A text that is null or has no letter is ``und`` with score 0
    and no language, as is every text if nothing was learned. Ties go to the
    language that sorts first. ``fit`` tells how well the languages
    together explain the text, whatever their shares: the log-likelihood of an
    n-gram over that of n-grams drawn evenly, on average over the words that
    have letters. It is below 0 for texts in none of the learned languages, and
    null for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = found_languages(batch, shared.value)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *found.columns], ["doc_id", *found.schema.names])

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                      "doc_id bigint, lang_pred string, score double, n_languages int, "
                      "shares map<string,double>, fit double")


def explained(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose texts the learned languages explain, one alone or several together."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_slices(docs, lambda batch: np.nan_to_num(found_languages(batch, shared.value).column("fit").to_numpy(False), nan=-1) >= 0)
