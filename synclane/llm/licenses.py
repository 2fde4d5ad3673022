"""Licence notices by matching statistics against known wording.

One suffix automaton holds all runs of words of all templates. A text streams
through it word by word; the state tells the longest run ending here that some
template holds, in one pass however many templates there are. Runs are placed
wherever a template holds them and chained, in order and with small gaps, into
the spans that cover most of a template, so an edited or wrapped notice is
found too, whatever stands before it. Licences that share most of their wording
are told apart by the words that the templates mark, and where spans of several
lie over each other, the one that covers most words counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synclane.llm.license_texts import PHRASES, TEMPLATES
from synclane.llm.text import map_slices

# Runs shorter than this say nothing about a template.
RUN_WORDS = 3
# Words that may differ between two runs of one span.
GAP_WORDS = 8
# Share of a template that a span must cover to be a notice.
COVERED = 0.7

# Words are runs of digits, letters and characters beyond ASCII, in lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def notice_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Telling:
    """The words in braces of a template, each group of which a span must hold whole."""

    def __init__(self, text: str):
        self.before = [0]  # by place: telling words before it
        self.start = [0]  # by place: where the group starts that the place cuts in two, else the place
        for i, part in enumerate(re.split("[{}]", text)):
            first = len(self.start) - 1
            for place in range(first + 1, first + len(notice_words(part)) + 1):
                self.before.append(self.before[-1] + i % 2)
                self.start.append(first if i % 2 else place)
            self.start[-1] = len(self.start) - 1

    def skips(self, start: int, end: int) -> bool:
        """Whether telling words lie between two places."""
        return self.before[start] != self.before[end]

    def joins(self, at: int, place: int, run: int, fresh: int) -> bool:
        """Whether a run up to ``place`` that adds ``fresh`` words may follow a chain up to ``at``."""
        if self.start[at] < at:  # the run has to hold the whole group itself
            return fresh == place - at and place - run <= self.start[at]
        return not self.skips(at, place - fresh)


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, set[int]]] = [{}]  # by state: sequence -> where in it the run ends
        for n, sequence in enumerate(sequences):
            state = 0
            for i, word in enumerate(sequence):
                state = self._extend(state, word)
                self.places[state].setdefault(n, set()).add(i + 1)
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            for n, ends in self.places[state].items():
                self.places[self.link[state]].setdefault(n, set()).update(ends)

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step), self.link.append(link), self.length.append(length), self.places.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest run of ``state`` plus ``word``, made exact if it also stood for longer runs."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.step[state]:
            return self._split(state, word)
        new = self._state(self.length[state] + 1, {}, 0)
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def statistics(self, words: Sequence[bytes]):
        """(end, length, state) wherever a run ends that some sequence holds."""
        step, link, length, known = self.step, self.link, self.length, self.step[0]
        state = run = 0
        for end, word in enumerate(words, 1):
            if word not in known:
                state = run = 0
                continue
            while word not in step[state]:
                state = link[state]
                run = length[state]
            state, run = step[state][word], run + 1
            yield end, run, state


class Scanner:
    """Finds base phrases and template spans in one pass over a text."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        self.labels = [label for label, _ in [*templates, *phrases]]
        self.names = {label: i for i, label in enumerate(self.labels)}
        words = [notice_words(text) for _, text in [*templates, *phrases]]
        self.sizes, self.n_templates = [len(w) for w in words], len(templates)
        self.telling = [Telling(text) for _, text in templates]
        self.automaton = Automaton(words)
        # By state: the phrases that end wherever a run of this state ends, if it is as long.
        self.phrase_ends: list[list[int]] = [[] for _ in self.automaton.link]
        for n in range(self.n_templates, len(words)):
            *_, (_, _, home) = self.automaton.statistics(words[n])
            for state in range(len(self.phrase_ends)):
                up = state
                while up > 0 and up != home:
                    up = self.automaton.link[up]
                if up == home:
                    self.phrase_ends[state].append(n)
        # By state: (template, place) wherever the last RUN_WORDS words of its runs end in a template.
        self.tails: list[list[tuple[int, int]]] = []
        for state in range(len(self.automaton.link)):
            while state and self.automaton.length[self.automaton.link[state]] >= RUN_WORDS:
                state = self.automaton.link[state]
            self.tails.append([(n, end) for n, ends in self.automaton.places[state].items() if n < self.n_templates
                               for end in sorted(ends) if end >= RUN_WORDS])

    def chains(self, n: int, runs: list[list[int]]) -> list[tuple[int, int, int, int]]:
        """For each run (text end, template end, length) of template ``n``, the chain ending there that covers most.

        Returns (text end, template end, words covered, first word). Chains
        that lack telling words so far cover nothing.
        """
        telling = self.telling[n]
        chains: list[tuple[int, int, int, int]] = []
        for end, place, run in sorted(runs):
            covered, first = 0 if telling.skips(0, place - run) else run, end - run
            for before, at, had, start in reversed(chains):
                if end - run - before > GAP_WORDS:
                    break
                fresh = min(run, end - before, place - at)
                if had and fresh > 0 and had + fresh > covered and telling.joins(at, place, run, fresh):
                    covered, first = had + fresh, start
            chains.append((end, place, covered, first))
        return chains

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """((first word, label) of every base phrase, covered share by label of every template notice)."""
        found, spans = [], {}
        runs: dict[int, list[list[int]]] = {}  # template -> (text end, template end, length) of its runs
        growing, at = {}, 0  # (template, template end) -> run that ends at word ``at``
        for end, run, state in self.automaton.statistics(words):
            for n in self.phrase_ends[state]:
                if run >= self.sizes[n]:
                    found.append((end - self.sizes[n], self.labels[n]))
            if run < RUN_WORDS:
                continue
            before, growing = growing if at == end - 1 else {}, {}
            at = end
            for n, place in self.tails[state]:
                own = before.get((n, place - 1))
                if own is None:
                    own = [end, place, RUN_WORDS]
                    runs.setdefault(n, []).append(own)
                else:
                    own[:] = end, place, own[2] + 1
                growing[n, place] = own
        notices: dict[tuple[int, int], tuple[int, int]] = {}  # (first word, template) -> (words covered, text end)
        for n, own in runs.items():
            for end, place, covered, first in self.chains(n, own):
                if covered >= COVERED * self.sizes[n] and not self.telling[n].skips(place, self.sizes[n]):
                    notices[first, n] = max((covered, end), notices.get((first, n), (0, 0)))
        if notices:
            best, owner = np.zeros(len(words), int), np.full(len(words), -1)
            ranked = sorted((covered, first, end, n) for (first, n), (covered, end) in notices.items())
            for covered, first, end, n in ranked:
                best[first:end], owner[first:end] = covered, self.names[self.labels[n]]
            for covered, first, end, n in ranked:
                label = self.labels[n]
                lost = (best[first:end] > covered) & (owner[first:end] != self.names[label])
                if 2 * lost.sum() <= end - first:
                    spans[label] = max(covered / self.sizes[n], spans.get(label, 0))
        return found, spans


def scan_licenses(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """Licence notices of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (the least and greatest start of one, else null), base_labels,
    labels (those and the labels of template spans; distinct, sorted, joined
    by commas) and score: the covered share of the best notice, 1 for a base
    phrase and 0 without any. A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(templates, phrases))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = notice_words(text)
            found, spans = shared.value.scan(words)
            starts, base = [at for at, _ in found], {label for _, label in found}
            rows.append((doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | set(spans))),
                         1.0 if found else min(1.0, max(spans.values(), default=0.0))))
        types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return map_slices(docs.select(F.col("doc_id").cast("bigint"), "text"), work,
                      "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                      "base_labels string, labels string, score double")
