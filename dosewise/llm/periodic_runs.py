"""Find periodic runs of words in documents: stretches that repeat a phrase back to back.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends. For each period q, the words of a document are
probed on a grid of step q: a run of three periods and more contains a grid
point from which the text agrees with itself, shifted by q, for more than q
words. Summed over all periods, that is n log n probes for n words.

How far a text agrees with its shifted self is answered by longest common
extensions over a difference cover. Only suffixes whose position modulo 16 is in
the cover are sorted, by doubling ranks of 16-word blocks. Any two positions
reach two sorted suffixes after the same few words, which are compared one by
one; from there on, the answer is the minimum over a range of neighbours in the
sorted order, taken from a sparse table. Suffixes whose first block occurs once in
their document need no place in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dosewise.llm.tables import in_slices, texts_of
from dosewise.llm.word_arrays import words_of
from dosewise.llm.words import Slices, mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
COVER = (0, 1, 2, 5, 8)  # its differences are all numbers modulo 16
MODULUS = 16
PROBES = 1 << 21  # grid points looked at together

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUNS_DDL = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"

# words until both of two positions, given modulo 16, are in the cover
_SYNCHRONISED = np.array(
    [
        [min(d for d in range(MODULUS) if {(a + d) % MODULUS, (b + d) % MODULUS} <= set(COVER)) for b in range(MODULUS)]
        for a in range(MODULUS)
    ]
)


class CommonExtensions:
    """Longest common extensions of positions of one document, for many documents at once."""

    def __init__(self, symbols: np.ndarray, doc: np.ndarray):
        """``symbols``: word numbers, each document closed by a number that it does not contain otherwise."""
        self.symbols = np.concatenate([symbols, np.full(MODULUS, -1, symbols.dtype)])
        at = np.flatnonzero(np.isin(np.arange(len(symbols)) % MODULUS, COVER))
        at, level = self._repeated_blocks(at, doc[at])
        self.place = np.full(len(symbols) + 1, -1)  # of a position in ``at``
        self.place[at] = np.arange(len(at))

        # ranks of 1, 2, 4, ... blocks from each suffix on
        levels, step = [level], MODULUS
        while len(at):
            after = self._after(at, step)
            known = after >= 0
            key = level * (2 * len(at)) + np.where(known, level[after], len(at) + np.arange(len(at)))
            _, level = np.unique(key, return_inverse=True)
            levels.append(level)
            if len(at) == level.max() + 1:
                break
            step *= 2
        order = np.argsort(level, kind="stable")
        self.rank = np.empty(len(at), np.int64)
        self.rank[order] = np.arange(len(at))

        # common blocks of neighbours in the sorted order
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 1, -1, -1):
            live = np.flatnonzero((a >= 0) & (b >= 0))
            live = live[levels[k][a[live]] == levels[k][b[live]]]
            shared[live] += 1 << k
            a, b = a.copy(), b.copy()
            a[live], b[live] = (self._after(at[x[live]], MODULUS << k) for x in (a, b))
        self.least = [shared]
        while 2 << len(self.least) - 1 <= len(shared):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _after(self, at: np.ndarray, step: int) -> np.ndarray:
        return self.place[np.minimum(at + step, len(self.place) - 1)]

    def _repeated_blocks(self, at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose block of words occurs again in the same document, and a number for each such block."""
        blocks = np.lib.stride_tricks.sliding_window_view(self.symbols, MODULUS)
        salt = np.uint64(1)
        while True:
            hashes = Slices(mix(self.symbols.astype(np.uint64) + salt))(at, at + MODULUS) ^ mix(doc.astype(np.uint64) + salt)
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            one, next_one = order[:-1][same], order[1:][same]
            if (doc[one] == doc[next_one]).all() and (blocks[at[one]] == blocks[at[next_one]]).all():
                break
            salt += np.uint64(1)  # different blocks had one hash
        repeated = np.zeros(len(at) + 1, bool)
        repeated[1:-1] = same
        repeated[:-1] |= repeated[1:]
        repeated = repeated[:-1]
        number = np.cumsum(np.concatenate([[0], ~same])) if len(at) else np.zeros(0, np.int64)
        return at[order[repeated]], np.unique(number[repeated], return_inverse=True)[1]

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from positions ``i`` and ``j`` (different, of one document) on."""
        until = _SYNCHRONISED[i % MODULUS, j % MODULUS]
        length = self._compared(i, j, until)
        live = np.flatnonzero(length == until)
        if len(live) and len(self.rank):
            a, b = (self.place[x[live] + until[live]] for x in (i, j))
            known = (a >= 0) & (b >= 0)
            live, a, b = live[known], self.rank[a[known]], self.rank[b[known]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.zeros(len(live), np.int64)
            for k in np.unique(level):
                some = level == k
                blocks[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << k)])
            length[live] += MODULUS * blocks
        live = np.flatnonzero(length >= until)
        i, j = i[live] + length[live], j[live] + length[live]
        length[live] += self._compared(i, j, np.full(len(live), MODULUS))
        return length

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, one by one, ``most`` at most."""
        length = np.zeros(len(i), np.int64)
        live = np.flatnonzero(most > 0)
        while len(live):
            at = length[live]
            live = live[self.symbols[i[live] + at] == self.symbols[j[live] + at]]
            length[live] += 1
            live = live[length[live] < most[live]]
        return length


def runs_in(words: np.ndarray, bounds: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """Runs in documents of numbered words: rows of document, start, length and period, in that order."""
    count = np.diff(bounds)
    docs = np.flatnonzero(count >= least_words)
    none = np.zeros((0, 4), np.int64)
    if not len(docs):
        return none
    sizes = count[docs]
    first = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.full((sizes + 1).sum(), -1, np.int64)
    doc = np.repeat(np.arange(len(docs)), sizes + 1)
    inside = np.ones(len(symbols), bool)
    inside[first + sizes] = False
    symbols[inside] = words[np.repeat(bounds[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    common = CommonExtensions(symbols, doc)

    # every period of every document, with its grid
    periods = sizes // least_periods
    of = np.repeat(np.arange(len(docs)), periods)
    period = np.arange(len(of)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[of] - 1) // period
    until = np.cumsum(points)
    found, begin = [none], 0
    while begin < len(of):
        end = max(begin + 1, int(np.searchsorted(until, until[begin] - points[begin] + PROBES, "right")))
        n, q = points[begin:end], period[begin:end]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        q = np.repeat(q, n)
        start = np.repeat(first[of[begin:end]], n)
        i = start + step * q
        begin = end
        near = np.flatnonzero(symbols[i] == symbols[i + q])
        i, q, start = i[near], q[near], start[near]
        length = common(i, i + q)
        long = length > np.maximum(least_periods - 2, 0) * q
        i, q, start, length = i[long], q[long], start[long], length[long]
        # only the first grid point of a run counts
        inner = np.flatnonzero(i - q >= start)
        later = inner[common(i[inner] - q[inner], i[inner]) >= q[inner]]
        keep = np.ones(len(i), bool)
        keep[later] = False
        i, q, start, length = i[keep], q[keep], start[keep], length[keep]
        # words before it that still belong to the run: a text agrees from all of them on, or from none
        low, high = np.zeros(len(i), np.int64), np.minimum(i - start, q - 1)
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = i - middle
            agrees = common(back, back + q) >= middle
            low, high = np.where(agrees, middle, low), np.where(agrees, high, middle - 1)
        total = low + length + q
        run = np.column_stack([doc[i], i - low - start, total, q])
        found.append(run[total >= np.maximum(least_words, least_periods * q)])
    runs = np.concatenate(found)
    # a multiple of the smallest period gives the same stretch
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    runs[:, 0] = docs[runs[:, 0]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(least_words: int, least_periods: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words, bounds = words_of(batch.column(1))
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            runs = runs_in(numbers, bounds, least_words, least_periods)
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
            np.add.at(covered, bounds[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
            kept = np.cumsum(covered)[:-1] == 0
            until = np.concatenate([[0], np.cumsum(kept)])[bounds]
            left = pa.ListArray.from_arrays(until.astype(np.int32), words.filter(pa.array(kept)))
            offsets = np.searchsorted(runs[:, 0], np.arange(len(bounds))).astype(np.int32)
            columns = [pa.array(np.ascontiguousarray(runs[:, i])) for i in (1, 2, 3)]
            listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(RUNS.value_type)))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(bounds)), listed, pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed_text"],
            )

    return run


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Runs of ``least_words`` words and ``least_periods`` periods (3 or more) in each document.

    ``docs`` has ``doc_id`` (rows without one are left out, repeated ones give
    repeated rows) and ``text`` (null: no words); further columns are ignored.
    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` in words from 0, ``length``
    and ``period``, by start and period; empty without runs) and
    ``collapsed_text``: the words joined by one space, without those that a run
    has after its first period.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not searched")
    return texts_of(docs).mapInArrow(_collapse(least_words, least_periods), RUNS_DDL)
