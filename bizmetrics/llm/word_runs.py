"""Stretches of a text in which the same words repeat over and over, found on its grammar.

The words of the texts are compressed by Re-Pair, in rounds: every pair of neighbouring
symbols that is more frequent than the pairs beside it becomes a new symbol. A run of
repeating words crosses the place where some symbol's two halves meet. So each symbol is
searched once for runs across that place, however often it occurs, and what is found there
is carried over to all places that the symbol stands for. Pieces of one run join up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bizmetrics.llm.exchange import repeated
from bizmetrics.llm.texts import BLOCK, Rolling, mix

#: Periods of so many symbols' words are tried together, to bound the arrays made for them.
TRIED = 1 << 20


class Ranks:
    """Exact comparisons of any two stretches of a sequence.

    ``levels[k]`` numbers the stretches of ``2**k`` items, equal ones alike. Levels end where
    no two stretches are equal or none is as long as ``longest``.
    """

    def __init__(self, items: np.ndarray, longest: int):
        self.levels = [np.unique(items, return_inverse=True)[1].astype(np.int32)]
        step = 1
        while 2 * step <= longest and len(items) > 1:
            low = self.levels[-1].astype(np.int64)
            high = np.full(len(low), -1, np.int64)
            high[:-step] = low[step:]
            values, rank = np.unique(low * (len(low) + 1) + high + 1, return_inverse=True)
            self.levels.append(rank.astype(np.int32))
            step *= 2
            if len(values) == len(items):
                break

    def same(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``length`` items from ``i`` and from ``j`` are equal."""
        level = np.minimum(np.frexp(length.astype(float))[1] - 1, len(self.levels) - 1)
        out = np.zeros(len(i), bool)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            ranks = self.levels[k]
            at = at[ranks[i[at]] == ranks[j[at]]]
            last = length[at] - (1 << k)
            out[at] = ranks[i[at] + last] == ranks[j[at] + last]
        return out

    def extend(self, i: np.ndarray, j: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far the items before ``i`` and from ``j`` on go on being equal, within the bounds.

        Returns the first place that equals its partner ``j - i`` later, and the end of the
        partners of the places from ``i`` on that do.
        """
        shift, low, high = j - i, i.copy(), j.copy()
        for k in reversed(range(len(self.levels))):
            ranks, step, again = self.levels[k], 1 << k, True
            while again:
                at = np.flatnonzero(high + step <= end)
                at = at[ranks[high[at] - shift[at]] == ranks[high[at]]]
                high[at] += step
                back = np.flatnonzero(low - step >= first)
                back = back[ranks[low[back] - step] == ranks[low[back] - step + shift[back]]]
                low[back] -= step
                again = k == len(self.levels) - 1 and bool(at.size or back.size)
        return low, high


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` times i, and beside it 0, 1, 2 and so on."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _across(ranks: Ranks, first: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int, copies: int) -> tuple[np.ndarray, ...]:
    """Runs within ``first`` to ``end`` across ``middle``: the number of the stretch, start, end, period.

    A run of three periods or more that crosses the middle has two equal periods side by
    side that start there, end there or meet there.
    """
    owner, period = _ranges((end - first) // copies)
    period += 1
    found = []
    for back in range(3):
        at = middle[owner] - back * period
        fits = np.flatnonzero((at >= first[owner]) & (at + 2 * period <= end[owner]))
        fits = fits[ranks.same(at[fits], at[fits] + period[fits], period[fits])]
        found.append(np.stack([owner[fits], period[fits], at[fits]]))
    own, q, at = np.concatenate(found, axis=1)
    low, high = ranks.extend(at, at + q, first[own], end[own])
    long = high - low >= np.maximum(least, copies * q)
    own, low, high, q = (x[long] for x in (own, low, high, q))
    # The same stretch also has the multiples of its smallest period.
    order = np.lexsort((q, high, low, own))
    own, low, high, q = (x[order] for x in (own, low, high, q))
    new = np.ones(len(own), bool)
    new[1:] = (np.diff(own) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    return own[new], low[new], high[new], q[new]


def _chosen(order: np.ndarray) -> np.ndarray:
    """Pairs to replace at once: those of higher ``order`` than both neighbours, none overlapping.

    Pairs of one kind can only overlap in a row of one symbol; there every other one is taken.
    """
    new = np.ones(len(order), bool)
    new[1:] = order[1:] != order[:-1]
    starts = np.flatnonzero(new)
    value = order[starts]
    high = value >= 0
    high[1:] &= value[1:] > value[:-1]
    high[:-1] &= value[:-1] > value[1:]
    row, place = _ranges(np.diff(np.append(starts, len(order))))
    return np.flatnonzero(high[row] & (place % 2 == 0))


def _joined(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Stretches of equal period that share a whole period or more, as one; rows of start, end, period."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    base = period * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(base + end) - base
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(period) != 0) | (start[1:] > reach[:-1] - period[1:])
    last = np.append(np.flatnonzero(new)[1:], len(start)) - 1
    return np.stack([start[new], reach[last], period[new]]) if len(start) else np.zeros((3, 0), np.int64)


def grammar_runs(items: np.ndarray, piece: np.ndarray, least: int, copies: int) -> np.ndarray:
    """All runs within the pieces of a sequence: rows of start, end and smallest period."""
    symbol, place = np.unique(items, return_inverse=True)[1].astype(np.int64), np.arange(len(items))
    ranks = Ranks(items, int(np.bincount(piece).max(initial=0)))
    length, found = np.ones(len(items), np.int64), []
    while len(symbol) > 1:
        # Symbols are numbered anew in every round, so that pairs of them fit in 64 bits.
        pairs = symbol[:-1] * (symbol.max() + 1) + symbol[1:]
        kinds, at, kind, count = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
        size = length[at] + length[at + 1]
        order = np.empty(len(kinds), np.int64)
        order[np.lexsort((mix(kinds.astype(np.uint64) + np.uint64(1)), -size, count))] = np.arange(len(kinds))
        order = np.where(piece[place[:-1]] == piece[place[1:]], order[kind], -1)
        taken = _chosen(order)
        if not taken.size:
            break
        rule, source, use = np.unique(kind[taken], return_index=True, return_inverse=True)
        source = taken[source]
        first, middle = place[source], place[source + 1]
        end = middle + length[source + 1]
        searched = np.flatnonzero(end - first >= least)
        cuts = np.cumsum((end - first)[searched] // copies) // TRIED
        for part in np.split(searched, np.flatnonzero(np.diff(cuts)) + 1) if searched.size else []:
            own, low, high, q = _across(ranks, first[part], middle[part], end[part], least, copies)
            if own.size:
                own = part[own]
                found.append(_everywhere(own, low - first[own], high - first[own], q, use, place[taken], len(rule)))
        symbol[taken] = len(kinds) + symbol.max() + 1 + use
        length[taken] += length[taken + 1]
        stay = np.ones(len(symbol), bool)
        stay[taken + 1] = False
        symbol, place, length = np.unique(symbol[stay], return_inverse=True)[1], place[stay], length[stay]
    return _joined(*(np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)))


def _everywhere(own: np.ndarray, low: np.ndarray, high: np.ndarray, q: np.ndarray, use: np.ndarray, place: np.ndarray, rules: int) -> np.ndarray:
    """Runs found in symbols ``own``, carried over to all places where these stand."""
    order = np.argsort(use, kind="stable")
    count = np.bincount(use, minlength=rules)
    run, nth = _ranges(count[own])
    to = place[order[(np.cumsum(count) - count)[own][run] + nth]]
    return np.stack([low[run] + to, high[run] + to, q[run]])


def find_runs(texts: list[list[bytes]], least: int = 24, copies: int = 3) -> list[np.ndarray]:
    """For each list of words its runs: rows of start, length and period, by start and period.

    In a run, ``least - least // copies`` words or more are followed by the same words one
    period later. Words outside such twice-found stretches can't belong to a run and don't
    enter the grammar.
    """
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    items = np.fromiter((known.setdefault(w, len(known)) for words in texts for w in words), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    gram = least - least // copies
    out = [np.zeros((3, 0), np.int64)] * len(texts)
    starts = np.arange(max(0, len(items) - gram + 1))
    starts = starts[owner[starts] == owner[starts + gram - 1]]
    if not starts.size:
        return out
    hashes = Rolling(mix(items.astype(np.uint64) + np.uint64(1))).of(starts, starts + gram)
    starts = starts[repeated(mix(hashes ^ mix(owner[starts].astype(np.uint64) + np.uint64(1))))]
    edge = np.zeros(len(items) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + gram, -1)
    inside = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    if not inside.size:
        return out
    piece = np.zeros(len(inside), np.int64)
    piece[1:] = np.cumsum((np.diff(inside) > 1) | (np.diff(owner[inside]) > 0))
    start, end, period = grammar_runs(items[inside], piece, least, copies)
    text, length = owner[inside[start]], end - start
    start = inside[start] - (np.cumsum(sizes) - sizes)[text]
    order = np.lexsort((period, start, text))
    cuts = np.searchsorted(text[order], np.arange(len(texts) + 1))
    runs = np.stack([start, length, period])[:, order]
    return [runs[:, a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of about a megabyte."""
    held, size = [], 0
    for text in texts:
        words = (text.as_py() or "").encode().split()
        held.append(words)
        size += text.as_buffer().size if text.is_valid else 0
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, with only the first period of each run."""
    if runs.shape[1]:
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[0] + runs[2], 1)
        np.add.at(edge, runs[0] + runs[1], -1)
        words = compress(words, (np.cumsum(edge[:-1]) == 0).tolist())
    return b" ".join(words).decode()


def word_runs(text: Column, least: int = 24, copies: int = 3) -> Column:
    """Find and collapse the stretches of ``text`` in which the same words repeat.

    A run is a stretch of at least ``least`` words and at least ``copies`` times its smallest
    period (3 or more), that can't be made longer without breaking the period. Returns a
    struct: ``runs`` (``start`` as the number of a word from 0, ``length`` and ``period`` in
    words, by start and then period) and ``collapsed``, the text's words joined by single
    spaces without those that lie in a run after its first period. Words are separated by
    ASCII white space and compared byte by byte. Null and empty texts have no runs and
    collapse to an empty text. Each text is read whole, apart from all others, so repeated
    rows have equal results; memory follows the longest text.
    """
    if copies < 3 or least < copies:
        raise ValueError("copies must be at least 3, and least no fewer than copies")
    runs_of = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def searched(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for held in _blocks(texts):
            for words, own in zip(held, find_runs(held, least, copies)):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in own.T.tolist()])
                collapsed.append(without_repeats(words, own))
        return pa.StructArray.from_arrays([pa.array(runs, runs_of), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return searched(F.coalesce(text, F.lit("")))
