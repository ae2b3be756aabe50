"""Removal of byte strings that occur more than once in a corpus, by merging sorted suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bizmetrics.llm.exchange import (
    ANSWERED,
    ASKED,
    Questions,
    answer,
    chunked,
    in_order,
    named,
    repeated,
    result,
    result_schema,
    table,
)
from bizmetrics.llm.texts import OF_BYTE, Rolling, Texts, mix

GRAM = 32
NONE = np.uint64((1 << 64) - 1)
#: Stretches around an anchor found more often than this are not merged in one place.
CROWD = 10_000
COUNTED = f"{ASKED}, counts binary"
CROWDS = f"{ANSWERED}, crowded binary"
#: A row holds either a run of stretches or hashes of windows.
RUNS = "bucket int, chunk int, shared binary, lengths binary, rest binary, hashes binary, twice binary, memo binary"


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are given."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differing.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as prefix lengths shared with the one before, lengths, and the rest."""
    shared = [0, *map(common, strings, strings[1:])][: len(strings)]
    rest = b"".join(s[n:] for s, n in zip(strings, shared))
    return np.array(shared, np.int32).tobytes(), np.array(list(map(len, strings)), np.int32).tobytes(), rest


def front_decode(shared: bytes, lengths: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings again, each with the prefix length shared with the one before."""
    last, at = b"", 0
    for n, size in zip(np.frombuffer(shared, np.int32).tolist(), np.frombuffer(lengths, np.int32).tolist()):
        last = last[:n] + rest[at : at + size - n]
        at += size - n
        yield last, n


def merge(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs with a loser tree: each string, its run, and the prefix shared with
    the string before it.

    Every loser is kept with the prefix that it shares with the winner. Of two strings, the
    one that shares more with the last output comes first; only if they share the same are
    they compared, from there on, so that no known prefix is read again.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (None, -1, -1)

    def head(run: int) -> tuple[bytes | None, int, int]:
        got = next(runs[run], None)
        return end if got is None else (got[0], run, got[1])

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """(winner, loser) of two strings, given what each shares with the last output."""
        if a[2] != b[2]:
            return (a, b) if a[2] > b[2] else (b, a)
        if a[0] is None:
            return a, b
        n = common(a[0], b[0], a[2])
        if a[0][n : n + 1] <= b[0][n : n + 1]:
            return a, (b[0], b[1], n)
        return b, (a[0], a[1], n)

    losers = [end] * size

    def build(node: int) -> tuple:
        if node >= size:
            return head(node - size) if node - size < len(runs) else end
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    best = build(1)
    while best[0] is not None:
        yield best
        node, best = (best[1] + size) // 2, head(best[1])
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, none: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, none)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, 1).ravel()
    back = pick.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


class _Anchors:
    """The least hash of a short string within each window: equal windows have equal ones."""

    def __init__(self, texts: Texts, window: int, buckets: int):
        size = len(texts.data)
        gram = min(GRAM, window)
        self.key = chosen = np.zeros(0, np.uint64)
        left = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - np.arange(size)
        self.inside = left[: max(0, size - window + 1)] >= window
        if size >= window:
            at = np.arange(size - gram + 1)
            hashes = np.where(left[: len(at)] >= gram, texts.rolling().of(at, at + gram), NONE)
            width = window - gram + 1
            least = _sliding(hashes, width, np.minimum, NONE)
            padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
            chosen = hashes[(hashes == _sliding(padded, width, np.maximum, np.uint64(0))) & (hashes != NONE)]
            # Least hashes are all small; mixed again they spread over the buckets.
            self.key, chosen = mix(least), mix(chosen)
        self.asked = Questions(chosen, buckets)

    def ask(self, chunk: int) -> pa.Table:
        """The question about all anchors, with how often each occurs in the chunk."""
        counts, cuts = self.asked.counts.astype(np.uint32), self.asked.cuts
        own = [counts[i:j].tobytes() for i, j in zip(cuts, cuts[1:]) if i < j]
        return self.asked.ask(chunk).append_column("counts", pa.array(own, pa.binary()))

    def answered(self, answers: pa.Table) -> np.ndarray:
        """Two rows of one truth value per distinct anchor: found again, and crowded."""
        out = np.zeros((2, len(self.asked.values)), bool)
        for row, column in zip(out, ("bits", "crowded")):
            bits = pa.table({"bucket": answers.column("bucket"), "bits": answers.column(column)})
            row[self.asked.where] = self.asked.answered(bits)
        return out

    def windows(self, known: np.ndarray) -> np.ndarray:
        """Whether each window has a known anchor and lies within one text."""
        values = self.asked.values[known]
        if not len(values):
            return np.zeros(len(self.inside), bool)
        place = np.minimum(np.searchsorted(values, self.key), len(values) - 1)
        return self.inside & (values[place] == self.key)

    def contexts(self, known: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of windows and anchor of each stretch of windows with a known anchor."""
        wanted = self.windows(known)
        if not wanted.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64), self.key[:0]
        change = np.ones(len(wanted), bool)
        change[1:] = (self.key[1:] != self.key[:-1]) | (wanted[1:] != wanted[:-1])
        first = np.flatnonzero(change)
        counts = np.diff(np.append(first, len(wanted)))
        first, counts = first[wanted[first]], counts[wanted[first]]
        pieces = -(-counts // window)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(first, pieces) + step * window
        sizes = np.minimum(np.repeat(counts, pieces) - step * window, window)
        return starts, sizes, self.key[starts]


def _answer_anchors(asked: pa.Table, crowd: int) -> pa.Table:
    """Answer which anchors of one bucket occur again, and which more than ``crowd`` times."""
    hashes, counts = (
        [np.frombuffer(x, kind) for x in asked.column(name).to_pylist()]
        for name, kind in (("hashes", np.uint64), ("counts", np.uint32))
    )
    _, where = np.unique(np.concatenate(hashes), return_inverse=True)
    crowded = np.bincount(where, np.concatenate(counts))[where] > crowd
    bits = [np.packbits(x).tobytes() for x in np.split(crowded, np.cumsum([len(h) for h in hashes])[:-1])]
    return answer(asked).append_column("crowded", pa.array(bits, pa.binary()))


class _Runs:
    """A chunk's stretches of windows as sorted strings for each bucket, without repeats.

    Of windows with a crowded anchor it holds the starts and hashes instead.
    """

    def __init__(self, texts: Texts, anchors: _Anchors, known: np.ndarray, window: int, buckets: int):
        found, crowded = known
        self.buckets = buckets
        self.crowded = np.flatnonzero(anchors.windows(crowded))
        hashes = texts.rolling().of(self.crowded, self.crowded + window) if len(self.crowded) else np.zeros(0, np.uint64)
        self.asked = Questions(hashes, buckets)
        self.starts, self.sizes, key = anchors.contexts(found & ~crowded, window)
        bucket = ((key >> np.uint64(32)).astype(np.int64) * buckets) >> 32
        data = texts.data.tobytes()
        self.of_bucket: dict[int, dict[bytes, list[int]]] = {}
        for i, (b, a, n) in enumerate(zip(bucket.tolist(), self.starts.tolist(), self.sizes.tolist())):
            self.of_bucket.setdefault(b, {}).setdefault(data[a : a + n + window - 1], []).append(i)

    def send(self, chunk: int, memo: bytes) -> pa.Table:
        rows = []
        for b, found in self.of_bucket.items():
            strings = sorted(found)
            shared, lengths, rest = front_code(strings)
            twice = np.packbits([len(found[s]) > 1 for s in strings]).tobytes()
            rows.append({"bucket": b, "chunk": chunk, "shared": shared, "lengths": lengths, "rest": rest, "twice": twice, "memo": None if rows else memo})
        # Buckets of hashes are numbered after those of stretches.
        rows += [{**r, "bucket": r["bucket"] + self.buckets} for r in self.asked.ask(chunk, memo).to_pylist()]
        return table(rows, RUNS)

    def crowded_again(self, answers: pa.Table) -> np.ndarray:
        """Starts of the windows with a crowded anchor that occur more than once."""
        bucket = pc.subtract(answers.column("bucket"), self.buckets)
        own = pa.table({"bucket": bucket, "bits": answers.column("bits")}).filter(pc.greater_equal(bucket, 0))
        return self.crowded[self.asked.answered(own)]


def _merge_bucket(asked: pa.Table, window: int) -> pa.Table:
    """Merge the runs of one bucket and tell which windows in them occur more than once."""
    rows = asked.to_pylist()
    twice = [np.unpackbits(np.frombuffer(r["twice"], np.uint8)).tolist() for r in rows]
    distinct: list[bytes] = []
    often: list[bool] = []
    of_run: list[list[int]] = [[] for _ in rows]
    for string, run, shared in merge([front_decode(r["shared"], r["lengths"], r["rest"]) for r in rows]):
        if distinct and shared == len(string) == len(distinct[-1]):
            often[-1] = True
        else:
            distinct.append(string)
            often.append(False)
        often[-1] |= bool(twice[run][len(of_run[run])])
        of_run[run].append(len(distinct) - 1)
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    sizes = lengths - window + 1
    first = np.cumsum(lengths) - lengths
    before = np.cumsum(sizes) - sizes
    starts = np.arange(sizes.sum()) + np.repeat(first - before, sizes)
    hashes = Rolling(OF_BYTE[np.frombuffer(b"".join(distinct), np.uint8)]).of(starts, starts + window)
    found = repeated(hashes) | np.repeat(np.array(often), sizes)
    out = []
    for row, own in zip(rows, of_run):
        bits = np.packbits(np.concatenate([found[before[i] : before[i] + sizes[i]] for i in own])).tobytes()
        out.append({"bucket": row["bucket"], "chunk": row["chunk"], "bits": bits, "memo": row["memo"]})
    return table(out, ANSWERED)


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 200,
    carry: list[str] | None = None,
) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes found more than once.

    Within each window the short string with the least hash is its anchor. Windows whose
    anchor occurs only once cannot repeat. The stretches of windows around other anchors are
    suffixes cut to the length that matters: every chunk of documents sorts its own, sends
    them front-coded to the bucket of their anchor, and the bucket merges the sorted runs
    by their common prefixes. Equal stretches fall together; the windows in those that are
    left are compared by a 64-bit hash. An anchor that very many documents hold between
    different texts would fill one bucket: the windows around it are hashed by their chunks
    instead, and the hashes dealt over all buckets.

    Returns one row per input row: the id, the columns in ``carry``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the other bytes, which may
    cut a character. All copies go, the first included. Null and empty texts have no bytes;
    repeated rows are copies of each other; other columns are ignored.
    """
    carry = carry or []
    rows, buckets = chunked(docs, id_col, text_col, carry)
    crowd = CROWD

    def ask_anchors(chunk: pa.Table) -> pa.Table:
        return _Anchors(in_order(chunk)[1], window, buckets).ask(chunk.column("chunk")[0].as_py())

    def send_runs(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not (chunk.num_rows and answers.num_rows):
            return table([], RUNS)
        texts = in_order(chunk)[1]
        anchors = _Anchors(texts, window, buckets)
        known = anchors.answered(answers)
        runs = _Runs(texts, anchors, known, window, buckets)
        return runs.send(chunk.column("chunk")[0].as_py(), np.packbits(known).tobytes())

    def settle(asked: pa.Table) -> pa.Table:
        return answer(asked) if asked.column("hashes")[0].is_valid else _merge_bucket(asked, window)

    def remove(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, texts = in_order(chunk)
        gone = np.zeros(len(texts.data) + 1, np.int32)
        if answers.num_rows:
            anchors = _Anchors(texts, window, buckets)
            memo = next(m for m in answers.column("memo").to_pylist() if m is not None)
            known = np.unpackbits(np.frombuffer(memo, np.uint8), count=2 * len(anchors.asked.values)).astype(bool)
            runs = _Runs(texts, anchors, known.reshape(2, -1), window, buckets)
            again = runs.crowded_again(answers)
            gone[again] += 1
            gone[again + window] -= 1
            for row in answers.filter(pc.less(answers.column("bucket"), buckets)).select(["bucket", "bits"]).to_pylist():
                bits, at = np.unpackbits(np.frombuffer(row["bits"], np.uint8)), 0
                for _, places in sorted(runs.of_bucket[row["bucket"]].items()):
                    size = int(runs.sizes[places[0]])
                    found = np.flatnonzero(bits[at : at + size])
                    at += size
                    for i in places if found.size else ():
                        gone[runs.starts[i] + found] += 1
                        gone[runs.starts[i] + found + window] -= 1
        keep = np.cumsum(gone[:-1]) == 0
        first = ~keep
        first[1:] &= keep[:-1]
        inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(keep))]
        first[inner] = ~keep[inner]
        total = [np.concatenate(([0], np.cumsum(x)))[texts.bounds] for x in (~keep, first)]
        kept = [texts.data[a:b][keep[a:b]].tobytes() for a, b in zip(texts.bounds, texts.bounds[1:])]
        n_removed, n_spans = (pa.array(np.diff(t)) for t in total)
        columns = {"n_bytes": pa.array(np.diff(texts.bounds)), "n_removed": n_removed, "n_spans": n_spans, "kept": pa.array(kept, pa.binary())}
        return result(chunk, columns)

    chunks = rows.groupBy("chunk")
    known = chunks.applyInArrow(ask_anchors, COUNTED).groupBy("bucket").applyInArrow(lambda asked: _answer_anchors(asked, crowd), CROWDS)
    sent = chunks.cogroup(known.groupBy("chunk")).applyInArrow(send_runs, RUNS)
    found = sent.groupBy("bucket").applyInArrow(settle, ANSWERED)
    schema = result_schema(rows, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return named(chunks.cogroup(found.groupBy("chunk")).applyInArrow(remove, schema), id_col, carry)
