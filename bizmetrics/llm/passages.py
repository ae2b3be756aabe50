"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import combinations, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bizmetrics.llm.exchange import (
    ANSWERED,
    ASKED,
    Questions,
    answer,
    chunked,
    in_order,
    named,
    result,
    result_schema,
)
from bizmetrics.llm.texts import Rolling, Texts


def difference_cover(period: int) -> list[int]:
    """The smallest set whose differences take every value modulo ``period``."""
    size = 1
    while True:
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)
        size += 1


class _Words:
    """A chunk's words and the hashes of their windows."""

    def __init__(self, texts: Texts):
        self.starts, self.ends, self.at = texts.words()
        self.hashes = Rolling(texts.rolling().of(self.starts, self.ends))
        counts = np.diff(self.at)
        self.place = np.arange(len(self.starts)) - np.repeat(self.at[:-1], counts)
        self.left = np.repeat(self.at[1:], counts) - np.arange(len(self.starts))

    def windows(self, starts: np.ndarray, size: int) -> np.ndarray:
        return self.hashes.of(starts, starts + size)


def _cut_out(texts: Texts, i: int, starts: np.ndarray, keep: np.ndarray) -> str:
    """Text ``i`` without the words that are not kept and the white space after them."""
    first, end = texts.bounds[i : i + 2]
    edges = np.concatenate(([first], starts[1:], [end])) if len(starts) else np.array([first, end])
    kept = np.repeat(keep if len(starts) else [True], np.diff(edges))
    return texts.data[first:end][kept].tobytes().decode()


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    carry: list[str] | None = None,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words found more than once.

    Shorter windows are hashed first, only at places of a document whose number modulo a
    period is in a difference cover. Whatever the places of two equal passages, some shift
    within the period brings both to hashed places, so they share such an anchor. Around
    anchors that occur twice, the full windows are hashed and counted over the corpus.

    Returns one row per input row: the id, the columns in ``carry``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces, or with
    ``keep_layout`` as they stood, with the white space after each. All copies of a
    passage go, the first included. Null and empty texts have no words; repeated rows are
    copies of each other; other columns are ignored. Windows are compared by 64-bit hashes.
    """
    carry = carry or []
    period = max(1, min(31, window * 3 // 5))
    anchor = window - period + 1
    cover = np.zeros(period, bool)
    cover[difference_cover(period)] = True
    rows, buckets = chunked(docs, id_col, text_col, carry)

    def anchors(words: _Words) -> tuple[np.ndarray, Questions]:
        at = np.flatnonzero(cover[words.place % period] & (words.left >= anchor))
        return at, Questions(words.windows(at, anchor), buckets)

    def candidates(words: _Words, at: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, Questions]:
        """Windows that hold an anchor found twice within a period of their start."""
        edge = np.zeros(len(words.place) + 1, np.int32)
        np.add.at(edge, np.maximum(at[known] - period + 1, at[known] - words.place[at[known]]), 1)
        np.add.at(edge, at[known] + 1, -1)
        starts = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (words.left >= window))
        return starts, Questions(words.windows(starts, window), buckets)

    def ask_anchors(chunk: pa.Table) -> pa.Table:
        return anchors(_Words(in_order(chunk)[1]))[1].ask(chunk.column("chunk")[0].as_py())

    def ask_windows(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not (chunk.num_rows and answers.num_rows):
            return Questions(np.zeros(0, np.uint64), buckets).ask(0)
        words = _Words(in_order(chunk)[1])
        at, asked = anchors(words)
        known = asked.answered(answers)
        memo = np.packbits(known).tobytes()
        return candidates(words, at, known)[1].ask(chunk.column("chunk")[0].as_py(), memo)

    def remove(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, texts = in_order(chunk)
        words = _Words(texts)
        gone = np.zeros(len(words.starts) + 1, np.int32)
        if answers.num_rows:
            at, _ = anchors(words)
            memo = next(m for m in answers.column("memo").to_pylist() if m is not None)
            starts, asked = candidates(words, at, np.unpackbits(np.frombuffer(memo, np.uint8), count=len(at)).astype(bool))
            found = starts[asked.answered(answers)]
            np.add.at(gone, found, 1)
            np.add.at(gone, found + window, -1)
        keep = np.cumsum(gone[:-1]) == 0
        kept = []
        for i, (a, b) in enumerate(zip(words.at[:-1], words.at[1:])):
            if keep_layout:
                kept.append(_cut_out(texts, i, words.starts[a:b], keep[a:b]))
                continue
            own = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().split()
            kept.append(b" ".join(compress(own, keep[a:b].tolist())).decode())
        left = np.concatenate(([0], np.cumsum(keep)))[words.at]
        n_words = np.diff(words.at)
        columns = {"n_words": pa.array(n_words), "n_removed": pa.array(n_words - np.diff(left)), "kept": pa.array(kept, pa.string())}
        return result(chunk, columns)

    chunks = rows.groupBy("chunk")
    known = chunks.applyInArrow(ask_anchors, ASKED).groupBy("bucket").applyInArrow(answer, ANSWERED)
    asked = chunks.cogroup(known.groupBy("chunk")).applyInArrow(ask_windows, ASKED)
    found = asked.groupBy("bucket").applyInArrow(answer, ANSWERED)
    schema = result_schema(rows, "n_words bigint, n_removed bigint, kept string")
    return named(chunks.cogroup(found.groupBy("chunk")).applyInArrow(remove, schema), id_col, carry)
