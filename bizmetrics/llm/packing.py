"""Packing documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.llm.bpe import SPACE, byte_characters
from bizmetrics.llm.frames import store

#: How byte-level tokenizers cut a text before merging: words first, as they are most frequent.
#: The group needs no backtracking or looking ahead, so it is searched as one, which is much faster.
PATTERN = r"""(?: ?\p{L}+|'(?:[sdmt]|ll|ve|re)| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s++$|\s+(?!\S)|\s"""
#: White space of 10,000 characters or more.
LONG_SPACE = re.compile(f"(?<!{SPACE.pattern[:-1]}){SPACE.pattern[:-1]}{{10000,}}")

Bins = list[list[int]]


@lru_cache(2)
def _encodings(tokenizer: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """A byte-level tokenizer file as ranked byte strings: one that cuts texts, one that doesn't."""
    told = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in told["added_tokens"]}
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in told["model"]["vocab"].items() if t not in special}
    return (
        tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special),
        tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}),
    )


def token_ids(text: str, encodings: tuple[tiktoken.Encoding, tiktoken.Encoding]) -> np.ndarray:
    """Ids of ``text``. White space too long for the pattern's search is encoded apart."""
    cutting, whole = encodings
    try:
        return cutting.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        pass
    special = tuple(cutting.special_tokens_set)
    out, last = [], 0
    for m in LONG_SPACE.finditer(text):
        # The pattern leaves the last space to the word that follows.
        end = m.end() - (m.end() < len(text) and not text.startswith(special, m.end()))
        out += [cutting.encode_to_numpy(text[last : m.start()], allowed_special="all"), whole.encode_to_numpy(text[m.start() : end])]
        last = end
    return np.concatenate([*out, cutting.encode_to_numpy(text[last:], allowed_special="all")])


def _cut(text: str, encodings: tuple[tiktoken.Encoding, tiktoken.Encoding], size: int, end_id: int) -> list[dict]:
    """Pieces of one document: all of ``size`` tokens but the first, which has the rest."""
    ids = np.append(token_ids(text, encodings), end_id).astype("<u4")
    first = len(ids) % size or size
    bounds = [0, *range(first, len(ids) + 1, size)]
    return [
        {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
    ]


def _best_fit(bins: Bins, items: list[int], lengths: list[int], size: int) -> Bins:
    """Put ``items``, longest first, each into the fullest bin that still has room."""
    # Free room and the bin's number in one integer each, which sort faster than pairs.
    room = sorted([(size - sum([lengths[i] for i in b]) << 32) + k for k, b in enumerate(bins)])
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        need = lengths[i] << 32
        at = bisect_left(room, need)
        if at < len(room):
            free = room.pop(at)
            bins[free & 0xFFFFFFFF].append(i)
        else:
            free = (size << 32) + len(bins)
            bins.append([i])
        insort(room, free - need)
    return bins


def _fill(bins: Bins, items: list[int], lengths: list[int], size: int) -> list[int]:
    """Swap documents in ``bins`` for longer ones among ``items`` that still fit; returns what is left over."""
    free = sorted((lengths[i], i) for i in items)
    for held in bins:
        room = size - sum([lengths[i] for i in held])
        for k, i in enumerate(held if room else []):
            at = bisect_left(free, (lengths[i] + room + 1, -1)) - 1
            if at >= 0 and free[at][0] > lengths[i]:
                longer, held[k] = free.pop(at)
                insort(free, (lengths[i], i))
                room -= longer - lengths[i]
    return [i for _, i in free]


def _cross(one: Bins, other: Bins, lengths: list[int], size: int, random: np.random.Generator) -> Bins:
    """A child of two packings: whole well-filled bins of ``other`` put into ``one``.

    The bins of ``one`` that hold any of the same documents are taken out, and so is the
    emptiest tenth of the rest. Documents that this leaves without a place fill up the bins
    in exchange for shorter ones; those still without one are put back by best fit.
    """
    filled = np.array([sum([lengths[i] for i in b]) for b in other])
    chosen = np.flatnonzero((filled >= np.median(filled)) & (random.random(len(filled)) < 0.5))
    bins = [list(other[k]) for k in chosen]
    have = {i for b in bins for i in b}
    kept = sorted((b for b in one if have.isdisjoint(b)), key=lambda b: -sum([lengths[i] for i in b]))
    bins += [list(b) for b in kept[: len(kept) * 9 // 10]]
    have = {i for b in bins for i in b}
    left = _fill(bins, [i for i in range(len(lengths)) if i not in have], lengths, size)
    return _best_fit(bins, left, lengths, size)


def _fitness(bins: Bins, lengths: list[int], size: int) -> float:
    """Mean squared filling: fewer and fuller bins are better."""
    return sum((sum([lengths[i] for i in b]) / size) ** 2 for b in bins) / max(1, len(bins))


def evolve(lengths: list[int], elites: list[Bins], size: int, seed: int, members: int = 6, rounds: int = 20) -> Bins:
    """The best packing found from ``elites`` by a grouping genetic algorithm.

    It ends early when the packing needs no more bins than the total length does.
    """
    random = np.random.default_rng(seed)
    least = -(-sum(lengths) // size)
    people = elites or [_best_fit([], list(range(len(lengths))), lengths, size)]
    while len(people) < members and min(map(len, people)) > least:
        mixed = random.permutation(len(lengths)).tolist()
        people.append(_best_fit(_best_fit([], mixed[: len(mixed) // 2], lengths, size), mixed[len(mixed) // 2 :], lengths, size))
    scored = sorted(((_fitness(p, lengths, size), n, p) for n, p in enumerate(people)), reverse=True)
    for step in range(rounds):
        if min(len(p) for _, _, p in scored) <= least:
            break
        a, b = random.choice(len(scored), 2, replace=False)
        child = _cross(scored[min(a, b)][2], scored[max(a, b)][2], lengths, size, random)
        scored[-1] = (_fitness(child, lengths, size), len(people) + step, child)
        scored.sort(reverse=True)
    return min((p for _, _, p in scored), key=len)


def _island(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """One more epoch of one island: its elite, and those that came from its neighbour."""
    row = rows.iloc[0]
    elites = []
    for bins in rows["bins"]:
        if bins is not None and len(bins):
            order = np.argsort(bins, kind="stable")
            elites.append([x.tolist() for x in np.split(order, np.flatnonzero(np.diff(np.asarray(bins)[order])) + 1)])
    best = evolve([int(x) for x in row["lengths"]], elites, size, int(row["shard"] * 8 + row["island"]) % (1 << 32))
    bins = np.empty(len(row["lengths"]), np.int32)
    for k, b in enumerate(best):
        bins[b] = k
    return pd.DataFrame(
        {"shard": [row["shard"]], "island": [row["island"]], "keys": [row["keys"]], "lengths": [row["lengths"]], "bins": [bins], "used": [len(best)]}
    )


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 2,
    shard_size: int = 3000,
    islands: int = 2,
    epochs: int = 2,
) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``size`` tokens as found.

    A document is its token ids and ``end_id``. Only one longer than ``size`` is cut, into
    pieces of ``size`` tokens after a first that may be shorter. Full pieces are sequences of
    their own. The others are dealt at random into shards of about ``shard_size``; several
    islands work on every shard, and between epochs each sends its best packing to the next.

    Returns one row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Null and empty texts are one piece with the end token
    alone; repeated rows and null ids are packed like others; other columns are ignored.
    """

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        encodings = _encodings(tokenizer)
        kind = pa.list_(pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}))
        return pa.array([_cut(t.as_py() or "", encodings, size, end_id) for t in texts], kind)

    cut_up = docs.select(F.col(id_col).alias("id"), cut(F.coalesce(F.col(text_col), F.lit(""))).alias("cut"))
    pieces = store(cut_up.select("id", F.explode("cut").alias("p")).select("id", "p.*", F.monotonically_increasing_id().alias("key")), "packing")
    partial = pieces.filter(F.col("length") < size)
    shards = max(1, round(partial.count() / shard_size))
    dealt = partial.select(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"), F.struct("key", "length").alias("item"))
    lists = dealt.groupBy("shard").agg(F.array_sort(F.collect_list("item")).alias("items"))
    state = lists.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
        F.col("items.key").alias("keys"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<int>").alias("bins"),
    )
    kind = "shard bigint, island int, keys array<bigint>, lengths array<bigint>, bins array<int>, used int"
    for epoch in range(epochs):
        if epoch:
            to = F.explode(F.array(F.col("island"), (F.col("island") + 1) % islands))
            state = state.withColumn("island", to)
        state = state.groupBy("shard", "island").applyInPandas(lambda rows: _island(rows, size), kind)
    best = state.groupBy("shard").agg(F.min_by(F.struct("keys", "bins"), F.struct("used", "island")).alias("b"))
    placed = best.select("shard", F.explode(F.arrays_zip("b.keys", "b.bins")).alias("x")).select(
        F.col("x.keys").alias("key"), (F.col("shard") * (1 << 32) + F.col("x.bins")).alias("bin")
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("key")
    # Sequences of partial pieces have even numbers, full pieces odd ones.
    rows = pieces.join(placed, "key", "left").withColumn(
        "sequence_id", F.coalesce(F.col("bin") * 2, F.col("key") * 2 + 1)
    )
    return rows.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id",
        (F.sum("length").over(in_sequence) - F.col("length")).alias("offset"),
    )
