"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.components import components
from bizmetrics.llm.frames import spread_join, store

#: Runs of more fingerprints than this are linked by a search instead of pair by pair.
LONG_RUN = 32


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, as a signed number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n
    )
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the fewest segments of which one differs in a bit at most.

    ``k`` segments that each differ in two bits or more make ``2 k`` different bits.
    """
    k = max_bits // 2 + 1
    bounds = [64 * i // k for i in range(k + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _variants(print_: Column, parts: list[tuple[int, int]]) -> Column:
    """For each bit, the segment that holds it without that bit, tagged with the bit."""
    keys = []
    for low, width in parts:
        part = F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            rest = part.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit)))
            keys.append(F.struct(F.lit(low + bit).cast("byte").alias("bit"), rest.alias("rest")))
    return F.array(*keys)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows as arrays that never cut a run of equal keys."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        change = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0))
        if held and (held[-1][0][-1], held[-1][1][-1]) != (rows[0][0], rows[1][0]):
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
        if change.size:
            cut = change[-1] + 1
            held.append(tuple(x[:cut] for x in rows))
            yield tuple(map(np.concatenate, zip(*held)))
            held = [tuple(x[cut:] for x in rows)]
        else:
            held.append(rows)
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _first_bit(differing: np.ndarray, parts: list[tuple[int, int]]) -> np.ndarray:
    """The tag of the first variant that two fingerprints share, from their differing bits."""
    tag = np.full(len(differing), -1)
    for low, width in reversed(parts):
        part = (differing >> np.uint64(low)) & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(part)
        at = np.where(ones == 1, np.bitwise_count(part - np.uint64(1)), 0)
        tag = np.where(ones <= 1, low + at, tag)
    return tag


def _spanning(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``, one fewer than there are at most."""
    left = prints
    while left.size:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            found = left[near]
            if found.size:
                yield np.full(found.size, at), found
                queue.extend(found)
                left = left[~near]


def _link(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    parts = segments(max_bits)
    for bits, rest, signed in _runs(batches):
        prints = signed.view(np.uint64)
        new = np.concatenate(([True], (np.diff(bits) != 0) | (np.diff(rest) != 0)))
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(new)))
        pairs = []
        for i in np.flatnonzero(lengths > LONG_RUN):
            pairs += _spanning(prints[starts[i] : starts[i] + lengths[i]], max_bits)
        run = np.repeat(np.where(lengths > LONG_RUN, -1, np.arange(len(starts))), lengths)
        for shift in range(1, LONG_RUN):
            same = np.flatnonzero((run[shift:] == run[:-shift]) & (run[shift:] >= 0))
            if not same.size:
                break
            a, b = prints[same], prints[same + shift]
            near = np.bitwise_count(a ^ b) <= max_bits
            near[near] = _first_bit((a ^ b)[near], parts) == bits[same][near]
            if near.any():
                pairs.append((a[near], b[near]))
        if pairs:
            u, v = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    The 64 bits are cut into so few segments that two near fingerprints agree in one of
    them but for one bit. Every fingerprint is indexed under each segment without each of
    its bits, equal keys are brought together, and the full distance is checked. Only
    distinct fingerprints are indexed, so exact copies cost nothing; a run of near copies
    under one key is connected by a search that gives no more links than it has members.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least id in its group. A text with fewer than ``shingle`` words
    is one shingle. Null and empty texts have the fingerprint zero, which links like any
    other. Rows without an id keep a null id; other columns are ignored.
    """

    @F.pandas_udf("bigint")
    def print_of(texts):
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    printed = store(docs.select(F.col(id_col).alias("id"), print_of(text).alias("print")), "simhash")
    prints = printed.groupBy("print").agg(F.min("id").alias("id"))
    keyed = prints.select(F.explode(_variants(F.col("print"), segments(max_bits))).alias("k"), "print")
    together = keyed.select("k.*", "print").repartition("bit", "rest").sortWithinPartitions("bit", "rest")
    links = together.mapInArrow(lambda rows: _link(rows, max_bits), "u bigint, v bigint")
    rooted = prints.join(components(links).withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    groups = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    of_print = spread_join(rooted.select("print", "root"), groups, "root").select("print", "component_id")
    return spread_join(printed, of_print, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
