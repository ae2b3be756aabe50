"""Document fingerprints by consistent weighted sampling of words and word pairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.llm.frames import store
from bizmetrics.llm.texts import Rolling, blocks, mix

SAMPLES = 64
#: Each sample multiplies the terms' hashes by an odd number of its own.
FACTORS = np.random.Generator(np.random.PCG64(8)).integers(1, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Terms drawn for together, to bound the memory that a long text takes.
TOGETHER = 512
#: Texts compared together by one task.
GROUP = 256


def _exponential(hashes: np.ndarray) -> np.ndarray:
    """Exponential draws that grow with the hashes."""
    return -np.log(1 - ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)


def gamma_draws(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The draws (a, r, d) of terms from their hashes in a sample.

    Consistent weighted sampling draws r and c from the gamma distribution of shape two and
    b evenly from 0 to 1. A term of weight w then stands on step ``floor(ln w / r + b)`` and
    competes with ``c * exp(-r * (step - b + 1))``. With weight 1 the step is 0, and what
    competes is an exponential draw, a. So we draw a first, and r and c given a:
    ``r = ln(1 + e / a) + d`` and ``c = a + e``, with exponential e and d, and ``b = d / r``.
    That is the same joint distribution, and terms of weight 1 need no draw but a.
    """
    more = mix(hashes + GOLDEN)
    a, e, d = _exponential(hashes), _exponential(more), _exponential(more << np.uint64(32))
    return a, np.log1p(e / a) + d, d


def sample(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One sample after another of a set of distinct terms (64-bit hashes) with positive weights.

    Two sets agree in a sample with the probability of their generalised Jaccard similarity:
    the sum over all terms of the smaller weight, over that of the larger. Weights need not be
    whole numbers. An empty set has only zeros.
    """
    if not len(terms):
        return np.zeros(SAMPLES, np.uint16)
    hashes, single = mix(terms)[:, None], weights == 1
    least, chosen = np.full(SAMPLES, np.inf), np.zeros(SAMPLES, np.uint64)
    once = hashes[single]
    if len(once):
        chosen = np.min([(once[i : i + TOGETHER] * FACTORS).min(0) for i in range(0, len(once), TOGETHER)], 0)
        least = _exponential(chosen)
    heavy, log_weights = hashes[~single], np.log(weights[~single])[:, None]
    for i in range(0, len(heavy), TOGETHER):
        own = heavy[i : i + TOGETHER] * FACTORS
        a, r, d = gamma_draws(own)
        step = np.floor((log_weights[i : i + TOGETHER] + d) / r)
        a *= np.exp(-r * step)
        best = a.argmin(0), np.arange(SAMPLES)
        won = a[best] < least
        least = np.where(won, a[best], least)
        # A sample is a term together with its step.
        chosen = np.where(won, own[best] + step[best].astype(np.int64).astype(np.uint64) * GOLDEN, chosen)
    return (mix(chosen * GOLDEN) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)


def _counted(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms, and how often each occurs."""
    terms.sort()
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(terms) else np.zeros(0, np.int64)
    return terms[first], np.diff(np.append(first, len(terms)))


def signatures(texts: list[str]) -> np.ndarray:
    """One row of samples per text, whose words and word pairs weigh as much as their counts."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for block in blocks(pa.array(texts, pa.string())):
        starts, ends, at = block.words()
        words = block.rolling().of(starts, ends)
        pairs = Rolling(words).of(np.arange(len(words) - 1), np.arange(2, len(words) + 1)) if len(words) > 1 else words[:0]
        for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
            out[block.first + i] = sample(*_counted(np.concatenate((words[a:b], pairs[a : max(a, b - 1)]))))
    return out


def as_text(samples: np.ndarray) -> str:
    return samples.astype(">u2").tobytes().hex()


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` (256 hexadecimal digits, four per sample) of every row.

    The share of equal samples estimates how alike two texts are. Equal texts have equal
    fingerprints; null, empty and blank texts have only zeros.
    """

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([as_text(s) for i in range(0, len(texts), GROUP) for s in signatures([t or "" for t in texts[i : i + GROUP].to_pylist()])], pa.string())

    return docs.select(F.col(id_col).alias(id_col), prints(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


_RESULT = "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(texts: list[str], following: list[str]) -> list[tuple]:
    """Each text against the one that follows it, and against itself with its end replaced."""
    edited = []
    for text, after in zip(texts, following):
        n = len(text) // 3
        edited.append(text[: len(text) - n] + after[:n])
    own = signatures([*texts, following[-1]])
    # Texts follow one another, but for the last one's successor and single comparisons.
    changed = signatures(edited)
    return [
        (
            len(t),
            hashlib.sha256(e.encode()).hexdigest(),
            as_text(own[i]),
            as_text(changed[i]),
            float((own[i] == changed[i]).mean()),
            float((own[i] == own[i + 1]).mean()),
        )
        for i, (t, e) in enumerate(zip(texts, edited))
    ]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows; the partition's first and last texts are given out as they are."""
    part = TaskContext.get().partitionId()
    schema: pa.Schema | None = None

    def rows(ids: list, results: list[tuple], edge: int = 0, text: str | None = None) -> pa.RecordBatch:
        columns = list(zip(*results)) if results else [[None]] * 6
        own = [ids, [part] * len(ids), [edge] * len(ids), [text] * len(ids)]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip([*own, *columns], schema)], schema=schema)

    held: tuple | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, GROUP):
            group = batch.slice(start, GROUP)
            ids, texts = group.column(0).to_pylist(), group.column(1).to_pylist()
            if held is None:
                kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
                names = ["id", "part", "edge", "text", *[c.split()[0] for c in _RESULT.split(", ")]]
                schema = pa.schema(list(zip(names, [batch.schema.field(0).type, *kinds])))
                yield rows(ids[:1], [], 1, texts[0])
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            if len(ids) > 1:
                yield rows(ids[:-1], _compare(texts[:-1], texts[1:]))
            held = ids[-1], texts[-1]
    if held:
        yield rows([held[0]], [], 2, held[1])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and show how far the fingerprints follow an edit.

    Rows are sorted by descending id over all partitions, and the first follows the last.
    The edited text has its last third replaced by the beginning of the next text.
    ``near_edited`` and ``near_next`` are the shares of samples that a text has in common
    with its edited form and with the next text. Only the texts at the edges of partitions
    are brought together afterwards.

    Returns one row per input row. Null texts count as empty; a table of one row follows
    itself; other columns are ignored.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"), "text")
    found = store(ordered.mapInArrow(_in_order, f"id {kind}, part int, edge int, text string, {_RESULT}"), "weighted_samples")
    # The numbers of the partitions that hold rows tell which follows which; texts go to their neighbour only.
    first = found.filter("edge = 1").select(F.col("part").alias("next_part"), F.col("text").alias("next"))
    by_part = Window.orderBy("next_part")
    least = F.min("next_part").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    order = first.select(F.col("next_part").alias("part"), F.coalesce(F.lead("next_part").over(by_part), least).alias("next_part"))
    last = found.filter("edge = 2").select("part", "id", F.col("text").alias("last"))
    joints = last.join(order, "part").join(first, "next_part").select("id", "last", "next")

    @F.arrow_udf(f"struct<{_RESULT.replace(' ', ':').replace(',:', ',')}>")
    def compared(texts: pa.Array, following: pa.Array) -> pa.Array:
        out = [_compare([a.as_py()], [b.as_py()])[0] for a, b in zip(texts, following)]
        names = [c.split()[0] for c in _RESULT.split(", ")]
        return pa.array([dict(zip(names, r)) for r in out], pa.struct(dict(zip(names, [pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]))))

    done = found.filter("edge = 0").drop("part", "edge", "text")
    return done.union(joints.select("id", compared("last", "next").alias("r")).select("id", "r.*")).withColumnRenamed("id", id_col)
