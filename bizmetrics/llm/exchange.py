"""Find out which hashes occur more than once in a corpus, without moving its texts about.

Documents are dealt into chunks of about a megabyte. Every chunk asks, bucket by bucket,
about its distinct hashes; a bucket sees all questions about a hash and answers each with
one bit. A passage that a third of all documents share is one hash per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizmetrics.llm.texts import BLOCK, Texts, blocks

ASKED = "bucket int, chunk int, hashes binary, twice binary, memo binary"
ANSWERED = "bucket int, chunk int, bits binary, memo binary"


def chunked(docs: DataFrame, id_col: str, text_col: str, carry: list[str]) -> tuple[DataFrame, int]:
    """``docs`` with a ``chunk`` number, by a hash of id and text, and the number of buckets.

    The columns in ``carry`` become c0, c1 and so on, so that no name can clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, round(size / BLOCK))
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), text), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).alias("id"),
        text.alias("text"),
        *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)),
    )
    return rows, max(1, chunks // 6, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def in_order(chunk: pa.Table) -> tuple[pa.Table, Texts]:
    """A chunk's rows in an order that every pass over them repeats, and their texts."""
    chunk = chunk.sort_by([("id", "ascending"), ("text", "ascending")])
    return chunk, next(blocks(chunk.column("text"), 1 << 40))


class Questions:
    """The distinct values among ``hashes``, cut into ``buckets`` by their highest bits."""

    def __init__(self, hashes: np.ndarray, buckets: int):
        self.values, self.where, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)
        edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
        self.cuts = [0, *np.searchsorted(self.values, edges).tolist(), len(self.values)]

    def ask(self, chunk: int, memo: bytes = b"") -> pa.Table:
        """One row for each bucket that has any of the values; ``memo`` comes back with an answer."""
        rows = []
        for b, (i, j) in enumerate(zip(self.cuts, self.cuts[1:])):
            if i < j:
                twice = np.packbits(self.counts[i:j] > 1).tobytes()
                rows.append({"bucket": b, "chunk": chunk, "hashes": self.values[i:j].tobytes(), "twice": twice, "memo": None if rows else memo})
        return table(rows, ASKED)

    def answered(self, answers: pa.Table) -> np.ndarray:
        """Whether each of the hashes occurs elsewhere too, from the answers to all buckets."""
        known = np.zeros(len(self.values), bool)
        for row in answers.select(["bucket", "bits"]).to_pylist():
            i, j = self.cuts[row["bucket"]], self.cuts[row["bucket"] + 1]
            known[i:j] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=j - i)
        return known[self.where]


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def answer(asked: pa.Table) -> pa.Table:
    """Answer all questions of one bucket."""
    rows = asked.to_pylist()
    hashes = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
    found, out, at = repeated(np.concatenate(hashes)), [], 0
    for row, own in zip(rows, hashes):
        twice = np.unpackbits(np.frombuffer(row["twice"], np.uint8), count=len(own)).astype(bool)
        bits = np.packbits(found[at : at + len(own)] | twice).tobytes()
        out.append({"bucket": row["bucket"], "chunk": row["chunk"], "bits": bits, "memo": row["memo"]})
        at += len(own)
    return table(out, ANSWERED)


_KINDS = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}


def table(rows: list[dict], schema: str) -> pa.Table:
    fields = [c.split() for c in schema.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, _KINDS[kind]) for name, kind in fields]))


def result(chunk: pa.Table, columns: dict[str, pa.Array]) -> pa.Table:
    """A chunk's rows without their texts, with ``columns`` added."""
    out = chunk.drop_columns(["chunk", "text"])
    for name, values in columns.items():
        out = out.append_column(name, values)
    return out


def result_schema(rows: DataFrame, added: str) -> str:
    own = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("chunk", "text")]
    return ", ".join([*own, added])


def named(df: DataFrame, id_col: str, carry: list[str]) -> DataFrame:
    """The result with the names that the carried columns had."""
    names = {"id": id_col, **{f"c{i}": c for i, c in enumerate(carry)}}
    return df.toDF(*(names.get(c, c) for c in df.columns))
