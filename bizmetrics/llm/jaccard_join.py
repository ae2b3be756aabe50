"""Documents whose sets of word shingles largely agree, joined by filters under several token orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.llm.components import components
from bizmetrics.llm.frames import spread_join, store
from bizmetrics.llm.texts import mix
from bizmetrics.operators.relations import sized_dimension

#: Each order counts tokens in a table of its own with 2**BITS fields, whatever the corpus.
ORDERS, BITS = 3, 18
#: Fields that travel together when the tasks' counts are added up.
CHUNK = 1 << 14

_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``n``-word shingles of a text, A-Z as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - n + 1)
    out = hashes[:count]
    for i in range(1, min(n, len(words))):
        out = mix(out * _ODD) + hashes[i : i + count]
    return np.unique(mix(out))


def _field(tokens: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's field in the counts of an order, and its hash under that order."""
    own = mix(tokens ^ mix(np.full(1, order + 1, np.uint64)))
    return (own >> np.uint64(64 - BITS)).astype(np.int64), own


def _counts(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Count the shingles of a task's texts in the fields of every order."""
    total = np.zeros((ORDERS, 1 << BITS), np.int64)

    def add(sets: list[np.ndarray]) -> None:
        tokens = np.concatenate(sets)
        for order in range(ORDERS):
            total[order] += np.bincount(_field(tokens, order)[0], minlength=1 << BITS)

    held, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for text in batch.column(0):
            held.append(shingles(text.as_py(), n))
            size += len(held[-1])
            if size > 1 << 19:
                add(held)
                held, size = held[:1], 0
    add(held)
    yield _sent(dict(enumerate(total.reshape(-1, CHUNK))))


def _sent(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    filled = {k: pa.compress(v.tobytes(), "zstd", asbytes=True) for k, v in total.items() if v.any()}
    columns = [pa.array(filled.keys(), pa.int32()), pa.array(filled.values(), pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["chunk", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(counts, 8 * CHUNK, "zstd", asbytes=True), np.int64)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            total[row["chunk"]] = total.get(row["chunk"], 0) + _unpacked(row["counts"])
    yield _sent(total)


def token_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many texts hold a token of each field, under every order.

    The table's size is fixed; it is summed by the executors and then read by the driver.
    """
    kind = "chunk int, counts binary"
    summed = texts.mapInArrow(lambda rows: _counts(rows, n), kind).repartition("chunk").mapInArrow(_added, kind)
    total = np.zeros((ORDERS << BITS) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    for row in summed.toLocalIterator():
        total[row["chunk"]] = _unpacked(bytes(row["counts"]))
    return total.reshape(ORDERS, -1)


def prefix(tokens: np.ndarray, counts: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under an order, those in rare fields first.

    Two sets whose similarity reaches ``percent`` have one of these in common, whatever the order.
    """
    length = len(tokens) - -(-percent * len(tokens) // 100) + 1
    field, own = _field(tokens, order)
    return tokens[np.lexsort((own, counts[order][field]))[:length]] if len(tokens) else tokens


def _parities(tokens: np.ndarray) -> list[int]:
    """256 bits, each telling whether an odd number of tokens falls on it.

    Two sets differ in at least as many tokens as their bits do.
    """
    odd = np.bincount((tokens & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _profiled(text: Column, counts: np.ndarray, n: int, percent: int) -> Column:
    kind = pa.struct([("size", pa.int32()), ("node", pa.int64()), ("tokens", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<size:int,node:bigint,tokens:array<bigint>,bits:array<bigint>>")
    def profile(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts:
            tokens = shingles(one.as_py(), n)
            node = xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None
            rows.append((len(tokens), node, prefix(tokens, counts, 0, percent).view(np.int64), _parities(tokens)))
        return pa.array([dict(zip(("size", "node", "tokens", "bits"), row)) for row in rows], kind)

    return profile(text)


def _other_prefixes(text: Column, counts: np.ndarray, n: int, percent: int) -> Column:
    """The prefixes under all orders but the first, each token by 32 of its bits."""

    @F.arrow_udf("array<array<int>>")
    def prefixes(texts: pa.Array) -> pa.Array:
        sets = (shingles(one.as_py(), n) for one in texts)
        rows = [[prefix(tokens, counts, k, percent).view(np.int32)[::2] for k in range(1, ORDERS)] for tokens in sets]
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    return prefixes(text)


def _similar(a: Column, b: Column, n: int, percent: int) -> Column:
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = shingles(x.as_py(), n), shingles(y.as_py(), n)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return similar(a, b)


def _both(name: str) -> tuple[Column, Column]:
    return F.col(f"a.{name}"), F.col(f"b.{name}")


def _possible(percent: int) -> Column:
    """Whether rows ``a`` and ``b`` of one token can belong to similar sets, by sizes and places.

    If this is the first token that the two prefixes share, no token before it is in both.
    """
    (size_a, size_b), (place_a, place_b) = _both("size"), _both("place")
    shared = F.least(size_a - place_a, size_b - place_b)
    apart = F.col("a.node") != F.col("b.node")
    return (F.col("a.token") == F.col("b.token")) & apart & (100 * shared >= percent * (size_a + size_b - shared))


def _near(percent: int) -> Column:
    """Whether the bits of rows ``a`` and ``b`` leave it open that their sets are similar."""
    (size_a, size_b), (bits_a, bits_b) = _both("size"), _both("bits")
    differ = sum((F.bit_count(bits_a[i].bitwiseXOR(bits_b[i])) for i in range(4)), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (size_a + size_b)


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by steps of ``percent`` or more Jaccard similarity.

    A document is the set of its distinct ``shingle``-word shingles, A-Z as a-z; a text with
    fewer words is one shingle. Under any order of all tokens, two similar sets share one of
    their first tokens. Sets that do so under a first order are candidates. Those that don't
    under each further order are dropped, and the rest are compared in full. All orders put
    tokens from rare fields of a count table first, each by a table and hashes of its own.

    Equal sets are compared once. In the sets that share a token, one that starts with it is
    compared with all others; after that only sets that are still apart are compared, so a
    large group of near copies doesn't give all its pairs.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the least id
    in its group. Null texts and those without words have no shingles and are linked with
    nothing, not even each other. Repeated rows are copies. Rows without an id keep a null id
    and don't name a group. Other columns are ignored. Shingles are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("row", F.xxhash64("id", "text"))
    counts = token_counts(read.select("text"), shingle)
    profile = _profiled(F.col("text"), counts, shingle, percent)
    sets = store(read.select("id", "row", profile.alias("p")).select("id", "row", "p.*"), "shingle_sets")

    # Tokens that only one set starts with can't link it. A window finds them with one shuffle of all tokens.
    tokens = sets.select(F.posexplode("tokens").alias("place", "token"), "node", "size")
    same = Window.partitionBy("token")
    shared = tokens.withColumns({"a": F.min("node").over(same), "b": F.max("node").over(same)}).filter("a < b").drop("a", "b")
    held = store(shared.dropDuplicates(["token", "node"]), "shared_tokens")
    near = held.alias("a").join(held.alias("b"), _possible(percent), "left_semi")
    bits = sets.filter("size > 0").groupBy("node").agg(F.first("bits").alias("bits"))
    starts = store(near.join(bits, "node"), "starts")

    nodes = starts.select("node").distinct()
    chosen = store(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("row").alias("row")), "candidate_sets")
    others = read.join(sized_dimension(chosen)[0], "row").select("node", _other_prefixes(F.col("text"), counts, shingle, percent).alias("others"))
    others = store(others.dropDuplicates(["node"]), "other_prefixes")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (u, v) that pass all other orders and then the full comparison."""

        def beside(rows: DataFrame, held: DataFrame, column: str) -> DataFrame:
            for end in "uv":
                rows = rows.join(held.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}")), end)
            return rows

        meet = [F.arrays_overlap(F.col("others_u")[k], F.col("others_v")[k]) for k in range(ORDERS - 1)]
        passed = store(beside(pairs.distinct(), others, "others").filter(meet[0] & meet[1]).select("u", "v"), "near_pairs")
        # Texts are much larger than prefixes, and most candidates end here, so only the texts left are moved.
        ends = passed.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        wanted = store(chosen.join(ends, "node", "left_semi"), "compared_sets")
        texts = read.join(sized_dimension(wanted)[0], "row").groupBy("node").agg(F.first("text").alias("text"))
        return store(beside(passed, texts, "text").filter(_similar(F.col("text_u"), F.col("text_v"), shingle, percent)).select("u", "v"), "links")

    ends = F.col("a.node").alias("u"), F.col("b.node").alias("v")
    first = starts.groupBy("token").agg(F.min_by(F.struct("node", "size", "place", "bits"), F.struct("place", "node")).alias("f"))
    first = first.select("token", "f.*")
    links = linked(starts.alias("a").join(first.alias("b"), _possible(percent) & _near(percent)).select(*ends))

    grouped = starts.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = grouped.groupBy("token").agg(F.min_by("root", F.struct("place", "node")).alias("main"), F.min("root").alias("a"), F.max("root").alias("b"))
    open_ = store(grouped.join(main.filter("a < b").select("token", "main"), "token"), "open_tokens")
    once = (F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    split = F.col("a.root") != F.col("b.root")
    rest = open_.filter("root != main").alias("a").join(open_.alias("b"), _possible(percent) & split & once & _near(percent))
    roots = components(links.union(linked(rest.select(*ends))))

    of_set = sets.filter("size > 0").groupBy("node").agg(F.min("id").alias("least")).join(roots, "node", "left")
    of_set = of_set.withColumn("root", F.coalesce("root", "node"))
    least = of_set.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = spread_join(of_set.select("node", "root"), least, "root").select("node", "component_id")
    alone = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return spread_join(sets.select("id", "size", "node"), of_set, "node").select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), alone.alias("component_id")
    )
