"""Secrets in texts, with widely copied examples told from credentials of one owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizmetrics.llm.frames import let, spread_join, store

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "opaque")

#: kind: (pattern, group of the secret itself, least length of that group)
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+", 0, 20),
}


def _matches(text: Column, kind: str) -> Column:
    """Array of (kind, gap before the match, its length, hash of the secret, passes).

    The gaps are what is left between matches when the text is split at them.
    """
    pattern, group, least = PATTERNS[kind]

    def rows(gaps: Column, whole: Column, secret: Column) -> Column:
        def row(match: Column, i: Column) -> Column:
            value = F.get(secret, i)
            passes = F.length(value) >= least
            if kind == "opaque":
                passes = passes & value.rlike("[a-z]") & value.rlike("[A-Z]")
            return F.struct(
                F.lit(KINDS.index(kind)).alias("kind"),
                F.length(F.get(gaps, i)).alias("gap"),
                F.length(match).alias("length"),
                F.xxhash64(value).alias("secret"),
                passes.alias("passes"),
            )

        return F.transform(whole, row)

    found = let(
        F.split(text, pattern, -1),
        lambda gaps: let(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda whole: let(
                F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                lambda secret: rows(gaps, whole, secret),
            ),
        ),
    )
    first = "[0-9]" if kind == "opaque" else pattern
    return F.when(text.rlike(first), found)


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    copied_owners: int = 3,
) -> DataFrame:
    """Find secrets in every text and judge each by how many owners hold it.

    Assignments to names such as ``password``, access keys and long hexadecimal strings are
    always reported. Other opaque strings (20 characters or more, mixing cases and digits)
    are reported unless they overlap one of those or ``copied_owners`` owners or more hold
    them, as with keys in copied examples. An owner is a value of ``owner_col``, a repository
    one of ``repository_col``.

    Returns one row per input row: the id and ``spans``, an array of (start, end, kind,
    owners, repositories, live) by start and kind, in code points with the end exclusive.
    ``live`` is true for a secret held by fewer owners than ``copied_owners``. Null and
    empty texts have no spans, nulls count as one owner or repository, other columns are
    ignored, and repeated rows are searched one by one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<struct<kind:int,gap:int,length:int,secret:bigint,passes:boolean>>")
    found = F.concat(*(F.coalesce(_matches(text, kind), none) for kind in KINDS))
    scanned = store(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
            found.alias("found"),
        ),
        "secrets",
    )
    in_order = Window.partitionBy("row", "kind").orderBy("n")
    spans = (
        scanned.select("row", "owner", "repository", F.posexplode("found").alias("n", "f"))
        .select("row", "owner", "repository", "n", "f.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("passes")
    )
    owned = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    owned = owned.groupBy("secret", "owner").agg(F.count("*").alias("held"))
    owned = owned.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories"))
    judged = spread_join(spans, owned, "secret").withColumn("live", F.col("owners") < copied_owners)

    by_start = Window.partitionBy("row").orderBy("start", "kind")
    base = F.col("kind") < KINDS.index("opaque")
    before = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    kept = judged.withColumn("clear", clear).filter(base | (F.col("clear") & F.col("live")))
    names = F.array(*map(F.lit, KINDS))
    listed = kept.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("s")
    )
    spans_of = F.transform(
        F.coalesce(F.col("s"), F.array().cast(listed.schema["s"].dataType)),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.get(names, s["kind"]).alias("kind"),
            s["owners"].alias("owners"),
            s["repositories"].alias("repositories"),
            s["live"].alias("live"),
        ),
    )
    return scanned.select("row", "id").join(listed, "row", "left").select(F.col("id").alias(id_col), spans_of.alias("spans"))
