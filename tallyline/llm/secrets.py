"""Secrets in texts: single strings and multipart credentials.

Strong hits count wherever they stand: a secret assigned to a telling name
(``assign``), a cloud access key id (``access``) and a long hexadecimal string
(``hex``).  Weak candidates (account identifiers, random-looking strings and
endpoints) mean little alone; each is reported only if a part that completes it
to a credential starts within ``SCOPE`` characters in the same text.  No string
completes itself: parts that overlap don't count as partners, and neither does a secret
inside a link or an account identifier, where it is a mere path or name.

The co-occurrence test is an interval join over scopes.  Of all partners only the
nearest one before a candidate and the nearest one after it can decide, and one pass
over a text's parts in order finds both, however many parts a text holds.

Everything runs as DataFrame operations.  Positions are code points from 0, ends
exclusive.  A NULL or empty text has no spans.  Rows are told apart by a row
number of their own, so repeated and NULL ids are handled like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.shared import materialize

SCOPE = 200

# kind: (pattern with the value as its one group, shortest value, role in a credential)
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, "secret"),
    "access": (r"(AKIA[A-Z0-9]+)", 16, "identifier"),
    "hex": (r"([0-9a-f]{32,})", 32, "secret"),
}
WEAK = {
    "identifier": (r"""(?i:access_?key_?id|client_?id|user_?name|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 3, "identifier"),
    "random": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])([A-Za-z0-9+/]{32,}={0,2})", 32, "secret"),
    "endpoint": (r"""(https?://[^\s"'<>]+)""", 10, "endpoint"),
}
KINDS = {**STRONG, **WEAK}
ORDER = list(KINDS)

# Roles that complete a candidate of a role to a credential.
COMPLETED_BY = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}


def _matches(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches: array of (kind, i, before, size, value_size).

    Each match is taken together with the text between it and the previous one,
    which gives its position; ``before`` and the sizes are in code points.
    """
    pattern = F.lit(KINDS[kind][0])
    placed = F.lit(rf"\G([\s\S]*?)({KINDS[kind][0]})")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, placed, F.lit(group)).alias(name) for group, name in ((1, "gap"), (2, "hit"), (3, "value"))])
    sizes = F.transform(
        parts,
        lambda x, i: F.struct(
            F.lit(ORDER.index(kind)).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("before"),
            F.length(x["hit"]).alias("size"), F.length(x["value"]).alias("value_size"),
        ),
    )
    return F.when(F.regexp_like(text, pattern), sizes).otherwise(F.array().cast("array<struct<kind:int,i:int,before:int,size:int,value_size:int>>"))


def _number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_no`` and ``matches``, to be written before any further use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    matches = F.flatten(F.array(*[_matches(text, kind) for kind in ORDER]))
    return docs.withColumns({"row_no": F.monotonically_increasing_id(), "matches": matches})


def _pick(kind: Column, field: int) -> Column:
    """The value length (1) or role (2) that ``KINDS`` gives for a kind's number."""
    return F.element_at(F.array(*[F.lit(KINDS[name][field]) for name in ORDER]), kind + 1)


def find_spans(numbered: DataFrame) -> DataFrame:
    """``row_no, kind, start, end`` of strong hits and of completed weak candidates."""
    earlier = Window.partitionBy("row_no", "kind").orderBy("i")
    parts = (
        numbered.select("row_no", F.explode("matches").alias("m")).select("row_no", "m.*")
        .withColumn("end", F.sum(F.col("before") + F.col("size")).over(earlier))
        .filter(F.col("value_size") >= _pick(F.col("kind"), 1))
        .select("row_no", "kind", (F.col("end") - F.col("size")).alias("start"), "end", _pick(F.col("kind"), 2).alias("role"))
    )
    enclosing = F.max(F.when(F.col("role") != "secret", F.col("end")))
    outside = (F.col("role") != "secret") | F.coalesce(enclosing.over(Window.partitionBy("row_no").orderBy("start", F.col("role") == "secret")) < F.col("end"), F.lit(True))
    parts = materialize(parts.withColumn("outside", outside), "parts")
    wanted = F.create_map(*[x for role, roles in COMPLETED_BY.items() for x in (F.lit(role), F.array(*map(F.lit, roles)))])
    weak = parts.filter("outside").filter(F.col("kind") >= len(STRONG)).withColumn("role", F.explode(wanted[F.col("role")]))
    spans = ["row_no", "kind", "start", "end"]
    # Partners are passed before the candidates that begin where they end, or end where they begin.
    met = parts.filter("outside").withColumn("weak", F.lit(False)).unionByName(weak.withColumn("weak", F.lit(True)))
    partner = F.when(~F.col("weak"), F.col("start"))
    forward = F.when(F.col("weak"), F.col("start")).otherwise(F.col("end"))
    backward = F.when(F.col("weak"), F.col("end")).otherwise(F.col("start"))
    near = lambda order: Window.partitionBy("row_no", "role").orderBy(order, "weak").rowsBetween(Window.unboundedPreceding, 0)
    met = met.withColumns({"before": F.max(partner).over(near(forward)), "after": F.min(partner).over(near(backward.desc()))})
    completed = met.filter("weak").filter((F.col("before") >= F.col("start") - SCOPE) | (F.col("after") <= F.col("start") + SCOPE))
    return parts.filter(F.col("kind") < len(STRONG)).select(spans).unionByName(completed.select(spans).distinct())


def _listed(spans: Column) -> Column:
    """``kind:start:end`` joined by commas, from sorted (start, kind, end)."""
    name = lambda s: F.element_at(F.array(*map(F.lit, ORDER)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans for every row of ``docs`` (``doc_id, text``).

    ``n_assign, n_access, n_hex`` count strong hits, ``base_sha256`` is the
    digest of their list, ``spans`` lists all spans in text order.
    """
    numbered = materialize(_number_rows(docs.select("doc_id", "text")).drop("text"), "matches")
    spans = find_spans(numbered).groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    rows = numbered.select("row_no", "doc_id").join(spans, "row_no", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))
    number = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == ORDER.index(kind))).cast("bigint")
    strong = F.filter(spans, lambda s: s["kind"] < len(STRONG))
    return rows.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(spans).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span replaced by ``mark``; texts without spans stay as they are.

    Overlapping spans give one mark.  A column ``n_chars`` follows the new length.
    """
    rows = docs.select("text", F.struct("*").alias("row"))
    numbered = materialize(_number_rows(rows), "matches")
    before = Window.partitionBy("row_no").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = find_spans(numbered).withColumn("done", F.coalesce(F.max("end").over(before), F.lit(0)))
    spans = spans.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "done"))).alias("spans"), F.max("end").alias("last"))
    clean = lambda s: F.when(
        (s["start"] >= s["done"]), F.concat(F.substring(F.col("text"), s["done"] + 1, s["start"] - s["done"]), F.lit(mark))
    ).otherwise("")
    rest = F.substring(F.col("text"), F.col("last") + 1, F.length("text"))
    text = F.concat(F.array_join(F.transform("spans", clean), ""), rest)
    changed = {"text": text, "n_chars": F.length(text)}

    def column(name: str) -> Column:
        old = F.col("row")[name]
        new = F.when(F.col("last").isNull(), old).otherwise(changed[name]) if name in changed else old
        return new.cast(docs.schema[name].dataType).alias(name)

    # Only texts with a match need to meet their spans.
    matched = numbered.filter(F.size("matches") > 0).join(spans, "row_no", "left")
    return matched.select(*map(column, docs.columns)).union(numbered.filter(F.size("matches") == 0).select("row.*"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every row of ``documents``."""
    return scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
