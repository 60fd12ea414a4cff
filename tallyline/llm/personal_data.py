"""Personal data in texts: fixed patterns, and look-alikes judged by boosted trees.

Patterns with a check of their own (``email``, ``ip``, ``card``, ``phone``) always
count.  Beside them, broad generators propose further spans, such as numbers
with unusual separators, which may overlap.  Proposals that break a rule of their
kind, such as the check digit, are ruled out.  Gradient-boosted trees score the others
from their format and the words before them.  The trees learn from all of the texts
themselves: hits of the fixed patterns, rewritten in formats that these
patterns miss, are the positive examples.  The negative ones are ruled-out proposals and
hits rewritten as what else keeps the rules, such as invoice numbers and lists of scores.
For each kind the score threshold is calibrated on held-out examples, and a kind that
cannot be told apart reliably adds nothing.

Positions are code points from 0, ends exclusive.  A NULL or empty text has no spans.
All patterns take time in proportion to the text, however long a run of digits or letters is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import cycle, islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

from tallyline.shared import materialize

KINDS = ("email", "ip", "card", "phone")
# The fixed pattern of e-mail addresses is a local part and then this.
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
AT_SIGN = re.compile(r"@|\x20?[\[(]at[\])]\x20?")
AROUND_AT = re.compile(r"[^\s@]{1,64}\Z"), re.compile(r"[^\s@]{1,255}")
PROPOSALS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:(?:[.,]|\[\.\])[0-9]++){3,}+"),
    "card": re.compile(r"[0-9](?:[\x20./_-]{0,2}[0-9]){11,19}"),
    "phone": re.compile(r"[+(]?[0-9](?:[\x20()./-]{0,3}[0-9]){6,14}"),
}
# Formats that the fixed patterns miss.  Phone numbers fill in what comes before the last
# ten digits, and those in three groups.
REWRITTEN = {
    "email": ("[at]", " [at] ", "(at)", " (at) ", "é@"),
    "ip": ("[.]",),
    "card": (".", "/", "_", "  "),
    "phone": ("({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "{1} {2} {3}", "0{1} {2}{3}", "{0} ({1}) {2}-{3}", "+{0}/{1}/{2}{3}"),
}
# What else keeps the rules of a kind: sizes of groups of digits, and what stands between them.
# Invoice, book and serial numbers, lists of scores, amounts and measures.
LOOK_ALIKES = {
    "ip": (((2, 2, 1, 2), ","), ((1, 2, 2, 2), ","), ((2, 2, 2, 2), ",")),
    "card": (((2, 2, 1, 2, 2, 2, 2, 2), " "), ((3, 1, 2, 6, 1), "-"), ((2, 3, 2, 3, 2, 2), "/"), ((8, 8), ".")),
    "phone": (
        ((4, 6), "-"), ((3, 1, 2, 6, 1), "-"), ((3, 1, 5, 3, 1), "-"), ((3, 2, 4, 3, 1), "-"), ((2, 2, 1, 2, 2, 1), " "), ((2, 2, 2, 2, 2), " "),
        ((1, 2, 2, 1, 2, 2, 2), " "), ((4, 4, 4), " "), ((5, 5), "-"), ((6, 4), "/"), ((10,), ""), ((2, 8), "-"), ((3, 3, 3, 3), " "),
    ),
}
# Words that announce a kind, in the languages of the texts.
CUES = {
    "email": ("mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "fax", "mobile"),
}
CUE_CHARS = 30

TREES = 10
DEPTH = 4
# Held-out precision that a threshold must reach, and the examples it must rest on.
MIN_PRECISION = 0.98
MIN_EXAMPLES = 30
# Scores count in steps of this many decimals, so that few rows tell how all examples scored.
SCORE_DECIMALS = 4

_HAS_ANY = re.compile(r"[0-9@]|[\[(]at[\])]")
_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[^\W_]\.[^\W\d_]{2,}$")
_DATE_OR_AMOUNT = re.compile(r"(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])|[0-9]{1,3}(?:\.[0-9]{3})+$")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _passes(kind: str, span: str) -> bool:
    numbers = _DIGITS.findall(span)
    digits = "".join(numbers)
    if kind == "ip":
        return all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in numbers)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def is_possible(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a proposal stands alone and keeps the rules of its kind."""
    span = text[start:end]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "email":
        return bool(_DOMAIN.search(span))
    if kind == "ip" and len(_DIGITS.findall(span)) != 4 or kind == "phone" and _DATE_OR_AMOUNT.match(span):
        return False
    return _passes(kind, span)


def rewrite(kind: str, span: str) -> str:
    """A fixed pattern's hit in one of the formats that the pattern misses."""
    chosen = crc32(span.encode())
    form = REWRITTEN[kind][chosen % len(REWRITTEN[kind])]
    digits = "".join(_DIGITS.findall(span))
    if kind == "email":
        local, domain = span.split("@")
        # Half of them lose their subdomains, so that short domains count as well.
        return local + form + (".".join(domain.split(".")[-2:]) if chosen >> 16 & 1 else domain)
    if kind == "ip":
        return span.replace(".", form)
    if kind == "card":
        return form.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return form.format(digits[:-10] or "1", digits[-10:-7], digits[-7:-4], digits[-4:])


def look_alike(kind: str, span: str) -> str | None:
    """The digits of a fixed pattern's hit arranged as something else that keeps the rules."""
    if kind not in LOOK_ALIKES:
        return None
    sizes, between = LOOK_ALIKES[kind][crc32(span.encode()) % len(LOOK_ALIKES[kind])]
    digits = cycle("".join(_DIGITS.findall(span)))
    return between.join("".join(islice(digits, size)) for size in sizes)


def features_in_place(text: str, kind: str, start: int, end: int, span: str | None) -> list[float] | None:
    """Features that ``span`` would have in place of a hit."""
    if span is None:
        return None
    before = text[max(0, start - CUE_CHARS) : start]
    return span_features(before + span + text[end : end + 1], kind, len(before), len(before) + len(span))


def span_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before = text[start:end], text[max(0, start - CUE_CHARS) : start].lower()
    numbers = _DIGITS.findall(span)
    digits = "".join(numbers)
    letters = sum(c.isalpha() for c in span)
    touching = text[start - 1 : start].isalnum() + text[end : end + 1].isalnum()
    return [
        float(x)
        for x in (
            KINDS.index(kind), len(span), len(digits), letters, len(span) - len(digits) - letters, len(numbers),
            max(map(len, numbers), default=0), min(map(len, numbers), default=0), *([0, 0, 0] + [len(n) for n in numbers])[-3:], span.count("."), "@" in span, span[0] == "+", passes_luhn(digits or "1"),
            "," in span, all(len(n) <= 3 and int(n) <= 255 for n in numbers), any(cue in before for cue in CUES[kind]), touching,
        )
    ]


def find_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses that don't overlap, by going back from each at sign."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_CHARS))
        domain = AT_DOMAIN.match(text, at) if start < at else None
        at += 1
        # A local part has no at sign, so none reaches back beyond this one.
        done = at
        if domain:
            done = at = domain.end()
            yield start, done


def propose_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Whatever stands around at signs, also spelt-out ones, without brackets and quotes."""
    done = 0
    for sign in AT_SIGN.finditer(text):
        local = AROUND_AT[0].search(text[max(done, sign.start() - 64) : sign.start()])
        domain = AROUND_AT[1].match(text, sign.end())
        if local and domain:
            start = sign.start() - len(local[0].lstrip("([{<\"'"))
            end = sign.end() + len(domain[0].rstrip(".,;:!?)]}>\"'"))
            if start < sign.start() and end > sign.end():
                yield start, end
                done = end


def find_candidates(text: str | None) -> list[tuple[int, int, int, bool, list[float]]]:
    """(kind, start, end, certain, features) of fixed hits and of proposals beside them."""
    if not text or not _HAS_ANY.search(text):
        return []
    certain = [(0, *span) for span in find_addresses(text)]
    certain += [(KINDS.index(kind), *m.span()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text) if _passes(kind, m[0])]
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in certain:
        taken[start:end] = True
    proposed = [(0, *span) for span in propose_addresses(text)]
    proposed += [(KINDS.index(kind), *m.span()) for kind, pattern in PROPOSALS.items() for m in pattern.finditer(text)]
    proposed = [p for p in proposed if not taken[p[1] : p[2]].any()]
    return [(*p, known, span_features(text, KINDS[p[0]], *p[1:])) for known, spans in ((True, certain), (False, proposed)) for p in spans]


CANDIDATES = ArrayType(StructType([
    StructField("kind", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
    StructField("certain", BooleanType()), StructField("features", ArrayType(DoubleType())),
    StructField("possible", BooleanType()), StructField("rewritten", ArrayType(DoubleType())),
    StructField("look_alike", ArrayType(DoubleType())),
]))


@F.pandas_udf(CANDIDATES)
def _candidates(texts: pd.Series) -> pd.Series:
    names = [field.name for field in CANDIDATES.elementType]

    def judged(text: str, candidate: tuple) -> dict:
        kind, start, end, certain, _ = candidate
        place, span = (text, KINDS[kind], start, end), text[start:end]
        if not certain:
            return dict(zip(names, (*candidate, is_possible(*place), None, None)))
        more = True, *(features_in_place(*place, other(KINDS[kind], span)) for other in (rewrite, look_alike))
        return dict(zip(names, candidate + more))

    return pd.Series([[judged(t, c) for c in find_candidates(t)] for t in texts], dtype=object)


def calibrate(examples: pd.DataFrame) -> dict[int, float]:
    """Per kind the lowest score above which held-out examples are positive nearly always.

    A row stands for ``n`` examples (one if there is no such column), ``certain`` of them positive.
    """
    thresholds = {}
    examples = examples.assign(n=examples.get("n", 1))
    for kind, rows in examples.sort_values("score", ascending=False).groupby("kind"):
        n = rows["n"].cumsum()
        last_of_score = rows["score"].ne(rows["score"].shift(-1))
        good = rows["score"][(rows["certain"].cumsum() / n >= MIN_PRECISION) & last_of_score & (n >= MIN_EXAMPLES)]
        if len(good):
            thresholds[int(kind)] = float(good.iloc[-1])
    return thresholds


def accept_proposals(spans: DataFrame) -> DataFrame:
    """``row_no, kind, start, end`` of the proposals that the trees accept.

    ``spans`` has the fields of ``CANDIDATES`` and ``row_no``, and must be a written table.
    """
    known = spans.filter("certain OR NOT possible").withColumn("features", F.coalesce("rewritten", "features"))
    others = spans.filter("look_alike IS NOT NULL").withColumns({"features": F.col("look_alike"), "certain": F.lit(False)})
    known = known.unionByName(others)
    held = F.pmod(F.xxhash64("row_no", "kind", "start"), F.lit(3)) == 0
    # Many examples have the same features; each such group is one row with its size as weight.
    groups = known.groupBy("kind", F.col("certain").cast("int").alias("certain"), "features", held.alias("held")).agg(F.count(F.lit(1)).alias("n"))
    # Sorted, so that a rerun grows the same trees.
    groups = groups.sortWithinPartitions("kind", "certain", "held", "features")
    examples = materialize(groups.withColumn("features", array_to_vector("features")), "examples")
    nothing = spans.select("row_no", "kind", "start", "end").limit(0)
    training = examples.filter("NOT held")
    if training.select("certain").distinct().count() < 2:
        return nothing
    trees = GBTClassifier(labelCol="certain", weightCol="n", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS).alias("score")
    scored = trees.transform(examples.filter("held")).groupBy("kind", score)
    thresholds = calibrate(scored.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("certain")).alias("certain")).toPandas())
    if not thresholds:
        return nothing
    least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])[F.col("kind")]
    open_spans = spans.filter("NOT certain AND possible").withColumn("features", array_to_vector("features"))
    accepted = trees.transform(open_spans).select("row_no", "kind", "start", "end", score).filter(F.col("score") >= least)
    # Of overlapping proposals that follow each other in the text, the best stays.
    place = Window.partitionBy("row_no").orderBy("start", "end", "kind")
    apart = F.col("start") >= F.coalesce(F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cluster = accepted.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(place))
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("score", F.col("end") - F.col("start"), -F.col("kind")))
    return cluster.groupBy("row_no", "cluster").agg(best.alias("best")).select("row_no", "best.*")


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans for every row of ``docs`` (``doc_id, text``).

    ``n_<kind>`` count the fixed patterns' hits, ``base_sha256`` is the digest of
    their list by kind and start, and ``spans`` lists all spans.
    """
    found = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", _candidates("text").alias("found"))
    found = materialize(found, "candidates")
    spans = found.select("row_no", F.explode("found").alias("s")).select("row_no", "s.*")
    more = accept_proposals(spans).groupBy("row_no").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    plain = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    certain = F.sort_array(F.transform(F.filter("found", lambda s: s["certain"]), plain))
    rows = found.join(more, "row_no", "left").withColumn("certain", certain)
    every = F.when(F.col("more").isNull(), F.col("certain")).otherwise(F.sort_array(F.concat("certain", "more")))
    number = lambda i: F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("bigint")
    return rows.select(
        "doc_id", *[number(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(every).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every row of ``documents``."""
    return scan_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
