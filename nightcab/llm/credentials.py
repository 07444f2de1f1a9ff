"""Finds secrets in texts, weak ones only where the other parts of a credential stand beside them.

Assigned passwords and tokens, access keys and long hexadecimal strings are
secrets by themselves.  A short value such as ``pwd: winter24`` may be anything,
but it is a credential when a user name and an address to use it at are near.
So weak candidates, identifiers and endpoints are joined by their intervals in
the text, and a candidate is reported if both complements lie in its scope.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import spans, tables

_SET_TO = r"""["']?+\x20*+[:=]\x20*+["']?+"""
_ASSIGNED = rf"(?i:password|passwd|secret|token|api_?key){_SET_TO}([A-Za-z0-9+/_.=-]++)"
#: Secrets by themselves, in the order of their spans: the pattern, and what a match must satisfy.
KINDS = {
    "assign": (_ASSIGNED, lambda match: F.length(F.regexp_extract(match, _ASSIGNED, 1)) >= 12),
    "access": (r"AKIA[A-Z0-9]{14,}+", lambda match: F.lit(True)),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", lambda match: F.lit(True)),
}
LINKED = "linked"
#: A weak secret's scope reaches so many characters to both sides of it.
SCOPE_CHARS = 200

_VALUE = r"[^\s\"',;<>]"
_WEAK = rf"(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd?|secret|token|auth|(?:api|private|account|shared)_?key){_SET_TO}{_VALUE}{{6,}}+"
_IDENTIFIER = rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|account|client_?id|access_?key(?:_?id)?){_SET_TO}{_VALUE}{{2,}}+"
_ENDPOINT = rf"(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://{_VALUE}++|(?<![A-Za-z])(?i:host(?:_?name)?|server|endpoint){_SET_TO}{_VALUE}{{3,}}+"
_SPAN = "array<struct<start:int,order:int,end:int,kind:string>>"


def _found(text: Column, kind: str, order: int, pattern: str, valid=lambda match: F.lit(True)) -> Column:
    matches = F.filter(spans.find(text, pattern), lambda m: valid(m["text"]))
    found = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(found, F.array().cast(_SPAN))


def _linked(found: DataFrame) -> DataFrame:
    """row and ``linked``, the weak secrets that have an identifier and an endpoint in their scope and are no part of a known secret."""
    def parts(column: str) -> DataFrame:
        return found.filter((F.size("weak") > 0) & (F.size(column) > 0)).select("row", F.inline(column))

    def buckets(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / SCOPE_CHARS), F.floor(last / SCOPE_CHARS))).alias("bucket")

    start, end = F.col("start"), F.col("end")
    others = parts("known").unionByName(parts("identifiers")).unionByName(parts("endpoints"))
    others = others.select("row", buckets(start, end - 1), start.alias("from"), end.alias("to"), F.col("kind").alias("part"))
    weak = parts("weak").select("row", "start", "end", buckets(start - SCOPE_CHARS, end + SCOPE_CHARS - 1))
    near = weak.join(others, ["row", "bucket"]).filter((F.col("from") < end + SCOPE_CHARS) & (F.col("to") > start - SCOPE_CHARS))
    inside = (F.col("from") < end) & (F.col("to") > start)
    near = near.groupBy("row", "start", "end").agg(
        F.max(F.col("part").isin("identifier", "access") & ~inside).alias("identified"),
        F.max((F.col("part") == "endpoint") & ~inside).alias("reachable"),
        F.max(F.col("part").isin(*KINDS) & inside).alias("known"))
    span = F.struct("start", F.lit(len(KINDS)).alias("order"), "end", F.lit(LINKED).alias("kind"))
    return near.filter("identified AND reachable AND NOT known").groupBy("row").agg(F.collect_list(span).alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds ``secrets``: start, order, end (code points, exclusive) and kind of each, by start, then kind.

    Kinds are those of KINDS and LINKED, for weak secrets.  A null text counts as
    empty, equal rows get equal results, and every row stays.  A column called
    ``secrets`` is replaced; all others stay, whatever their names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.concat(*(_found(text, kind, order, *rule) for order, (kind, rule) in enumerate(KINDS.items())))
    found = docs.drop("secrets").select(F.struct(*docs.drop("secrets").columns).alias("doc"), text.alias("text"), known.alias("known"), _found(text, "weak", 0, _WEAK).alias("weak"))

    def beside(kind: str, pattern: str) -> Column:
        return F.when(F.size("weak") > 0, _found(F.col("text"), kind, 0, pattern)).otherwise(F.array().cast(_SPAN))

    found = found.select(F.monotonically_increasing_id().alias("row"), "doc", "known", "weak", beside("identifier", _IDENTIFIER).alias("identifiers"), beside("endpoint", _ENDPOINT).alias("endpoints"))
    found = tables.stored(found, "secret_parts")  # also fixes the row numbers
    linked = tables.small(tables.stored(_linked(found), "linked_secrets"))
    every = F.array_sort(F.concat("known", F.coalesce("linked", F.array().cast(_SPAN))))
    return found.join(linked, "row", "left").select("doc.*", every.alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(tables.read(spark, folder, "documents").select("doc_id", "text"))
    known = spans.listed(F.filter("secrets", lambda s: s["kind"] != LINKED))
    return found.select("doc_id", *map(count, KINDS), F.sha2(known, 256).alias("base_sha256"), spans.listed(F.col("secrets")).alias("spans"))
