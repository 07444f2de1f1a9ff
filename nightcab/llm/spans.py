"""Spans of a text as DataFrame expressions: found by patterns, and listed.

Positions are code points and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_GROUP = 64


def scan(items: Column, start: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Goes through an array with a running value: ``step(value, item)`` gives the next value and an output of type ``kind``.

    Appending copies an array, so outputs go to short arrays first; time stays
    in proportion to the array's length for any text.
    """
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / _GROUP).cast("int")), lambda g: F.slice(items, g * _GROUP + 1, _GROUP))

    def one(done: Column, item: Column) -> Column:
        value, output = step(done["value"], item)
        return F.struct(value.alias("value"), F.concat(done["out"], F.array(output)).alias("out"))

    def many(done: Column, group: Column) -> Column:
        first = F.struct(done["value"].alias("value"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(group, first, one, lambda part: F.struct(part["value"].alias("value"), F.concat(done["out"], F.array(part["out"])).alias("out")))

    first = F.struct(start.alias("value"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(groups, first, many, lambda done: F.flatten(done["out"]))


def find(text: Column, pattern: str) -> Column:
    """Start, end and text of all matches, leftmost first; null if there is none."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        return end, F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"))

    # The text behind the last match is a gap without a match.
    matches = F.slice(pairs, F.lit(1), F.size(pairs) - 1)
    return F.when(text.rlike(pattern), scan(matches, F.lit(0), "struct<start:int,end:int,text:string>", step))



def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
