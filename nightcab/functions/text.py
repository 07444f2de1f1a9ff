"""String helpers for licence addresses and venue export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space collapsed in lookup addresses: ASCII blanks and controls, the
# no-break space, the Unicode space separators U+2000..U+200A, the line and
# paragraph separators, narrow no-break space, medium mathematical space and
# the ideographic space.
WHITESPACE_CLASS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def collapse_whitespace(text: Column | str) -> Column:
    """Every run of white space becomes one ASCII space; ends are trimmed."""
    return F.trim(F.regexp_replace(_c(text), WHITESPACE_CLASS, " "))


def category_names(categories_text: Column | str) -> Column:
    """Names from the text of a list of ``[name, alias]`` pairs.

    ``[['Pizza', 'pizza'], ["Children's Clothing", 'childcloth']]`` gives
    ``['Pizza', "Children's Clothing"]``: the first quoted string (single or
    double quotes) of each pair.  ``None`` or ``[]`` give an empty array.
    """
    s = _c(categories_text)
    pair = r"""\[\s*(?:'([^']*)'|"([^"]*)")"""
    single = F.regexp_extract_all(s, F.lit(pair), 1)
    double = F.regexp_extract_all(s, F.lit(pair), 2)
    names = F.zip_with(single, double, lambda a, b: F.when(F.length(a) > 0, a).otherwise(b))
    return F.coalesce(names, F.array().cast("array<string>"))


def quote_py(text: Column) -> Column:
    """Python-literal style quoting of a string, as the venue export writes it."""
    return F.when(
        F.instr(text, "'") > 0, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"'))
    ).otherwise(F.concat(F.lit("'"), text, F.lit("'")))


def categories_text(categories: Column | str) -> Column:
    """Array of (name, alias) structs to ``[['Name', 'alias'], ...]`` text."""
    pairs = F.transform(
        _c(categories),
        lambda c: F.concat(F.lit("["), quote_py(c["name"]), F.lit(", "), quote_py(c["alias"]), F.lit("]")),
    )
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))
