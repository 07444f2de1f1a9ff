"""Cleans documents line by line and rejects those that lose too much text.

Every line is tested by three rules: prose ends its sentences with punctuation,
navigation strings short items together with separators, and boilerplate holds
notices that belong to the site.  Failing lines are removed.  A document is kept
if enough of its text is left.  Counts of words, symbols and repetitions, taken
on the whole text, reject short and repetitive documents beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Share of the characters that a kept document may lose to the line rules.
MAX_LOST_SHARE = 0.75
#: Lines of at least so many words need punctuation that ends a sentence.
PROSE_WORDS = 12
NOTICE_WORDS = 40

SENTENCE_END = r"[.!?…。！？।؟]"
#: Word ends that prose lacks: repeated marks and strings of symbols.
ODD_ENDS = r"[!?#*$%&|<>=_~]{2,}(?!\S)"
SEPARATOR = r"[|»›•·>](?!\S)"
#: Site notices, searched for in lower-case lines.
NOTICES = (
    r"(?<![a-z])(?:all rights reserved|cookie|javascript|privacy policy|terms of (?:use|service)|copyright|©|sign up|log ?in\b|subscribe|"
    r"newsletter|click here|read more|powered by|lorem ipsum|licensed under|released under)"
)


def repeated_words(windows: str, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in windows of ``size`` words that occur twice or more.

    ``windows`` names a column with the hash of the window that starts at each
    word.  Only texts with a repeated hash are sorted to find where it occurs.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L ELSE aggregate(
            array_sort(transform(array(array_sort(transform({windows}, (h, i) -> struct(h, i)))), s -> filter(
                transform(s, (w, j) -> IF(w.h = get(s, j - 1).h OR w.h = get(s, j + 1).h, w.i, NULL)), p -> p IS NOT NULL))[0]),
            struct(0L AS n, 0L AS past),
            (a, p) -> struct(a.n + p + {size} - greatest(CAST(p AS BIGINT), a.past) AS n, CAST(p + {size} AS BIGINT) AS past),
            a -> a.n) END""")


def line_passes(line: Column) -> Column:
    """Whether a line stays, from its ``text`` and its number of words ``n``; one without words does."""
    text, n = line["text"], line["n"]
    prose = (n < PROSE_WORDS) | (text.rlike(SENTENCE_END) & (F.regexp_count(text, F.lit(ODD_ENDS)) * 4 < n))
    navigation = F.regexp_count(text, F.lit(SEPARATOR)) * 5 >= n
    notice = (n <= NOTICE_WORDS) & F.lower(text).rlike(NOTICES)
    return (n == 0) | (prose & ~navigation & ~notice)


@tables.with_own_columns
def clean_lines(docs: DataFrame) -> DataFrame:
    """Adds clean_text, the counts n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and
    n_lines_removed, and the verdicts base_failed and kept.

    Columns of those names are replaced, others stay.  A null text counts as
    empty; it fails for want of words, and clean_text is empty.  Every row is
    judged on its own, so repeated rows get the same values.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Each step uses the step before more than once, which keeps it from being computed again.
    rows = docs.withColumns({"_words": F.filter(F.split(text, GAP), lambda word: word != ""), "_lines": F.split(text, "\n")})
    rows = rows.withColumns({
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        "_filled": F.filter("_lines", lambda line: line.rlike(WORD)),
        "_counted": F.transform("_lines", lambda line: F.struct(line.alias("text"), F.size(F.filter(F.split(line, GAP), lambda word: word != "")).alias("n"))),
    })
    window = ", ".join(f"_hashes[i + {k}]" for k in range(REPEAT_WINDOW))
    rows = rows.withColumns({
        "_windows": F.expr(f"IF(size(_hashes) < {REPEAT_WINDOW}, array(), transform(sequence(0, size(_hashes) - {REPEAT_WINDOW}), i -> xxhash64({window})))"),
        "_left": F.transform(F.filter("_counted", line_passes), lambda line: line["text"]),
    })
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
        "n_repeat_words": repeated_words("_windows"),
        "n_lines": F.size("_lines"),
        "n_lines_removed": F.size("_lines") - F.size("_left"),
        "clean_text": F.array_join("_left", "\n"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.length("clean_text") >= (1 - MAX_LOST_SHARE) * F.length(text)
    return rows.withColumns({"base_failed": failed, "kept": ~failed & enough}).drop(*(c for c in rows.columns if c.startswith("_")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the line rules for every document."""
    return clean_lines(tables.read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_lines_removed"
    )
