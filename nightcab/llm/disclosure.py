"""Finds personal data, and the words that would still reveal it once it is gone.

E-mail and IP addresses, card and phone numbers are found by patterns.  A word
near such an entity can give it away by itself: a name that stands beside one
address in document after document is as good as the address.  The corpus tells
how much a word reveals, as the pointwise mutual information of word and entity
over the information content of the entity: 1 if the word occurs with this entity
only, 0 if it is independent of it.  Words above one threshold are generalised,
above another removed, in the documents that hold the entity.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.llm import spans, tables

_LOCAL = r"[A-Za-z0-9._%+-]"
_PART = r"0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Kinds in the order of their spans: a character that a text must have, the pattern, and what the digits or parts must satisfy.
#: A search may start only where a run of characters starts or the last match ended, and no run is given back,
#: so that long runs take linear time.
KINDS = {
    "email": ("@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    "card": ("", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda m: (F.length(_digits(m)) <= 19) & F.call_function("luhn_check", _digits(m))),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
}
TERM = "term"
SPANS = "array<struct<start:int,end:int,kind:string,disclosure:double>>"
WORD = r"[\p{L}][\p{L}\p{M}'’-]*+"
#: Words within so many characters of an entity, in its line, are near it.
NEAR_CHARS = 80
#: A word must stand near an entity in so many different texts before it is judged; copies of one text count once.
MIN_TEXTS = 3
GENERALISE_AT = 0.5
REMOVE_AT = 0.8


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def find_entities(docs: DataFrame) -> DataFrame:
    """Adds ``entities``: start, end (code points), kind and text of each, by start, then kind as listed in KINDS."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = []
    for order, (kind, (sign, pattern, valid)) in enumerate(KINDS.items()):
        matches = F.filter(F.when(text.contains(sign), spans.find(text, pattern)), lambda m: valid(m["text"]))
        found.append(F.transform(F.coalesce(matches, F.array()), lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["text"].alias("text"))))
    return docs.withColumn("entities", F.array_sort(F.concat(*found)))


def _near(text: Column, entity: Column, at: Column) -> Column:
    """The different words near an entity and outside the entities beside it, in lower case."""
    previous, following = F.get("entities", at - 1)["end"], F.get("entities", at + 1)["start"]
    from_here = F.greatest(entity["start"] - NEAR_CHARS, previous, F.lit(0))
    to_here = F.least(entity["end"] + NEAR_CHARS, following)
    before = F.substring(text, from_here + 1, F.greatest(entity["start"] - from_here, F.lit(0)))
    after = F.substring(text, entity["end"] + 1, F.greatest(to_here - entity["end"], F.lit(0)))
    parts = F.regexp_extract(before, r"[^\n]*\z", 0), F.regexp_extract(after, r"\A[^\n]*", 0)
    return F.array_distinct(F.concat(*(F.regexp_extract_all(F.lower(part), F.lit(WORD), F.lit(0)) for part in parts)))


def _without_entities(text: Column) -> Column:
    """``text`` with a space for every character of an entity, so that all others keep their place."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, entity: Column) -> Column:
        begin, end = F.greatest(done["at"], entity["start"]), F.greatest(done["at"], entity["end"])
        part = F.concat(F.substring(text, done["at"] + 1, begin - done["at"]), F.repeat(F.lit(" "), end - begin))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(part)).alias("out"))

    return F.aggregate("entities", start, step, lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def _occurrences(text: Column, revealing: Column) -> Column:
    """Start, end, kind and disclosure wherever a word of ``revealing``, a map of words to disclosures, stands in the text."""
    found, between = F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.split(text, WORD)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        disclosure = F.try_element_at(revealing, F.lower(pair["match"]))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(TERM).alias("kind"), disclosure.alias("disclosure"))
        return F.struct(end.alias("at"), F.when(disclosure.isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(span))).alias("out"))

    pairs = F.slice(F.arrays_zip(between.alias("gap"), found.alias("match")), F.lit(1), F.size(found))
    return F.aggregate(pairs, start, step, lambda done: done["out"])


def revealing_terms(docs: DataFrame, places: DataFrame) -> DataFrame:
    """entity, term and ``disclosure`` for the words that reveal an entity near them.

    ``places`` has row, text_key, entity and term for each word near an entity, with a null term if there is none.
    """
    together = places.filter("term IS NOT NULL").groupBy("entity", "term", "text_key").agg(F.count("*").alias("n"))
    together = together.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("texts")).filter(F.col("texts") >= MIN_TEXTS)
    together = tables.stored(together, "disclosure_pairs")
    with_entity = places.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    terms = tables.small(tables.stored(together.select("term").distinct(), "disclosure_terms"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    n_term = docs.select(F.explode(words).alias("term")).join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n_term"))
    everything = docs.agg(F.count("*").alias("n"))  # one row
    scored = together.join(with_entity, "entity").join(n_term, "term").join(F.broadcast(everything))
    information = F.ln(F.col("both") * F.col("n") / (F.col("n_entity") * F.col("n_term")))
    disclosure = F.try_divide(information, F.ln(F.col("n") / F.col("n_entity")))
    return scored.select("entity", "term", disclosure.alias("disclosure")).filter(F.col("disclosure") >= GENERALISE_AT)


@tables.with_own_columns
def find_disclosures(docs: DataFrame) -> DataFrame:
    """Adds ``entities`` and ``terms``, the start, end, kind and disclosure of revealing words outside entities.

    A null text counts as empty.  Repeated rows get equal results; columns of
    those names are replaced, others stay.
    """
    found = find_entities(docs.drop("terms")).withColumn("_row", F.monotonically_increasing_id())
    found = tables.stored(found, "disclosure_entities")  # also fixes the row numbers
    near = F.transform("entities", lambda e, at: F.struct(
        F.xxhash64(e["kind"], F.lower(e["text"])).alias("entity"), _near(F.col("text"), e, at).alias("words")))
    near = found.select(F.col("_row").alias("row"), F.xxhash64("text").alias("text_key"), F.inline(near))
    near = near.select("row", "text_key", "entity", F.explode_outer("words").alias("term")).distinct()
    near = tables.stored(near, "disclosure_places")
    revealing = tables.small(tables.stored(revealing_terms(found, near), "disclosure_scores"))
    # A revealing word goes wherever it stands in a document that holds the entity.
    held = near.select("row", "entity").distinct().join(revealing, "entity").groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))
    held = held.groupBy(F.col("row").alias("_row")).agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("_revealing"))
    held = tables.small(tables.stored(held, "disclosure_terms_held"))
    terms = F.when(F.col("_revealing").isNotNull(), _occurrences(_without_entities(F.col("text")), F.col("_revealing")))
    return found.join(held, "_row", "left").withColumn("terms", F.coalesce(terms, F.array().cast(SPANS))).drop("_row", "_revealing")


@tables.with_own_columns
def sanitise(docs: DataFrame) -> DataFrame:
    """Replaces personal data by its kind in brackets, and generalises or removes revealing words.

    Where two findings overlap, the one that starts first decides and the rest
    of the other goes with it.  Returns the columns of ``docs``; a null text stays null.
    """
    found = find_disclosures(docs)
    entities = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), F.concat(F.lit("["), F.upper(e["kind"]), F.lit("]")).alias("new")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(t["disclosure"] >= REMOVE_AT, "").otherwise("[TERM]").alias("new")))
    changes = F.array_sort(F.concat(entities, terms))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, change: Column) -> Column:
        before = F.substring(F.col("text"), done["at"] + 1, change["start"] - done["at"])
        added = F.when(change["start"] >= done["at"], F.array(before, change["new"])).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(done["at"], change["end"]).alias("at"), F.concat(done["out"], added).alias("out"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["out"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    clean = F.when(F.size("entities") == 0, F.col("text")).otherwise(F.aggregate(changes, start, step, finish))
    return found.withColumn("text", clean).select(*docs.columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = find_disclosures(tables.read(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def plain(name: str, order: Column | None = None) -> Column:
        return F.transform(name, lambda s: F.struct(s["start"].alias("start"), (order if order is not None else s["order"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))

    every = F.array_sort(F.concat(plain("entities"), plain("terms", F.lit(len(KINDS)))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(spans.listed(F.col("entities")), 256).alias("base_sha256"), spans.listed(every).alias("spans"))
