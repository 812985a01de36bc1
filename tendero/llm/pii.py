"""Finds and removes personal data, also words that give a person away without naming them.

Four kinds are found by their form: ``email``, ``ip``, ``card`` and ``phone``. A fifth, ``term``,
is learnt from the corpus. A word that again and again stands near one address or number, and
rarely anywhere else, tells a reader who is meant even where that address is left out. For a word
*t* and a found value *e*, ``P(e | t)`` is the share of texts with *t* that show *e* near it, and
``log2(P(e | t) / P(e))`` the bits that *t* tells about *e*. Words over both thresholds are
generalised to a placeholder; those that nearly determine *e* are removed.

Copies of one passage are no independent evidence. Texts in which *t* stands among the same words
therefore count as one, both where *e* is near and where it isn't. Of several places in a text,
one is taken by its hash, so that copies agree on it.

Null texts are empty texts without findings. Repeated rows all get their result. Columns that
clash with internal names are kept apart; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.common import stored, with_other_columns

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Forms of the kinds, in the order that settles equal starts. Each may start only where its run
#: of characters starts, or right behind the last find, so long runs are read once.
FORMS: dict[str, str] = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}]++"

#: Code points around a find that are searched for telling words, and the shortest such word.
REACH = 80
SHORTEST = 4
#: Words on each side by which copies of a passage are known.
AROUND = 6
#: Texts, copies of a passage merged, in which a word must stand near a value.
SIGHTINGS = 4
GENERALISE = 0.5
REMOVE = 0.9
LEAST_BITS = 5.0

SPANS = "array<struct<start:int,place:int,end:int,kind:string,value:string>>"


def _spans(text: Column, form: str, kind: str, place: int) -> Column:
    """All finds of ``form``, leftmost first, with their positions in code points.

    The text between the finds and the finds themselves are lined up and their lengths summed.
    """
    gaps, finds = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pairs = F.zip_with(gaps, finds, lambda gap, find: F.struct(F.length(gap).alias("gap"), find.alias("find")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.length(x["find"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"),
            F.lit(kind).alias("kind"), x["find"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    # The gap behind the last find has no partner.
    found = F.aggregate(F.filter(pairs, lambda x: x["find"].isNotNull()), begin, step, lambda done: done["found"])
    return F.when(F.rlike(text, F.lit(form)), found).otherwise(F.array().cast(SPANS))


def _holds(kind: str, value: Column) -> Column:
    """What a find must fulfil besides its form."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.rlike(value, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def formal_spans(text: Column) -> Column:
    """The finds of the four fixed kinds, ordered by start and then by kind."""

    def of(kind: str, place: int) -> Column:
        return F.filter(_spans(text, FORMS[kind], kind, place), lambda x: _holds(kind, x["value"]))

    return F.array_sort(F.concat(*[of(kind, place) for place, kind in enumerate(FORMS)]))


def _text_key(text: Column) -> Column:
    return F.md5(text)


def _passages(texts: DataFrame) -> DataFrame:
    """``key, term, passage``: the longer words of each text and a hash of the words around them."""
    around = F.transform("words", lambda word, i: F.struct(
        word.alias("term"),
        F.when(F.length(word) >= SHORTEST, F.xxhash64(
            F.slice("words", F.greatest(i + 1 - AROUND, F.lit(1)), F.least(i, F.lit(AROUND)) + 1 + AROUND)
        )).alias("passage"),
    ))
    return (
        texts.select("key", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
        .select("key", F.explode(around).alias("x"))
        .select("key", "x.term", "x.passage")
        .where(F.col("passage").isNotNull())
    )


def telling_terms(found: DataFrame) -> DataFrame:
    """Texts with words that give a found value away: ``key, terms, removed``.

    ``found`` has ``text`` and ``formal``. ``key`` is the text's hash; ``terms`` are the words to
    hide in it, in lower case, ``removed`` those of them that nearly determine the value.
    """
    keyed = found.withColumn("key", _text_key(F.col("text")))
    showing = stored(keyed.where(F.size("formal") > 0).select("key", "text", "formal"), "pii-showing")
    near = (
        showing.select("key", "text", F.explode("formal").alias("x"))
        .select(
            "key",
            F.xxhash64(F.lower("x.value")).alias("entity"),
            F.substring(F.col("text"), F.greatest(F.lit(1), F.col("x.start") - REACH + 1), F.least(F.lit(REACH), F.col("x.start"))).alias("left"),
            F.substring(F.col("text"), F.col("x.end") + 1, F.lit(REACH)).alias("right"),
        )
        .select(
            "key", "entity",
            F.regexp_extract_all(F.lower("left"), F.lit(WORD), F.lit(0)).alias("left"),
            F.regexp_extract_all(F.lower("right"), F.lit(WORD), F.lit(0)).alias("right"),
        )
        # Cut words at the edges go.
        .select(
            "key", "entity",
            F.explode(F.array_distinct(F.concat(
                F.slice("left", 2, F.greatest(F.size("left") - 1, F.lit(0))),
                F.slice("right", 1, F.greatest(F.size("right") - 1, F.lit(0))),
            ))).alias("term"),
        )
        .where((F.length("term") >= SHORTEST) & ~F.rlike("term", F.lit("^[0-9]+$")))
        .distinct()
    )
    passage = F.min("passage").alias("passage")
    near = near.join(_passages(showing).groupBy("key", "term").agg(passage), ["key", "term"])
    near = stored(near.select("entity", "term", "passage").distinct(), "pii-near")
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("seen")).where(F.col("seen") >= SIGHTINGS)
    pairs = stored(pairs, "pii-pairs")

    # An everyday word stands near many values, so it is ruled out before all texts are searched:
    # it can't be in fewer passages than those near any value.
    least = near.groupBy("term").agg(F.count_distinct("passage").alias("least_texts"))
    terms = (
        pairs.groupBy("term").agg(F.max("seen").alias("seen")).join(least, "term")
        .where(F.col("seen") >= GENERALISE * F.col("least_texts"))
        .select("term")
    )
    hits = _passages(keyed).join(stored(terms, "pii-suspects"), "term").groupBy("key", "term").agg(passage)
    hits = stored(hits, "pii-hits")
    texts = found.agg(F.count("*").alias("texts"))
    sums = pairs.groupBy("entity").agg(F.max("seen").alias("entity_texts"))
    flagged = (
        pairs.join(hits.groupBy("term").agg(F.count_distinct("passage").alias("term_texts")), "term")
        .join(sums, "entity")
        .join(texts)
        .withColumn("given", F.col("seen") / F.col("term_texts"))
        .where(
            (F.col("given") >= GENERALISE)
            & (F.log2(F.col("given") * F.col("texts") / F.col("entity_texts")) >= LEAST_BITS)
        )
        .groupBy("term")
        .agg(F.max("given").alias("given"))
    )
    return (
        hits.join(flagged, "term")
        .groupBy("key")
        .agg(
            F.collect_set("term").alias("terms"),
            F.collect_set(F.when(F.col("given") >= REMOVE, F.col("term"))).alias("removed"),
        )
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii_text``, the text searched, and ``pii_spans``, its findings.

    A span has ``start`` and ``end`` in code points (end exclusive), ``kind``, ``value`` and
    ``place``, the kind's number. Spans are ordered by start, then kind; ``term`` comes last.
    Removed terms have the place 5, generalised ones 4.
    """
    own = docs.withColumn("pii_text", F.coalesce("text", F.lit("")))
    found = own.withColumn("pii_formal", formal_spans(F.col("pii_text")))
    terms = stored(
        telling_terms(found.select(F.col("pii_text").alias("text"), F.col("pii_formal").alias("formal"))), "pii-terms"
    ).select(F.col("key").alias("pii_key"), F.col("terms").alias("pii_terms"), F.col("removed").alias("pii_removed"))
    words = F.transform(
        F.filter(_spans(F.col("pii_text"), WORD, "term", 4), lambda x: F.array_contains("pii_terms", F.lower(x["value"]))),
        lambda x: x.withField("place", F.when(F.array_contains("pii_removed", F.lower(x["value"])), 5).otherwise(4)),
    )
    return (
        found.withColumn("pii_key", _text_key(F.col("pii_text")))
        .join(terms, "pii_key", "left")
        .withColumn(
            "pii_spans",
            F.when(F.col("pii_terms").isNull(), F.col("pii_formal")).otherwise(F.array_sort(F.concat("pii_formal", words))),
        )
        .drop("pii_key", "pii_terms", "pii_removed", "pii_formal")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in brackets, or removed.

    Overlapping finds are replaced as one. Rows, columns and texts without finds stay as they are.
    """
    text = F.col("pii_text")

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        sign = F.when(x["place"] == 5, F.lit("")).otherwise(F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))
        return (
            F.when(x["start"] < done["at"], F.struct(F.greatest(done["at"], x["end"]).alias("at"), done["parts"].alias("parts")))
            .otherwise(F.struct(x["end"].alias("at"), F.concat(done["parts"], F.array(gap, sign)).alias("parts")))
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("pii_spans", begin, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    shown = F.when(F.size("pii_spans") > 0, clean).otherwise(F.col("text"))
    return with_other_columns(docs, ["text"], lambda rows: find_personal_data(rows).withColumn("text", shown))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Findings per document: counts by kind, a digest of the four fixed kinds, and all spans."""
    spans = F.col("pii_spans")
    formal = F.filter(spans, lambda x: x["place"] < 4)

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *[number(kind) for kind in FORMS],
        F.sha2(spans_text(formal), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
        number("term"),
    )
