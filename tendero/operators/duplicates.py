"""Products that were probably entered twice, misspelt names included."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import cut_lineage

#: A word must have so many characters, and no digit, to count as misspelt.
SHORTEST = 5


def _plain_letters() -> tuple[str, str]:
    """Letters with marks, and the letters without them, from their Unicode decompositions."""
    marked, plain = [], []
    for char in map(chr, range(0xC0, 0x2000)):
        parts = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c)]
        if len(parts) == 1 and parts[0] != char:
            marked.append(char)
            plain.append(parts[0])
    return "".join(marked), "".join(plain)


def name_words(name: Column) -> Column:
    """Lower-case words without accents or other combining marks; empty for a blank name."""
    bare = F.regexp_replace(F.translate(F.lower(name), *_plain_letters()), r"\p{M}+", "")
    return F.filter(F.split(bare, r"[\s\p{Z}\x{FEFF}]+"), lambda word: word != "")


def _one_slip(a: Column, b: Column) -> Column:
    """One character more, less or other, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def duplicate_pairs(products: DataFrame) -> DataFrame:
    """Pairs of products whose names are equal, or differ by one slip in one longer word.

    Distinct names are compared, not products. Two words one slip apart have a common form once a
    character (or none) is left out of each, so names meet only where all other words and such a
    form agree; pairs of everything that shares a brand or a size are never formed.
    """
    named = cut_lineage(products.select("id", "name", name_words(F.col("name")).alias("words")).filter(F.size("words") > 0))
    spots = named.select("words").distinct().select("words", F.posexplode("words").alias("at", "word")).filter(
        (F.length("word") >= SHORTEST) & ~F.col("word").rlike(r"\p{Nd}"))
    forms = F.array_union(F.array("word"), F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring(F.col("word"), F.lit(1), i - 1), F.substring(F.col("word"), i + 1, F.length("word")))))
    others = F.transform("words", lambda word, i: F.when(i != F.col("at"), word))
    keyed = spots.select("words", "word", F.explode(forms).alias("form"), others.alias("others"), "at")
    one, two = (keyed.select("others", "at", "form", F.col("words").alias(f"words_{x}"), F.col("word").alias(f"word_{x}")) for x in "ab")
    alike = (
        one.join(two, ["others", "at", "form"]).filter(F.col("word_a") < F.col("word_b"))
        .select("words_a", "words_b", "word_a", "word_b").distinct().filter(_one_slip(F.col("word_a"), F.col("word_b")))
    )
    a, b = (named.select(F.col("id").alias(f"product_{x}"), F.col("name").alias(f"name_{x}"), F.col("words").alias(f"words_{x}")) for x in "ab")
    same = a.join(b, F.col("words_a") == F.col("words_b")).filter(F.col("product_a") < F.col("product_b")).withColumn("same_name", F.lit(True))
    near = alike.join(a, "words_a").join(b, "words_b").withColumn("same_name", F.lit(False))
    first = F.col("product_a") < F.col("product_b")
    ordered = near.select(
        F.least("product_a", "product_b").alias("product_a"), F.greatest("product_a", "product_b").alias("product_b"),
        F.when(first, F.col("name_a")).otherwise(F.col("name_b")).alias("name_a"),
        F.when(first, F.col("name_b")).otherwise(F.col("name_a")).alias("name_b"), "same_name")
    return same.select(*ordered.columns).unionByName(ordered)
