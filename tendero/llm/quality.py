"""A ledger of quality rules: every rule is evaluated once and leaves one bit.

``measure`` reads each text once and returns its measurements. ``ledger`` turns them into
``failed_rules``, where bit *i* is set if rule *i* fails. A policy is a named set of rules, so a
new policy, or the question what a single rule costs, needs the ledger only and not the texts.

Null and empty texts have no words and zero measurements; they fail ``few_words``. Repeated rows
and rows with a null ``doc_id`` are measured like any other. Columns other than ``doc_id`` and
``text`` are ignored. An empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows in which a text repeats itself.
WINDOW = 5


def rules() -> dict[str, Column]:
    """The rules over the measured columns, by name, true if a text fails; a rule's place is its bit."""
    words = F.col("n_words")
    return {
        "few_words": words < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * words,
        "symbols": 10 * F.col("n_symbols") > 5 * words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 40 * F.col("n_lines"),
        "short_mean_word": F.col("word_chars") < 2 * words,
        "long_mean_word": F.col("word_chars") > 20 * words,
    }


#: Which rules reject a document, by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "short_mean_word", "long_mean_word"),
}


def _mask(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Lines count if they hold a word; a line equal to an earlier one is a repeat.
    ``n_repeat_words`` are the words in windows of five that the text holds twice or more.
    Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id",
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.array_remove(F.split(text, f"[{SPACES}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "").alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
    )
    words = F.col("words")
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    hashed = read.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])).alias("windows"),
    )
    # Only texts that repeat a window have their windows sorted; equal ones are then neighbours.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("placed", F.when(repeats, placed)).drop("windows")
    own = F.col("placed")
    twice = F.filter(
        own,
        lambda x, k: F.coalesce(x["h"] == F.get(own, k + 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get(own, k - 1)["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda done, i: F.struct(
            (done["n"] + i + WINDOW - F.greatest(i, done["upto"])).alias("n"), (i + WINDOW).alias("upto")
        ),
        lambda done: done["n"],
    )
    return ordered.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.when(own.isNotNull(), covered).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements with ``failed_rules``, one bit for each rule a document fails."""
    bits = F.lit(0)
    for place, fails in enumerate(rules().values()):
        bits = bits.bitwiseOR(F.when(fails, F.lit(1 << place)).otherwise(F.lit(0)))
    return measure(docs).withColumn("failed_rules", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(_mask(policy))) == 0


def ablation(entries: DataFrame) -> DataFrame:
    """For each policy and rule of it: documents that fail it, and those that fail nothing else.

    The ledger is first counted by its bits, so at most two to the number of rules rows remain.
    """
    counts = entries.groupBy("failed_rules").agg(F.count("*").alias("n"))
    parts = []
    names = list(rules())
    for policy, chosen in POLICIES.items():
        left = F.col("failed_rules").bitwiseAND(F.lit(_mask(policy)))
        for rule in chosen:
            bit = 1 << names.index(rule)
            parts.append(
                F.struct(
                    F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                    F.when(left.bitwiseAND(F.lit(bit)) != 0, F.col("n")).otherwise(0).alias("fail"),
                    F.when(left == bit, F.col("n")).otherwise(0).alias("fail_only_this"),
                )
            )
    return (
        counts.select(F.explode(F.array(*parts)).alias("p"))
        .groupBy("p.policy", "p.rule")
        .agg(F.sum("p.fail").alias("fail"), F.sum("p.fail_only_this").alias("fail_only_this"))
    )


def quality_verdicts(docs: DataFrame, policy: str = "v2") -> DataFrame:
    """Measurements with ``base_failed`` and ``kept``, the verdict of ``policy``."""
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "n_lines", "failed_rules",
    )
