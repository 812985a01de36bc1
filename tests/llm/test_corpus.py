"""Toxicity, languages, near copies, mixing and the pipeline on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tendero.llm import languages, mixing, near_copies, toxicity
from tests.llm import plain

#: Common words of four languages, enough to write made-up sentences.
WORDS = {
    "de": "der die und nicht einen zwischen schule wasser haus freundlich gestern wird auch kleine",
    "en": "the and with which there water house friendly yesterday would also small through they",
    "es": "el los una pero también entre escuela agua casa ayer pequeño donde muchos nosotros",
    "fr": "le les une mais aussi entre école eau maison hier petit beaucoup nous toujours",
}


def _text(rng: random.Random, lang: str, size: int) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=size))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, _text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(list(WORDS) * 100)]
    rows += [(1000, None, "en"), (1001, "", None), (1002, "12 -- 34", "de"), (1003, _text(rng, "fr", 40_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in languages.language_report(docs).collect()}
    held = [i for i, _, _ in rows[:400] if got[i].held_out]
    assert len(held) > 50 and sum(got[i].lang_pred == rows[i][2] for i in held) >= 0.98 * len(held)
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "fr"]
    assert all(0 <= row.score <= 1 for row in got.values())
    assert languages.language_report(docs.limit(0)).count() == 0


def test_pairs_of_terms_decide_toxicity():
    """Either made-up term alone is harmless; together they are toxic, which no sum of weights tells."""
    rng = random.Random(5)
    examples = []
    for i in range(1200):
        terms = [t for t, there in (("grumble", i % 2), ("villagers", i // 2 % 2)) if there]
        examples.append((" ".join([*terms, *rng.choices(WORDS["en"].split(), k=8)]), int(len(terms) == 2)))
    model = toxicity.fit_toxicity(examples)
    odds = model.scores([model.columns(x) for x in ("grumble the water", "villagers the water", "grumble villagers the", "")])
    assert odds[2] > 0 > max(odds[0], odds[1], odds[3])


def test_how_often_a_term_occurs_decides_toxicity():
    """Every made-up text holds the made-up term; only those that repeat it are toxic."""
    rng = random.Random(9)
    examples = []
    for i in range(600):
        often = 6 if i % 4 == 0 else 1
        examples.append((" ".join(["grumble"] * often + rng.choices(WORDS["en"].split(), k=40 - often)), int(often > 1)))
    model = toxicity.fit_toxicity(examples)
    rest = " ".join(WORDS["en"].split() * 3)
    odds = model.scores([model.columns(x) for x in (f"grumble {rest}", f"{'grumble ' * 7}{rest}")])
    assert odds[1] > 0 > odds[0]


def _similar(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for place in rng.sample(range(len(words)), edits):
        words[place] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Originals with edited copies, exact copies, and texts that only share a passage."""
    rng = random.Random(8)

    def fresh(size: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(size))

    texts = [None, "", "", "one two", "one two", "!!", "??"]
    for _ in range(12):
        original = fresh(200)
        texts += [original, original, *[_similar(rng, original, 3) for _ in range(6)]]
    passage = fresh(60)
    texts += [f"{fresh(80)} {passage} {fresh(80)}" for _ in range(40)]
    rows = [(i, text, f"s{i % 4}" if i % 9 else None, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, node string, near_id int")


def test_near_copies_equal_all_pairs(corpus):
    texts = [row.text or "" for row in corpus.orderBy("doc_id").collect()]
    links = [(i, j) for j, b in enumerate(texts) for i, a in enumerate(texts[:j]) if a == b or plain.similarity(a, b) >= 0.8]
    expected = plain.groups(links, list(range(len(texts))))
    got = {row.doc_id: row for row in near_copies.near_copy_groups(corpus).collect()}
    assert {i: row.group_id for i, row in got.items()} == expected
    assert all(row.group_size == list(expected.values()).count(row.group_id) for row in got.values())
    kept = near_copies.drop_near_copies(corpus)
    assert kept.columns == corpus.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))
    assert near_copies.near_copy_groups(corpus.limit(0)).count() == 0


def test_pairs_are_found_among_texts_of_one_template(spark):
    """Made-up letters that share 88% of their shingles; only those that share 2% more are alike."""
    rng = random.Random(6)

    def fresh(size: int) -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))

    template = fresh(444)
    texts = [f"{template} {fresh(60)}" for _ in range(400)]
    for _ in range(20):
        passage = fresh(10)
        texts += [f"{template} {passage} {fresh(50)}" for _ in range(2)]
    assert plain.similarity(texts[0], texts[1]) < 0.8 <= plain.similarity(texts[400], texts[401])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.group_id for row in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: i if i < 400 else i - i % 2 for i in range(440)}


def test_mix_comes_near_its_targets(corpus):
    report = mixing.mix_report(corpus)
    rows = {row.doc_id: row for row in report.collect()}
    assert rows == {row.doc_id: row for row in mixing.mix_report(corpus.repartition(7)).collect()}
    source = {row.doc_id: row.source for row in corpus.collect()}
    size = {row.doc_id: len(plain.WORD.findall(row.text or "")) for row in corpus.collect()}
    names = ["s0", "s1", "s2", "s3", None]
    sizes = [sum(n for i, n in size.items() if source[i] == name) for name in names]
    for name, target in zip(names, plain.shares(sizes, [5, 2, 1, 5, 2], 3)):
        own = [row for i, row in rows.items() if source[i] == name]
        assert all(abs(row.target - target) < 1e-6 and row.taken <= 3 * row.size == 3 * size[row.doc_id] for row in own)
        assert abs(sum(row.taken for row in own) - target) <= 110
    mix = mixing.mix_documents(corpus)
    assert mix.columns == corpus.columns
    assert mix.count() == sum(row.taken // row.size for row in rows.values() if row.size)
    assert mixing.mix_report(corpus.limit(0)).count() == 0


def test_shards_share_the_draws_exactly():
    dealt = mixing.split_quotas(np.array([700, 30, 1, 0]), 9, np.random.default_rng(1))
    assert dealt.sum(0).tolist() == [700, 30, 1, 0] and np.ptp(dealt.sum(1)) <= 1


def test_pipeline_stages_keep_the_columns(spark, corpus, tmp_path):
    docs = corpus.drop("near_id").withColumn("toxicity", F.lit("own column"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(0, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or out.columns == docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert docs.count() > 0 and docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
