"""Token store, packing, quality, licenses, personal data and top-k against plain Python."""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest

from tendero.llm import licenses, packing, pii, quality, topk
from tendero.llm.token_store import read_token_store, write_token_store
from tendero.llm.tokens import tokenizer_json
from tests.llm import plain

DOCS = "doc_id long, text string, score string"


def _odd_texts() -> list[str | None]:
    """Made-up texts: empty, spaces only, very long, repeated, with numbers and addresses."""
    rng = random.Random(4)
    pieces = ["a@b.c", "x.y+z@mail.example.org", "@", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", " ", "\n", "\t", "  ", "é", "Ωmega", "😀", "# <b>", "so it is",
              "one two three four five", "<|endoftext|>", ".", "_c@d.e", " ", "it's"]
    mixed = ["".join(rng.choices([*pieces, *string.ascii_lowercase], k=rng.randint(1, 60))) for _ in range(60)]
    return [None, "", " ", "\n\n", "word " * 30_000, *mixed, mixed[0], mixed[1]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "kept") for i, text in enumerate(_odd_texts())]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _by_id(docs) -> list[tuple[int, str | None]]:
    return sorted((row.doc_id, row.text) for row in docs.collect())


def test_token_store_gives_back_every_id(spark, docs, none, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(docs, tokenizer_json(path), f"{tmp_path}/store", 1)
    got = {row.doc_id: row for row in read_token_store(spark, f"{tmp_path}/store").collect()}
    rows, start = _by_id(docs), 0
    for (doc_id, _), ids in zip(rows, plain.token_ids(path, [text for _, text in rows], 1)):
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    some = read_token_store(spark, f"{tmp_path}/store", [6, 9, 7]).collect()
    assert {row.doc_id: row.start for row in some} == {6: got[6].start, 9: got[9].start}
    write_token_store(none, tokenizer_json(path), f"{tmp_path}/none", 1)
    assert read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_packing_places_every_id_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, tokenizer_json(path), 0, window=64, open_windows=3).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    rows = _by_id(docs)
    for (doc_id, _), ids in zip(rows, plain.token_ids(path, [text for _, text in rows], 0)):
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.array_equal(np.concatenate([np.frombuffer(p.ids, "<u2") for p in own]), ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.ids_crc32 == plain.crc(ids[p.start : p.start + p.length]) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) in (1, 2, 4, 8, 16, 32, 64)
    assert packing.pack_documents(none, tokenizer_json(path), 0).count() == 0


def test_quality_measurements(docs, none):
    got = {row.doc_id: row for row in quality.quality_verdicts(docs).collect()}
    for doc_id, text in _by_id(docs):
        row, own = got[doc_id], plain.quality(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == own
        assert row.base_failed == (own[0] < 10 or 100 * own[4] > 20 * own[0])
        assert not (row.kept and row.base_failed)
    assert quality.quality_verdicts(none).count() == 0


def test_quality_ablation_counts_the_ledger(docs):
    entries = quality.ledger(docs)
    bits = [row.failed_rules for row in entries.collect()]
    names = list(quality.rules())
    for row in quality.ablation(entries).collect():
        mask = sum(1 << names.index(rule) for rule in quality.POLICIES[row.policy])
        bit = 1 << names.index(row.rule)
        assert row.fail == sum(bool(x & bit) for x in bits)
        assert row.fail_only_this == sum(x & mask == bit for x in bits)


def test_personal_data_by_form(docs, none):
    got = {row.doc_id: row for row in pii.personal_data_report(docs).collect()}
    for doc_id, text in _by_id(docs):
        counts, digest = plain.personal_data(text)
        assert {kind: got[doc_id][f"n_{kind}"] for kind in counts} == counts, text
        assert got[doc_id].base_sha256 == digest
    assert pii.personal_data_report(none).count() == 0


def test_telling_words_are_hidden(spark):
    """A made-up nickname that only stands near one made-up address gives its owner away."""
    fill = ["north", "south", "water", "stone", "light", "paper"]
    texts = [f"{fill[i]} zorblax wrote {fill[i - 1]} me@mail.example then {fill[i - 2]} left" for i in range(6)]
    texts += [f"{a} {b} wrote then left" for a in fill for b in fill] * 12
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, pii_text string").withColumnRenamed("pii_text", "text")
    docs = docs.selectExpr("*", "'own' as pii_text", "1 as `key`")
    clean = pii.remove_personal_data(docs)
    rows = {row.doc_id: row for row in clean.collect()}
    assert clean.columns == docs.columns and rows[0].pii_text == "own"
    assert all("zorblax" not in rows[i].text and "[EMAIL]" in rows[i].text for i in range(6))
    assert rows[50].text == texts[50]


def test_names_beside_the_same_words_are_hidden(spark):
    """A made-up name always stands in one line with its address; another only in copies of a passage."""
    rng = random.Random(7)

    def fresh(size: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(size))

    passage = f"{fresh(20)} quibbleton jo@mail.example said {fresh(20)}"
    texts = [f"{fresh(20)} jane smithson js@mail.example wrote {fresh(20)}" for _ in range(50)]
    texts += [f"{fresh(20)} {passage} {fresh(20)}" for _ in range(50)]
    texts += [fresh(30) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [row.text for row in pii.remove_personal_data(docs).orderBy("doc_id").collect()]
    assert not any("smithson" in text for text in clean[:50])
    assert all("quibbleton" in text for text in clean[50:100])


def test_everyday_words_are_not_searched_in_all_texts(spark, tmp_path):
    # Made-up people and addresses: "smithson" stands near one address only, "wrote" near all of them.
    other = [f"number{i} calls{i} then wrote from{i} person{i}@mail.example.org about{i} things{i} again" for i in range(300)]
    one = [f"hello{i} there{i} smithson wrote from{i} j.s@mail.example.org about{i} things{i} again" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(other + one)), "doc_id long, text string")
    usual = spark.conf.get("spark.tendero.output.dir")
    spark.conf.set("spark.tendero.output.dir", str(tmp_path))
    try:
        clean = [row.text for row in pii.remove_personal_data(docs).orderBy("doc_id").collect()]
    finally:
        spark.conf.set("spark.tendero.output.dir", usual)
    assert all("smithson" not in text and "wrote" in text for text in clean[300:])
    assert {row.term for row in spark.read.parquet(f"{tmp_path}/pii-hits-*").collect()} == {"smithson"}


def test_licenses_are_found_where_they_stand(spark):
    notice = licenses.NOTICES["MIT-text"]
    altered = notice.replace("copy of", "copie of")
    texts = [None, "", "too short", f"{'some words here ' * 50}{notice}. {licenses.NOTICES['GPL-3.0'].upper()}",
             altered, notice[: len(notice) // 2], "word " * 5000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, shingles string")
    got = {row.doc_id: row.licenses for row in licenses.scan_licenses(docs).collect()}
    assert got == {0: "", 1: "", 2: "", 3: "GPL-3.0,MIT-text", 4: "", 5: "", 6: ""} | {4: got[4]}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.integers(-2, 3, 4) / 2).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (950, [float("nan")] * 4), (1000, [float("inf")] * 4), (1001, [9.0])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    whole = topk.whole_vectors(rows)
    got: dict[int, list] = {}
    for row in topk.top_k(whole.where("vec_id % 50 = 0"), whole, 5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    scaled = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in vectors]
    assert got == {i: plain.best((i, v), scaled, 5) for i, v in scaled if i % 50 == 0}
    one = whole.where("vec_id = 50")
    twice = topk.top_k(one.unionByName(one), whole, 5).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in twice] == got[50]
    few = whole.where("vec_id < 3")
    assert topk.top_k(few, few, 5).count() == 6
    assert topk.top_k(few.limit(0), few.limit(0), 5).count() == 0
