"""Ids and other columns come back exactly, also beside nulls; rows made up for the test."""

import os

import pytest
from tokenizers import Tokenizer

from tendero.llm import languages, packing, topk, toxicity
from tendero.llm.queries import PACK_END, PACK_TOKENIZER
from tendero.llm.token_store import read_token_store, write_token_store
from tendero.llm.tokens import tokenizer_json

BIG = 2**60 + 1
ROWS = [(BIG, "the quiet river runs", None), (None, "you are a fool", BIG), (BIG + 2, None, 7), (BIG, "the quiet river runs", None)]
IDS = sorted((row[0] for row in ROWS), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, extra long").coalesce(1)


@pytest.fixture(scope="module")
def spec():
    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], PACK_TOKENIZER))


def _ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def test_token_store_and_packing(docs, spark, spec, tmp_path):
    write_token_store(docs, spec, str(tmp_path / "store"), 1)
    assert _ids(read_token_store(spark, str(tmp_path / "store")).collect()) == IDS
    pieces = packing.pack_documents(docs, spec, PACK_END).collect()
    assert {row.doc_id for row in pieces} == set(IDS)
    assert sum(row.length for row in pieces) == sum(row.doc_tokens for row in pieces if row.start == 0)


def test_models_keep_ids_and_other_columns(docs, spark):
    examples = [(f"you {word} fool", 1) for word in "abcdefghij"] + [(f"the {word} river", 0) for word in "abcdefghij"]
    model = toxicity.fit_toxicity(examples)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert sorted(((r.doc_id, r.text, r.extra) for r in scored), key=str) == sorted(ROWS, key=str)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
    assert _ids(languages.language_report(docs.selectExpr("*", "'en' AS lang")).collect()) == IDS


def test_special_names_have_the_ids_of_the_library(docs, spark, spec):
    text = "end <|endoftext|> of it<|endoftext|>"
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), spec, PACK_END).collect()
    assert pieces[0].doc_tokens == len(Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids) + 1


def test_very_large_components_have_a_score(spark):
    rows = spark.createDataFrame([(1, [1e30, 1.0]), (2, [1.0, 0.5]), (3, [-1e30, 0.0])], "vec_id long, embedding array<double>")
    vectors = topk.whole_vectors(rows)
    found = [(r.query_id, r.rank, r.vec_id) for r in topk.top_k(vectors, vectors, 2).orderBy("query_id", "rank").collect()]
    assert found == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
