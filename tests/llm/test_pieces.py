"""SentencePiece ids and texts against the library; odd and random texts made up for the test."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tendero.llm.pieces import PieceModel, with_ids, with_text
from tendero.llm.queries import PIECE_MODEL

ODD = [
    "", " ", "  ", " a", "a ", "x " * 3, " " * 16, " " * 17, " " * 33 + "x", " " * 16 + "foo", "a" + " " * 50,
    "thethethe" * 20, "a" * 1000, "\0a\n\n\tb", "a▁b ▁▁", "😀ü퟿é", "  \n  x", "1234 5678", "=" * 100, "<s>a</s><0x41>",
]


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def test_ids_equal_the_library_on_random_joints_of_pieces(content, library):
    draw = random.Random(5)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    texts = ODD + ["".join(draw.choices(pieces, k=draw.randrange(1, 40))) for _ in range(1500)]
    texts += ["".join(draw.choices(["the", "in", "er", " ", "th", "an", "o", "s"], k=60)) for _ in range(500)]
    found = [np.frombuffer(one, "<i4").tolist() for one in PieceModel(content).encode(texts)]
    assert found == library.encode(texts)


def test_any_ids_decode_as_in_the_library(content, library):
    draw, own = random.Random(6), PieceModel(content)
    for _ in range(2000):
        ids = [draw.choice([draw.randrange(262), draw.randrange(32000), 29871]) for _ in range(draw.randrange(12))]
        assert own.decode(ids) == library.decode(ids), ids


def test_columns_round_trip_with_null_ids_and_other_columns(spark, content, library):
    big = 2**60 + 1
    rows = [(big, "Größe 12", 7), (None, None, None), (big, "Größe 12", 7), (4, "", big)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").coalesce(1)
    back = with_text(with_ids(docs, content), content).collect()
    assert [(row.doc_id, row.text) for row in back] == [(key, text or "") for key, text, _ in rows]
    assert back[0].ids == library.encode("Größe 12", add_eos=True)
    assert with_ids(docs.limit(0), content).count() == 0
