"""Aligned tokens against a plain walk over both token lists; texts made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tendero.llm.alignment import align_documents
from tendero.llm.queries import PACK_TOKENIZER, PIECE_MODEL
from tendero.llm.tokens import tokenizer_json

draw = random.Random(3)
TEXTS = [
    "", None, " ", "a", "  a  b\n  c \n", "x▁y", "<|endoftext|> the <s>", "it's 1234 ok!?", "日本語 テキスト 😀", "a" * 2000, "\x1c a\x85 b",
    "the the the", " ".join(draw.choices(["the", "naïve", "co-operate", "x1y2", "日本", "1999", "don't", ""], k=2000)),
    "".join(draw.choices("abcXYZ019+/=é日", k=5000)), "it's 1234 ok!?",
]


def _plain(texts):
    """Groups and links of each text by walking over its two token lists side by side."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tokenizer = Tokenizer.from_file(os.path.join(folder, PACK_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))

    def b_width(i):
        return 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())

    found, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text and "▁" not in text:
            a = [(i, len(a_tokenizer.id_to_token(i))) for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, b_width(i)) for i in b_model.encode(text)]
            n_a, n_b, i, j = len(a), len(b), 0, 0
            a_end, b_end, own = a[0][1], b[0][1], ([a[0][0]], [b[0][0]])
            while True:
                links.append((a[i][0], b[j][0]))
                meet = a_end == b_end
                step_a, step_b = a_end <= b_end, b_end <= a_end
                if meet:
                    groups.append("|".join(",".join(map(str, ids)) for ids in own))
                    own = ([], [])
                i, j = i + step_a, j + step_b
                if meet and i == n_a:
                    assert j == n_b
                    break
                if step_a:
                    a_end += a[i][1]
                    own[0].append(a[i][0])
                if step_b:
                    b_end += b[j][1]
                    own[1].append(b[j][0])
            found.append((n_a, n_b, groups, links))
        else:
            found.append((0, 0, groups, links))
        counts.update(links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("part_chars", [3, 700, 100_000])
def test_equals_a_plain_walk_however_texts_are_cut(spark, part_chars):
    folder = os.environ["TOKENIZER_DIR"]
    spec = tokenizer_json(os.path.join(folder, PACK_TOKENIZER))
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    ids = [2**60 + 1, None, *range(len(TEXTS) - 2)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in zip(ids, TEXTS)], "doc_id long, text string, n_a int").coalesce(2)
    found = sorted(map(tuple, align_documents(docs, spec, model, part_chars).collect()), key=str)
    assert found == sorted([(k, *x) for k, x in zip(ids, _plain(TEXTS))], key=str)
    assert align_documents(docs.limit(0), spec, model).count() == 0
