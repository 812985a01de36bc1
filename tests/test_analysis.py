"""Analysis jobs agree with their reference SQL; forecasts beat repeating the last span."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from decimal import Decimal

import pytest
from tendero.operators.duplicates import duplicate_pairs
from tests.oracle import duck


def _words(name):
    bare = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return re.findall(r"[^\s\ufeff]+", bare)


def _slip(a, b):
    """One edit apart, by making every edit of ``a``."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    letters = set(b)
    edits = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters}
    edits |= {x + c + y[1:] for x, y in cuts if y for c in letters} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    return b in edits


def test_duplicate_products(spark, sf01):
    names = [row[:2] for row in duck(sf01).execute("SELECT id, name FROM products").fetchall()]
    # Names made up for the test.
    made_up = ["Cerveza Toyana 1 L", " CERVESA  toyana\t1 l", "Cerveza Toyana 2 L", "Cevreza Toyana 1 L", "Toyana Cerveza 1 L",
               "Piña", "pina", "Pinas", "", " ", "Jabón azul", "jabon\u0301 azul", "Jabo azul", "x" * 300, "x" * 299, "abcd1e", "abcd1f"]
    names += [(2**60 + i, name) for i, name in enumerate(made_up)]
    due = set()
    words = [(i, n, _words(n)) for i, n in names]
    for i, one, a in words:
        for j, two, b in words:
            odd = [(x, y) for x, y in zip(a, b) if x != y]
            fits = all(min(len(x), len(y)) >= 5 and not re.search(r"\d", x + y) and _slip(x, y) for x, y in odd)
            if i < j and a and len(a) == len(b) and len(odd) <= 1 and fits:
                due.add((i, j, one, two, not odd))
    found = [tuple(r) for r in duplicate_pairs(spark.createDataFrame(names, "id long, name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == due
