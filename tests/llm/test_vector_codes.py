"""Codes from trees of balls against comparing every part with every entry; made-up vectors."""

import numpy as np
import pytest

from tendero.llm.vector_codes import ball_tree, distances, nearest_entries, vector_codes


def _plain(rows):
    whole = np.array([[int(np.floor(1024 * x)) for x in vector] for _, vector in sorted(rows)])
    books, codes, errors = [], [], 0
    for points in np.split(whole, 4, axis=1):
        book = points[:256].copy()
        for _ in range(4):
            owner = ((points[:, None] - book[None]) ** 2).sum(2).argmin(1)
            for entry in set(owner):
                own = points[owner == entry]
                book[entry] = own.sum(0) // len(own)
        away = ((points[:, None] - book[None]) ** 2).sum(2)
        books.append(book)
        codes.append(away.argmin(1))
        errors = errors + away.min(1)
    return {key: (bytes(code).hex(), int(error)) for (key, _), code, error in zip(sorted(rows), np.array(codes, np.uint8).T, errors)}, books


def test_equals_a_search_through_all_entries(spark):
    draw = np.random.default_rng(2)
    centers = draw.normal(size=(12, 8))
    vectors = [(centers[i % 12] + draw.normal(size=8) * 0.05).tolist() for i in range(900)] + [[0.5] * 8] * 60
    rows = [(2**60 + i, vector) for i, vector in enumerate(vectors)]
    odd = [(1, None), (2, [0.1] * 7 + [float("nan")]), (3, [float("inf")] * 8), (4, [0.1] * 7 + [None]), (5, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vec array<double>")
    codes, books = vector_codes(table)
    expected, expected_books = _plain(rows)
    assert {row.vec_id: (row.code, row.error) for row in codes.collect()} == expected
    assert all((a == b).all() for a, b in zip(books, expected_books))


def test_owned_balls_have_the_sums_of_their_points():
    draw = np.random.default_rng(4)
    points = (draw.integers(0, 4, (3000, 1)) * 5000 + draw.integers(0, 50, (3000, 3))).astype(np.int64)
    entries = np.array([[0, 0, 0], [5000, 5000, 5000], [0, 0, 0], [15000, 15000, 15000]], np.int64)
    tree = ball_tree(points)
    assert sorted(tree.places) == list(range(3000)) and (points[tree.places] == tree.points).all()
    owner, sums, counts = nearest_entries(tree, entries)
    assert (owner == distances(tree.points, entries).argmin(1)).all() and counts[2] == 0
    for entry in range(4):
        assert (sums[entry] == tree.points[owner == entry].sum(0)).all() and counts[entry] == (owner == entry).sum()


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0, 3.0]], [[1e30, -1e30, 0.0, 1.0]], [[1.0] * 4, [1.0] * 8]])
def test_small_and_odd_tables_have_a_result(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, vec array<double>")
    found = vector_codes(table)[0].collect()
    assert [(row.code, row.error) for row in found] == ([("00000000", 0)] if vectors and len(vectors[0]) == 4 else [])
