"""Vector and archive operators, against brute force on small rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import archive, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up(n: int = 400) -> list[tuple]:
    chance = np.random.default_rng(4)
    rows = chance.normal(size=(n, 24)).astype(np.float32)
    rows[100:160] = rows[100] + 0.25 * chance.normal(size=(60, 24))
    rows[200:220] = rows[200]
    odd = [None, [0.0] * 24, [math.nan] + [1.0] * 23, [None] + [1.0] * 23, [math.inf] * 24]
    return [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(n + i, e, None) for i, e in enumerate(odd)]


def _cosines(rows):
    unit = np.array([e for _, e, _ in rows[:-5]], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    return unit @ unit.T


@pytest.mark.parametrize("block_rows", [vectors.BLOCK_ROWS, 40])
def test_near_duplicates_match_brute_force(spark, block_rows):
    rows = made_up()
    linked = _cosines(rows) >= 0.9
    np.fill_diagonal(linked, False)
    root = np.arange(len(linked))
    for _ in root:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(root))])
    expected = {(i, int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(root))} | {(i, 0, i, True) for i, *_ in rows[-5:]}
    assert {tuple(r) for r in vectors.near_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()} == expected


def test_vectors_of_every_length_link_within_it(spark):
    rows = [(1, [1.0, 0.0, 0.0], 0), (2, [1.0, 0.1, 0.0], 0), (3, [0.0, 0.0, 1.0], 0), (4, [1.0, 0.0], 0), (5, [2.0, 0.0], 0), (6, [1.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {(r.vec_id, r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)}
    found = sorted((r.query_id, r.rank, r.vec_id) for r in vectors.nearest(table, F.lit(True)).collect())
    assert found == [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2), (4, 1, 5), (5, 1, 4)]


def test_a_cosine_just_below_the_threshold_is_no_link(spark):
    def at(cosine):
        return [cosine, math.sqrt(1 - cosine * cosine)]

    rows = [(1, [1.0, 0.0]), (2, at(0.9 - 5e-10)), (3, [1.0, 0.0, 0.0]), (4, [*at(0.9 + 5e-10), 0.0])]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.n_links for r in found} == {1: 0, 2: 0, 3: 1, 4: 1}


def test_nearest_reaches_most_true_neighbours(spark):
    rows = made_up(2000)
    cosines = _cosines(rows)
    np.fill_diagonal(cosines, -2)
    # Blocks of 50 rows: every query leaves half of them out on each curve.
    found = vectors.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, block_rows=50).collect()
    assert len(found) == 40 * 5
    assert all(abs(cosines[r.query_id, r.vec_id] - r.score) < 1e-12 for r in found)
    least = {i: np.sort(cosines[i])[-5] for i in range(0, 2000, 50)}
    assert sum(r.score >= least[r.query_id] - 1e-12 for r in found) >= 0.9 * len(found)


def test_equal_vectors_are_found_by_their_smallest_ids(spark):
    # Two thirds of all rows are copies, more than a window holds.
    chance = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 else chance.normal(size=3).tolist(), 0) for i in range(600)]
    found = vectors.nearest(spark.createDataFrame(rows + rows[:50], SCHEMA), F.col("vec_id").isin(2, 400), block_rows=20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [*((2, i + 1, v) for i, v in enumerate([1, 4, 5, 7, 8])), *((400, i + 1, v) for i, v in enumerate([1, 2, 4, 5, 7]))]
    assert len({r.score for r in found}) == 1


def test_no_vectors_no_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_duplicates(empty).collect() == []
    assert vectors.nearest(empty, F.lit(True)).collect() == []


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    walk = cells[np.argsort(vectors.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_archive_round_trip(spark, tmp_path):
    long, short = "<p>é</p>" * 40, "<p>"
    rows = [(3, "http://example.com/ a", long), (1, None, long), (2, "u", short), (4, "u", short), (5, "u", None), (None, "u", long), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (1, None, long)]
    archive.write(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "pages"))
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.digest, r.payload_bytes, r.payload) for r in archive.read(spark, str(tmp_path / "pages")).collect()), key=repr)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        again = html == long and page != 1
        expected.append((page, "revisit" if again else "response", 1 if again else None, hashlib.sha256(data).hexdigest(), len(data), None if again else bytearray(data)))
    assert found == sorted(expected, key=repr)


def test_single_records_are_fetched_by_page(spark, tmp_path, monkeypatch):
    long = "<p>é</p>" * 40
    # Frames of a few records, so that most of the archive is left unread.
    monkeypatch.setattr(archive, "FRAME_BYTES", 2000)
    rows = [(i, "http://example.com", f"{i} {long}") for i in range(50)] + [(60, "u", f"7 {long}"), (61, "u", None), (61, "u", "twice"), (None, "u", "no id")]
    archive.write(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "pages"))
    wanted = spark.createDataFrame([(3,), (60,), (60,), (61,), (999,), (None,)], "page_id long")
    found = {(r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in archive.fetch(wanted, str(tmp_path / "pages")).collect()}
    assert found == {(3, "response", None, f"3 {long}"), (60, "revisit", 7, f"7 {long}"), (61, "response", None, ""), (61, "response", None, "twice")}
