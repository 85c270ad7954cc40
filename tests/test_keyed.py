"""Keyed tables: merges write their own rows only, and survive being stopped or repeated."""

from __future__ import annotations

from boutique.sources import keyed


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), "id string, part int, value int")


def current(spark, path):
    return sorted(map(tuple, keyed.read_keyed_table(spark, path).collect()), key=str)


def test_merges_replace_rows_by_key(spark, tmp_path):
    path, keys = str(tmp_path / "table"), ["id", "part"]
    keyed.merge_keyed_table(path, frame(spark, ("a", 1, 1), ("a", None, 2), ("b", 1, 3), ("b", 1, 4)), keys)
    batch, gone = frame(spark, ("a", None, 20), ("c", 1, 5)), frame(spark, ("b", 1, 0), ("d", 1, 0))
    expected = [("a", 1, 1), ("a", None, 20), ("c", 1, 5)]
    for _ in range(2):
        keyed.merge_keyed_table(path, batch, keys, replaced=gone)
        assert current(spark, path) == expected
    keyed.compact_keyed_table(spark, path)
    assert current(spark, path) == expected
    keyed.merge_keyed_table(path, frame(spark, ("a", 1, 9)), keys)
    assert current(spark, path) == [("a", 1, 9), *expected[1:]]


def test_a_merge_stopped_before_its_commit_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    keyed.write_keyed_table(frame(spark, ("a", 1, 1), ("b", 1, 2)), path, ["id"])
    keyed.write_batch(path, frame(spark, ("a", 1, 7)), None, 2)
    assert current(spark, path) == [("a", 1, 1), ("b", 1, 2)]
    keyed.merge_keyed_table(path, frame(spark, ("a", 1, 7)), ["id"])
    assert current(spark, path) == [("a", 1, 7), ("b", 1, 2)]


def test_a_merge_writes_only_its_batch(spark, tmp_path):
    path = str(tmp_path / "table")
    keyed.write_keyed_table(spark.range(1000).selectExpr("string(id) AS id"), path, ["id"])
    before = set((tmp_path / "table" / "batches").iterdir())
    keyed.merge_keyed_table(path, spark.createDataFrame([("5",)], "id string"), ["id"])
    (added,) = set((tmp_path / "table" / "batches").iterdir()) - before
    assert spark.read.parquet(str(added)).count() == 1


def test_many_merges_are_folded_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_MERGES", 4)
    path, expected = str(tmp_path / "table"), {}
    for i in range(11):
        keyed.merge_keyed_table(path, frame(spark, (f"k{i % 3}", 1, i), (f"only {i}", 1, i)), ["id"])
        expected |= {f"k{i % 3}": i, f"only {i}": i}
        assert len(keyed._commits(spark, path)) < 4
    assert current(spark, path) == sorted((key, 1, value) for key, value in expected.items())
