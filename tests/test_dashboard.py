"""The dashboard's tables equal the single analyses and change all at once or not at all."""

from __future__ import annotations

import pytest

from boutique import jobs
from boutique.plans.dashboard import DASHBOARD_PAGES, publish_dashboard
from boutique.sources.published import publish_tables, published_tables
from boutique.sources.raw import MissingInputError


def rows_of(df) -> list[str]:
    return sorted(str([round(v, 4) if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_tables_equal_the_single_analyses(spark, odd, tmp_path):
    folder = str(tmp_path / "dashboard")
    for _ in range(2):
        report = {row.table_name: row for row in publish_dashboard(spark, odd, folder).collect()}
    stored = published_tables(spark, folder)
    assert stored.keys() == report.keys() == {name for names in DASHBOARD_PAGES.values() for name in names}
    for name, df in stored.items():
        expected = getattr(jobs, name)(spark, odd)
        assert df.columns == expected.columns
        assert rows_of(df) == rows_of(expected), name
        assert report[name].row_count == df.count() and name in DASHBOARD_PAGES[report[name].page]
    with pytest.raises(MissingInputError, match="customers"):
        publish_dashboard(spark, str(tmp_path), folder)
    assert rows_of(published_tables(spark, folder)["segment_shares"]) == rows_of(stored["segment_shares"])


def test_a_run_that_stops_part_way_changes_nothing(spark, tmp_path):
    folder = str(tmp_path)
    assert published_tables(spark, folder) == {}
    failing = spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"one": spark.range(5), "two": failing}, folder)
    assert published_tables(spark, folder) == {}
    publish_tables(spark, {"one": spark.range(1), "two": spark.range(2)}, folder)
    reader = published_tables(spark, folder)
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"one": spark.range(5), "two": failing}, folder)
    assert [df.count() for df in published_tables(spark, folder).values()] == [1, 2]
    publish_tables(spark, {"one": spark.range(3), "two": spark.range(4)}, folder)
    assert [df.count() for df in published_tables(spark, folder).values()] == [3, 4]
    assert [df.count() for df in reader.values()] == [1, 2]
