"""The streamed attribution mart equals the one built whole, whichever of order and visit comes first."""

from __future__ import annotations

from collections import Counter

import pytest

from boutique.plans.layers import Layers
from boutique.streaming import run_until_caught_up
from boutique.streaming.jobs import read_result, start_marketing_attribution


def counted(df) -> Counter:
    return Counter(tuple(round(v, 4) + 0.0 if isinstance(v, float) else v for v in row) for row in df.collect())


@pytest.mark.parametrize("first", ["shop_orders", "web_sessions"])
def test_orders_and_visits_far_apart(spark, odd, tmp_path, first):
    layers = Layers(spark, odd)
    second = {"shop_orders": "web_sessions", "web_sessions": "shop_orders"}[first]

    def arrive(table: str, part: int) -> None:
        rows = layers.raw[table].where(f"pmod(hash(*), 3) = {part}")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / table))

    def run() -> Counter:
        run_until_caught_up(start_marketing_attribution(
            spark, str(tmp_path / "shop_orders"), str(tmp_path / "web_sessions"), layers.financials_by_stored_ids,
            str(tmp_path / "checkpoint"), str(tmp_path / "tables"), max_files_per_trigger=1))
        return counted(read_result(spark, str(tmp_path / "tables" / "mart_marketing_attribution")))

    # One table comes whole before most of the other; each run starts again from the checkpoint.
    for table, part in (first, 0), (first, 1), (first, 2), (second, 0):
        arrive(table, part)
    early = run()
    whole = counted(layers.attribution_mart)
    assert early and early != whole
    if first == "shop_orders":
        assert {row[0] for row in early} == {row[0] for row in whole}
    for part in 1, 2:
        arrive(second, part)
    assert run() == whole
    assert run() == whole
