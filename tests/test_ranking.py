"""Exact distributed ranks and quantile bins against pandas, on random input with ties, at several
partition counts."""

from __future__ import annotations

import contextlib
import io
import random

import pandas as pd
import pytest

from boutique.functions.ranking import previous_in_group, quantile_bin, sequence_positions, tied_rank, unique_rank


def _pandas_bins(values: list[float]) -> list[int]:
    """pandas quartile bins (closed on the right), or None where qcut refuses the input."""
    try:
        return list(pd.qcut(pd.Series(values), q=4, labels=[1, 2, 3, 4]).astype(int))
    except ValueError:
        return None


@pytest.mark.parametrize("ranges", [None, 1, 3, 8])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tied_rank_bins_match_pandas_qcut(spark, ranges, seed):
    rng = random.Random(seed)
    n = rng.randint(5, 300)
    values = [float(rng.randint(0, n // 2)) for _ in range(n)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    ranked, count = tied_rank(df, "v", "k", ranges=ranges)
    got = {r["id"]: r["bin"] for r in ranked.select("id", quantile_bin("k", count).alias("bin")).collect()}
    expected_rank = pd.Series(values).rank(method="min").astype(int)
    ranks = {r["id"]: r["k"] for r in ranked.select("id", "k").collect()}
    assert [ranks[i] for i in range(n)] == list(expected_rank)
    expected = _pandas_bins(values)
    if expected is not None:
        assert [got[i] for i in range(n)] == expected


@pytest.mark.parametrize("ranges", [None, 1, 4])
def test_unique_rank_breaks_ties_by_string_id(spark, ranges):
    rows = [("10", 1), ("2", 1), ("3", 2), ("1", 1), ("25", 3)]
    df = spark.createDataFrame(rows, "customer_id string, f long")
    ranked, n = unique_rank(df, ["f", "customer_id"], "k", ranges=ranges)
    got = {r["customer_id"]: r["k"] for r in ranked.collect()}
    assert n == 5
    assert got == {"1": 1, "10": 2, "2": 3, "3": 4, "25": 5}


def test_quantile_bin_edge_cases(spark):
    # Values 1..6 give 1 1 2 3 4 4; a single value gives bin 1; 1 1 1 1 2 gives 1 1 1 1 4.
    for values, expected in [([1, 2, 3, 4, 5, 6], [1, 1, 2, 3, 4, 4]), ([7], [1]),
                             ([1, 1, 1, 1, 2], [1, 1, 1, 1, 4]),
                             ([1, 2, 2, 2, 3, 4, 5, 9], [1, 1, 1, 1, 3, 3, 4, 4])]:
        df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
        ranked, n = tied_rank(df, "v", "k", ranges=3)
        got = sorted((r["id"], r["b"]) for r in ranked.select("id", quantile_bin("k", n).alias("b")).collect())
        assert [b for _, b in got] == expected


@pytest.mark.parametrize("ranges", [None, 1, 5])
def test_sequence_positions_match_a_window(spark, ranges):
    rng = random.Random(7)
    # One hot group holds most rows, as a guest-checkout account would.
    rows = [(("hot" if rng.random() < 0.6 else f"c{rng.randint(0, 20)}"), f"o{i}", rng.randint(0, 50))
            for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o string, d int")
    seq = sequence_positions(df, ["g"], ["d", "o"], lag_cols=["d"], ranges=ranges)
    got = {r["o"]: (r["_group_pos"], r["_prev_d"] if r["_prev_g"] == r["g"] and r["_group_pos"] > 0 else None)
           for r in seq.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "o", "d"]).sort_values(["g", "d", "o"])
    pdf["pos"] = pdf.groupby("g").cumcount()
    pdf["prev"] = pdf.groupby("g")["d"].shift(1)
    for r in pdf.itertuples():
        pos, prev = got[r.o]
        assert pos == r.pos
        assert (prev is None and pd.isna(r.prev)) or prev == r.prev


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_single_partition_window_in_rfm_plan(spark, sf_small):
    """No step orders all buyers in one partition."""
    from boutique import jobs
    plan = _plan(jobs.rfm_scores(spark, sf_small))
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    from boutique import jobs
    plan = _plan(jobs.failure_rate_by_country(spark, sf_small))
    assert "ReadSchema: struct<customer_id:bigint,status:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_previous_in_group_over_range_borders(spark):
    rows = [(g, n, f"{g}{n}") for g in "abc" for n in range(7)]
    df = spark.createDataFrame(rows, "g string, n int, name string")
    found = previous_in_group(df, ["g"], ["n"], ["name"], ranges=5).collect()
    assert sorted((r.name, r._follows, r._prev_name) for r in found) == [
        (name, n > 0, f"{g}{n - 1}" if n else None) for g, n, name in rows]
