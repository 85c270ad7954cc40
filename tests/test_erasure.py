"""Erased customers leave no trace, other rows stay, and revenue figures don't change."""

from __future__ import annotations

import pandas as pd
import pytest

from boutique.operators.finance import finance_kpis
from boutique.plans.erasure import ErasureError, check_erased, erase_customers
from boutique.plans.layers import Layers
from boutique.sources.raw import RawTables

TABLES = ["customers", "shop_orders", "web_sessions", "email_engagement"]


def rows_of(df: pd.DataFrame) -> list[str]:
    return sorted(map(repr, df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)))


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_traces_leave_all_tables_and_the_rest_stays(spark, request, folder, tmp_path):
    raw_folder = request.getfixturevalue(folder)
    raw = RawTables(spark, raw_folder)
    before = {table: raw[table].toPandas() for table in TABLES}
    # The guest account has many orders and, as a rule, no customer data.
    asked = {1000000, *before["customers"].id[::7], *before["shop_orders"].customer_id.dropna().astype(int)[::50]}
    requests = spark.createDataFrame([(int(i),) for i in asked] * 2 + [(None,), (-5,)], "customer_id long")
    report = erase_customers(spark, raw_folder, requests, str(tmp_path)).toPandas().set_index("table_name")
    stored = {table: spark.read.parquet(f"{tmp_path}/{table}.parquet") for table in TABLES}
    after = {table: df.toPandas() for table, df in stored.items()}

    orders, visits, mails = before["shop_orders"], before["web_sessions"], before["email_engagement"]
    named = orders[orders.customer_id.isin(asked)].session_id.dropna()
    mailed = mails[mails.customer_id.isin(asked)].email_id
    kept = {"web_sessions": visits[~visits.customer_id.isin(asked) & ~visits.session_id.isin(named)],
            "email_engagement": mails[~mails.customer_id.isin(asked) & ~mails.email_id.isin(mailed)]}
    for table, expected in kept.items():
        assert rows_of(after[table]) == rows_of(expected)
        assert tuple(report.loc[table]) == (len(before[table]), len(before[table]) - len(expected), 0, len(expected))

    for table, key, removed in ("customers", "id", ["age", "gender"]), ("shop_orders", "customer_id", ["session_id"]):
        erased = before[table][key].isin(asked)
        assert tuple(report.loc[table]) == (len(erased), 0, erased.sum(), len(erased))
        same = after[table][key].isin(before[table][key].dropna()) | after[table][key].isna()
        assert rows_of(after[table][same]) == rows_of(before[table][~erased])
        assert after[table][~same][removed].isna().all().all()
        rest = [c for c in after[table].columns if c not in [key, *removed]]
        assert rows_of(after[table][~same][rest]) == rows_of(before[table][erased][rest])
    # The same new id in both tables: each customer keeps their own number of orders.
    counts = [sorted(tables["shop_orders"].customer_id.value_counts()
                     .reindex(tables["customers"].id.unique(), fill_value=0)) for tables in (before, after)]
    assert counts[0] == counts[1]

    kpis = [finance_kpis(Layers(spark, raw=tables).finance_mart).toPandas().sort_values(["order_month", "country"])
            .reset_index(drop=True) for tables in (raw, RawTables(spark, raw_folder, stored))]
    pd.testing.assert_frame_equal(*kpis)


def test_a_second_run_gives_other_ids_and_the_same_report(spark, sf_small, tmp_path):
    requests = RawTables(spark, sf_small).customers.selectExpr("id AS customer_id").distinct().orderBy("customer_id").limit(20)
    reports, ids = [], []
    for _ in range(2):
        reports.append(sorted(erase_customers(spark, sf_small, requests, str(tmp_path)).collect()))
        ids.append({row.id for row in spark.read.parquet(f"{tmp_path}/customers.parquet").where("id > 100000000").collect()})
    assert reports[0] == reports[1]
    assert len(ids[0]) == len(ids[1]) == 20 and not ids[0] & ids[1]


def test_a_trace_that_is_left_is_an_error(spark):
    ids = spark.createDataFrame([(1,), (None,)], "id long")
    check_erased({"customers": ids}, spark.createDataFrame([(2,)], "customer_id long"))
    with pytest.raises(ErasureError, match="customers"):
        check_erased({"customers": ids}, spark.createDataFrame([(1,)], "customer_id long"))
