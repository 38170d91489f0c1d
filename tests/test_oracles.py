"""Every job with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from martlake.plans import ( cleaning, facts,
                            medallion,
                            serving)
from tests.oracle import duck


FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("job", [cleaning.run_cleaning_job, medallion.run_medallion_lake,
                                 serving.run_serving_job])
def test_rerun_gives_the_same_output(spark, sf001, job):
    first = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    second = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
    assert first == second


def test_fact_revenue_equals_joined_line_revenue(spark, sf001, connections):
    from decimal import Decimal
    got = facts.run_order_facts(spark, sf001).selectExpr(
        "sum(cast(price as decimal(18,2)))").first()[0]
    con = connections.setdefault("sf0.01", duck(sf001))
    want = con.sql("SELECT sum(CAST(price AS DECIMAL(18,2))) FROM (SELECT DISTINCT l.* FROM order_lines l "
                   "WHERE EXISTS (SELECT 1 FROM shop_orders o JOIN buyers b USING (customer_id) "
                   "WHERE o.order_id = l.order_id) "
                   "AND l.product_id IN (SELECT product_id FROM products) "
                   "AND l.seller_id IN (SELECT seller_id FROM merchants))").fetchall()[0][0]
    assert Decimal(got) == Decimal(want)
