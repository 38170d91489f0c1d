"""Results without a single right answer, checked against their stated bounds."""

from __future__ import annotations

import json

import pandas as pd

from martlake.plans import customer_exports, profiling
from martlake.sources.extracts import Extracts
from martlake.streaming.customers import customer_messages


def _rank_ok(values: pd.Series, v: float, p: float) -> bool:
    s = values.dropna().sort_values().reset_index(drop=True)
    n = len(s)
    lo = (s < v).sum() + 1
    hi = (s <= v).sum()
    target = p * n
    return v in set(s) and (lo - 0.001 * n - 1 <= target <= hi + 0.001 * n)


def test_price_quantiles_approx_within_rank_bound(spark, sf001):
    row = profiling.run_price_quantiles_approx(spark, sf001).first()
    prices = Extracts(spark, sf001).order_lines.select("price").toPandas()["price"]
    assert _rank_ok(prices, row["p01"], 0.01) and _rank_ok(prices, row["p99"], 0.99)


def test_median_approx_fills_every_null_alike(spark, sf001):
    out = profiling.run_payment_impute_median_approx(spark, sf001).toPandas()
    fills = out.loc[out["payment_value"].isna(), "payment_value_imputed"].unique()
    assert len(fills) <= 1
    kept = out.dropna(subset=["payment_value"])
    assert (kept["payment_value"] == kept["payment_value_imputed"]).all()
    if len(fills):
        assert _rank_ok(out["payment_value"], fills[0], 0.5)


def test_published_messages_decode_to_the_line(spark, sf001):
    lines = Extracts(spark, sf001).customer_csv_lines
    msgs = customer_messages(lines).select("line_id", "key", "value").toPandas()
    typed = customer_exports.run_csv_dropmalformed_read(spark, sf001).toPandas().set_index("line_id")
    assert len(msgs) == len(typed)
    for _, m in msgs.head(200).iterrows():
        doc = json.loads(bytes(m["value"]).decode("utf-8"))
        t = typed.loc[m["line_id"]]
        assert bytes(m["key"]).decode("utf-8") == str(t["customer_id"]) == str(doc["customer_id"])
        assert (doc["name"], doc["city"], doc["state"], doc["country"]) == \
            (t["name"], t["city"], t["state"], t["country"])
        assert doc["registration_date"] == t["registration_date"].isoformat()
        assert doc["is_active"] is bool(t["is_active"])
