"""Monthly summaries, global ranks, phrases and inferred types, against exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from martlake.functions.csvlines import CUSTOMER_HEADER
from martlake.plans import export_schemas, price_ranks, reviews
from martlake.plans.facts import run_order_facts


def test_equal_prices_over_many_ranges_share_a_rank(spark, tmp_path):
    prices = [9.5] * 5 + [5.0] * 400 + [1.25] * 3 + [None] * 60
    lines = spark.createDataFrame([(f"o{i:04}", 1, p) for i, p in enumerate(prices)] * 2, "order_id string, order_item_id int, price double")
    rows = price_ranks.global_price_rank(lines.repartition(6), str(tmp_path / "ranks"), 9).orderBy("place").collect()
    stored = spark.read.parquet(str(tmp_path / "ranks")).groupBy("range").count().collect()
    assert len(stored) > 3 and max(r["count"] for r in stored) < len(prices) / 2
    assert [r["place"] for r in rows] == list(range(1, len(prices) + 1))
    assert [r["price_rank"] for r in rows] == [1] * 5 + [6] * 400 + [406] * 3 + [None] * 60
    assert rows[-1]["sales_share"] == 1 and rows[0]["sales_share"] == pytest.approx(9.5 / (9.5 * 5 + 2000 + 3.75))
    free = price_ranks.global_price_rank(lines.where("price is null"), str(tmp_path / "free")).collect()
    assert len(free) == 60 and {r["sales_share"] for r in free} == {None}


def test_phrases(spark):
    # Made-up reviews: none, one and many phrases.
    texts = [None, "", "Bom", "  Muito   BOM!! ", "e\u0301 bom, é bom \u2014 4 dias", "😀 a\n\nb"]
    table = spark.createDataFrame([(str(i), "o", t) for i, t in enumerate(texts)], "review_id string, order_id string, review_comment_message string")
    found = sorted((r["review_id"], r["position"], r["phrase"]) for r in reviews.review_phrases(table).collect())
    assert found == [("3", 1, "muito bom"), ("4", 1, "e\u0301 bom"), ("4", 2, "bom é"), ("4", 3, "é bom"), ("4", 4, "bom 4"),
                     ("4", 5, "4 dias"), ("5", 1, "a b")]
    assert [r["phrase"] for r in reviews.review_phrases(table, 6).collect()] == ["e\u0301 bom é bom 4 dias"]


def test_inferred_types_equal_sparks_own(spark, tmp_path):
    # Made-up exports whose columns hold one type each, or a mix.
    data = {"a.csv": ["1,x,5000000000,2.5,2024-02-29,true,7"], "b.csv": ["2,y,6,1e3,2024-01-05,False,2024-01-05", "3,,7,4,,true,1"], "c.csv": []}
    rows = [(0, f, i, line) for f, lines in data.items() for i, line in enumerate([CUSTOMER_HEADER, *lines, ""])]
    report = export_schemas.export_schema_report(spark.createDataFrame(rows, "line_id long, file_name string, line_number long, line string"))
    found = {(r["file_name"], r["column_name"]): r for r in report.collect()}
    assert len(found) == 21
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(data[name]))
        own = spark.read.csv(str(tmp_path / name), inferSchema=True, dateFormat="yyyy-MM-dd").dtypes
        assert [found[name, c]["inferred_type"] for c in export_schemas.CUSTOMER_FIELDS] == [t for _, t in own]
    common = [found["c.csv", c] for c in export_schemas.CUSTOMER_FIELDS]
    assert [r["common_type"] for r in common] == ["int", "string", "bigint", "double", "date", "boolean", "string"]
    assert {(r["filled_values"], r["inferred_type"]) for r in common} == {(0, "string")}
