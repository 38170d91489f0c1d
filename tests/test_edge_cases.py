"""Hand-made inputs for the boundaries of each rule, including odd rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from martlake.functions import dates, features
from martlake.operators import aggregates, joins, quality, relational
from martlake.plans import facts, metrics

TS = dt.datetime(2025, 3, 1, 10, 30)


def _tables(spark):
    """One order with two items, two payments, two reviews and three geo points."""
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", TS, None, None, dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 9))],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp "
        "timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    lines = spark.createDataFrame(
        [("o1", 1, "p1", "s1", TS, 10.0, 1.0), ("o1", 2, "p1", "s1", TS, 20.0, 2.0),
         ("o1", 2, "p1", "s1", TS, 20.0, 2.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, product_category_name string")
    sellers = spark.createDataFrame([("s1", "x", "y", "z")],
                                    "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    buyers = spark.createDataFrame([("c1", "u1", "01001", "Town", "AA"), ("c1", "u1", "01001", "Town", "AA")],
                                   "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                   "customer_city string, customer_state string")
    geo = spark.createDataFrame([("01001", 1.0, 2.0, "Town", "AA"), ("01001", 3.0, 4.0, "Town", "AA"),
                                 ("01001", 5.0, 6.0, "Town", "AA")],
                                "geolocation_zip_code_prefix string, geolocation_lat double, "
                                "geolocation_lng double, geolocation_city string, geolocation_state string")
    reviews = spark.createDataFrame([("r1", "o1", 4), ("r2", "o1", None)],
                                    "review_id string, order_id string, review_score int")
    payments = spark.createDataFrame([("o1", 1, "boleto", 1, 12.0), ("o1", 2, "voucher", 1, 18.0)],
                                     "order_id string, payment_sequential int, payment_type string, "
                                     "payment_installments int, payment_value double")
    return orders, lines, products, sellers, buyers, geo, reviews, payments


def test_item_grain_reduces_side_tables(spark):
    f = facts.order_facts(*_tables(spark)).collect()
    assert len(f) == 2
    assert sum(r["price"] for r in f) == 30.0
    row = f[0]
    assert float(row["payment_total"]) == 30.0 and row["payment_count"] == 2
    assert row["first_payment_type"] == "boleto"
    assert row["review_score"] == 4.0
    assert row["geo_lat"] == 3.0 and row["geo_lng"] == 4.0


def test_raw_grain_fans_out(spark):
    raw = facts.order_facts_raw(*_tables(spark))
    # 3 line rows x 2 buyer rows x 3 geo points x 2 reviews x 2 payments
    assert raw.count() == 3 * 2 * 3 * 2 * 2


def test_raw_grain_keeps_every_match_of_odd_keys(spark):
    orders, lines, products, sellers, buyers, geo, reviews, payments = _tables(spark)
    more_orders = spark.createDataFrame([("o1", None), ("o2", "c2"), (None, "c1")], "order_id string, customer_id string")
    more_lines = spark.createDataFrame([("o2", 1, "p1", "s1", TS, None, 1.0), ("o2", 2, None, "s1", TS, 1.0, 1.0),
                                        ("o2", 3, "p1", "gone", TS, 1.0, 1.0), (None, 1, "p1", "s1", TS, 1.0, 1.0)], lines.schema)
    buyer_without_zip = spark.createDataFrame([("c2", "u2", None, "Town", "AA")], buyers.schema)
    raw = facts.order_facts_raw(orders.unionByName(more_orders, allowMissingColumns=True), lines.unionByName(more_lines),
                                products.union(products), sellers.union(sellers), buyers.union(buyer_without_zip),
                                geo, reviews, payments)
    per_order = {r["order_id"]: r["count"] for r in raw.groupBy("order_id").count().collect()}
    # Twice as many products and sellers; the second order has no point, review or payment.
    assert per_order == {"o1": 72 * 2 * 2, "o2": 2 * 2}
    odd = raw.where("order_id = 'o2'").first()
    assert odd["price"] is None and odd["geolocation_lat"] is None and odd["review_id"] is None


def test_raw_grain_multiplies_rows_last(spark):
    plan = facts.order_facts_raw(*_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    # From the last join to the first: points, payments and reviews, then the joins on ids.
    assert re.findall(r"Join (\w+)", plan) == ["LeftOuter"] * 3 + ["Inner"] * 4


def test_latest_order_row_wins(spark):
    rows = spark.createDataFrame(
        [("o1", "shipped", None), ("o1", "delivered", dt.datetime(2025, 1, 2)),
         ("o2", "Delivered", None), ("o2", "delivered ", None)],
        "order_id string, order_status string, order_delivered_customer_date timestamp_ntz")
    got = {r["order_id"]: r["order_status"] for r in facts.latest_order_rows(rows).collect()}
    assert got == {"o1": "delivered", "o2": "delivered "}


def test_rows_per_key_are_the_same_whatever_columns_are_asked_for(spark):
    orders, _, _, _, buyers, *_ = _tables(spark)
    stamps = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz"
    ties = spark.createDataFrame([("o1", "c9", "shipped", TS, TS), ("o2", None, None, None, None), ("o2", "c1", None, TS, None),
                                  ("o2", "c2", None, None, TS), ("o2", "c2", None, None, None), (None, "c3", "x", TS, TS)], stamps)
    orders = orders.unionByName(ties, allowMissingColumns=True)
    whole = facts.latest_order_rows(orders)
    assert whole.columns == orders.columns
    assert {(r["order_id"], r["customer_id"], r["order_approved_at"]) for r in whole.collect()} == {("o1", "c1", None), ("o2", "c2", TS), (None, "c3", TS)}
    buyers = buyers.union(spark.createDataFrame([("c1", None, "01001", "Town", None), ("c2", "u3", None, "A", "AA"), ("c2", "u2", "1", "A", None),
                                                 ("c2", None, "1", "A", None), (None, "u", "2", None, "B")], buyers.schema))
    people = facts.one_buyer_per_id(buyers)
    assert people.columns == buyers.columns
    assert {tuple(r) for r in people.collect()} == {("c1", "u1", "01001", "Town", "AA"), ("c2", "u2", "1", "A", None), (None, "u", "2", None, "B")}
    for found, choose, rows, columns in ((whole, facts.latest_order_rows, orders, ["order_id"]),
                                         (whole, facts.latest_order_rows, orders, ["order_purchase_timestamp", "order_id"]),
                                         (people, facts.one_buyer_per_id, buyers, ["customer_id", "customer_state"])):
        some = choose(rows, columns)
        assert some.columns == columns and sorted(some.collect(), key=str) == sorted(found.select(columns).collect(), key=str)


def test_product_popularity_sorts_a_finished_result(spark):
    rows = spark.createDataFrame([("p1", "s2", 2.0), ("p1", "s1", None), ("p1", "s2", 4.0), ("p2", "s1", None), ("p0", "s1", 1.0), ("p0", None, 1.0)],
                                 "product_id string, seller_id string, price double")
    found = metrics.product_popularity(rows)
    assert [tuple(r) for r in found.collect()] == [
        ("p1", 3, 6.0, 3.0, 1.41, ["s1", "s2", "s2"], ["s1", "s2"]), ("p0", 2, 2.0, 1.0, 0.0, [None, "s1"], [None, "s1"]),
        ("p2", 1, None, None, None, ["s1"], ["s1"])]
    assert metrics.product_popularity(rows.limit(0)).count() == 0
    # A sort reads its input twice, so it must not stand on the aggregates themselves.
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_item_grain_reads_no_columns_it_does_not_need(spark):
    plan = facts.order_facts(*_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_city" in plan
    # The tables here are made in memory, so only the lowest operators of the plan name all their columns.
    used = "\n".join(x for x in plan.splitlines() if "LogicalRDD" not in x)
    assert not re.search("order_approved_at|order_estimated_delivery_date|customer_unique_id", used)


def test_buyer_choice_is_smallest_with_nulls_last(spark):
    rows = spark.createDataFrame(
        [("c1", "u", "2", None, "B"), ("c1", "u", "1", "b", "B"), ("c1", "u", "1", "a", None)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string")
    (row,) = facts.one_buyer_per_id(rows).collect()
    assert row["customer_city"] == "a"


def test_rank_and_dense_rank(spark):
    df = spark.createDataFrame([("s", "o1", 1, 9.0), ("s", "o2", 1, 9.0), ("s", "o3", 1, 8.0),
                                ("s", "o4", 1, 7.0), ("s", "o5", 1, None)],
                               "seller_id string, order_id string, order_item_id int, price double")
    assert metrics.top_n_rank(df, n=2).count() == 2
    assert metrics.top_n_dense_rank(df, n=2).count() == 3
    nulls = metrics.top_n_rank(df, n=5).where(F.col("price").isNull()).first()
    assert nulls["rank"] == 5


def test_size_category_bounds(spark):
    df = spark.createDataFrame([(499,), (500,), (2000,), (2001,), (None,), (0,)], "w int")
    got = [r[0] for r in df.select(features.size_category("w")).collect()]
    assert got == ["Small", "Medium", "Medium", "Large", None, "Small"]


def test_segment_bounds(spark):
    df = spark.createDataFrame([(499.99,), (500.0,), (1199.99,), (1200.0,), (None,)], "p double")
    got = [r[0] for r in df.select(metrics.segment_of(F.col("p"))).collect()]
    assert got == ["Low_value", "Medium_value", "Medium_value", "High_Value", "Low_value"]


def test_half_up_cent_rounding(spark):
    # 1.005 cannot be held exactly as a double; the cent total rounds it up.
    df = spark.createDataFrame([("a", 1.00), ("a", 1.01), ("b", 2.675), ("b", None)],
                               "k string, price double")
    facts_like = df.select(F.col("k").alias("customer_id"), F.lit("o").alias("order_id"), "price")
    got = {r["customer_id"]: r["avg_item_price"]
           for r in metrics.customer_spending(facts_like).collect()}
    assert got == {"a": 1.01, "b": 2.68}


def test_delivery_delay(spark):
    base = dt.datetime(2025, 1, 1, 23, 0)
    est = dt.datetime(2025, 1, 10)
    rows = [("early", "delivered", base, dt.datetime(2025, 1, 9, 1), est),
            ("same", "delivered", base, dt.datetime(2025, 1, 10, 23), est),
            ("late", "delivered", base, dt.datetime(2025, 1, 11), est),
            ("never", "shipped", base, None, est)]
    df = spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp "
                                     "timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
                                     "order_estimated_delivery_date timestamp_ntz")
    got = {r["order_id"]: (r["delay"], r["delay_time"], r["delivery_days"])
           for r in features.delivery_metrics(df).collect()}
    assert got == {"early": (False, -1, 8), "same": (False, 0, 9), "late": (True, 1, 10),
                   "never": (None, None, None)}


def test_impute_mean_and_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    mean = [r["v_imputed"] for r in quality.impute_mean(df, "v").collect()]
    median = [r["v_imputed"] for r in quality.impute_median(df, "v").collect()]
    assert mean[-1] == 2.5 and median[-1] == 2.0 and median[:4] == [1.0, 2.0, 3.0, 4.0]


def test_lower_quantiles_are_data_values(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    row = quality.quantiles(df, "x", [0.55, 0.01, 0.99], ["a", "b", "c"]).first()
    assert (row["a"], row["b"], row["c"]) == (6.0, 1.0, 10.0)


def test_parse_dates_rejects_impossible(spark):
    # made-up dates: a September day, 30 February and month 13 in three layouts
    df = spark.createDataFrame([("2024-09-15",), ("15/09/2024",), ("09/15/2024",), ("2024-02-30",),
                                ("30/02/2024",), ("2024-13-01",), ("13/13/2024",), (None,)], "t string")
    got = [r[0] for r in df.select(dates.parse_date("t")).collect()]
    sept = dt.date(2024, 9, 15)
    assert got == [sept, sept, sept, None, None, None, None, None]


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("A\nb",), (None,)], "t string")
    got = {r["word"]: r["count"] for r in aggregates.word_count(df, "t").collect()}
    assert got == {"a": 1, "": 2, "b": 1, "A\nb": 1}


def test_dedupe_column_names_keeps_first(spark):
    left = spark.createDataFrame([(1, "l")], "id int, v string")
    right = spark.createDataFrame([(1, "r")], "id int, v string")
    joined = left.join(right, left["id"] == right["id"])
    out = relational.dedupe_column_names(joined)
    assert out.columns == ["id", "v"] and out.first()["v"] == "l"


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "s string")
    got = [tuple(r) for r in aggregates.value_counts(df, "s").collect()]
    assert got == [("a", 2), ("b", 2), (None, 1), ("c", 1)]


def test_group_values_sorted_with_repeats(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "b")], "k string, v string")
    row = aggregates.group_values(df, "k", "v").first()
    assert list(row["values"]) == ["a", "b", "b"] and row["size"] == 3


@pytest.mark.parametrize("strategy", ["broadcast", "skew", "plain"])
def test_join_strategies_equal_plain_join(spark, strategy):
    from martlake.plans.join_strategies import lines_with_sellers
    lines = spark.createDataFrame([(f"o{i}", 1, "hot" if i % 3 else f"s{i}", float(i)) for i in range(60)]
                                  + [("o0", 1, "hot", 0.0), ("ox", 1, "missing", 1.0)],
                                  "order_id string, order_item_id int, seller_id string, price double")
    sellers = spark.createDataFrame([("hot", "A", "X")] + [(f"s{i}", "B", "Y") for i in range(60)],
                                    "seller_id string, seller_city string, seller_state string")
    plain = sorted(map(tuple, lines_with_sellers(lines, sellers, "plain").collect()))
    got = sorted(map(tuple, lines_with_sellers(lines, sellers, strategy,
                                               hot_share=0.2).collect()))
    assert got == plain and len(got) == 61


def test_skew_join_spreads_hot_key(spark):
    left = spark.createDataFrame([("hot", i) for i in range(100)] + [("cold", 1)], "k string, v int")
    right = spark.createDataFrame([("hot", "x"), ("cold", "y")], "k string, w string")
    out = joins.skew_join(left, right, "k", share=0.5, rows_per_task=25)
    assert out.count() == 101


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bounded_broadcast_checks_size(spark):
    small = spark.createDataFrame([("a", 1)], "k string, v int")
    assert joins.measure(small) == (1, 1 + 4 + 16)
    big = spark.range(1000).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("k"), "id")
    assert "BroadcastHashJoin" in plan_text(big.join(joins.bounded_broadcast(small), "k"))
    over = big.hint("merge").join(joins.bounded_broadcast(small, limit_bytes=10).hint("merge"), "k")
    assert "BroadcastHashJoin" not in plan_text(over)


def test_top_k_and_group_limit_plans(spark):
    df = spark.range(100).select((F.col("id") % 7).cast("string").alias("seller_id"),
                                 F.col("id").cast("string").alias("order_id"),
                                 F.lit(1).alias("order_item_id"), F.col("id").cast("double").alias("price"))
    assert "TakeOrderedAndProject" in plan_text(metrics.top_products(
        df.withColumn("product_id", F.col("seller_id"))))
    assert "WindowGroupLimit" in plan_text(metrics.top_n_rank(df))


def test_bucketed_join_has_no_exchange(spark, tmp_path):
    from martlake.plans.join_strategies import bucketed_lines_with_orders, store_bucketed
    lines = spark.createDataFrame([("o1", 1, 1.0), ("o2", 1, 2.0), ("o1", 1, 1.0)],
                                  "order_id string, order_item_id int, price double")
    orders = spark.createDataFrame([("o1", "delivered", TS), ("o3", "shipped", TS)],
                                   "order_id string, order_status string, order_purchase_timestamp timestamp_ntz")
    lt, ot = store_bucketed(spark, lines, orders, str(tmp_path / "b"))
    joined = bucketed_lines_with_orders(spark, lt, ot)
    assert joined.count() == 2
    assert "Exchange" not in plan_text(joined)


@pytest.mark.parametrize("accuracy", [10, 1000, 1_000_000])
def test_exact_quantiles_match_brute_force(spark, accuracy):
    import random
    rng = random.Random(7)
    values = [float(rng.choice(range(40))) for _ in range(500)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.55, 0.99, 1.0]
    got = quality.exact_quantiles(df, "x", probs, accuracy)
    data = sorted(v for v in values if v is not None)
    n = len(data)
    want = [next(v for v in data if sum(1 for d in data if d <= v) * 100 >= round(p * 100) * n)
            for p in probs]
    assert got == want


def test_line_seller_broadcast_moves_no_lines(spark, sf001):
    from martlake.plans.join_strategies import run_lines_with_sellers_broadcast
    plan = plan_text(run_lines_with_sellers_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_hot_seller_rows_spread_over_tasks(spark):
    lines = spark.createDataFrame([(f"o{i}", 1, "hot", float(i)) for i in range(400)]
                                  + [(f"c{i}", 1, f"s{i}", 1.0) for i in range(40)],
                                  "order_id string, order_item_id int, seller_id string, price double")
    sellers = spark.createDataFrame([("hot", "A", "X")] + [(f"s{i}", "B", "Y") for i in range(40)],
                                    "seller_id string, seller_city string, seller_state string")
    joined = joins.skew_join(lines.hint("merge"), sellers.hint("merge"), "seller_id", share=0.1,
                             rows_per_task=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = (joined.where("seller_id = 'hot'").select(F.spark_partition_id().alias("p"))
                 .distinct().count())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert joined.count() == 440 and tasks > 1


def test_scale_settings_size_partitions():
    from martlake.session import scale_settings
    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_price_deviation_matches_sample_stddev(spark):
    import statistics
    prices = [0.85, 10.0, 10.0, 6928.08, None, 99.99]
    df = spark.createDataFrame([("s", f"o{i}", i, p, 4.0) for i, p in enumerate(prices)],
                               "seller_id string, order_id string, order_item_id int, price double, "
                               "review_score double")
    row = metrics.seller_performance(df).first()
    assert row["price_stddev"] == round(statistics.stdev([p for p in prices if p is not None]), 2)
    one = metrics.seller_performance(df.limit(1)).first()
    assert one["price_stddev"] is None


def test_summary_stats_and_co_partitioned_join(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]] + [(None,)], "x double")
    (row,) = quality.summary_stats(df, ["x"]).collect()
    assert (row["count"], row["min"], row["max"], row["q25"], row["q50"], row["q75"]) == \
        (5, 1.0, 10.0, 2.0, 3.0, 4.0)
    left = spark.createDataFrame([(i % 5, i) for i in range(50)], "k int, v int")
    right = spark.createDataFrame([(i, f"r{i}") for i in range(5)], "k int, w string")
    joined = joins.co_partitioned_join(left, right.hint("merge"), "k", 4)
    assert joined.count() == 50
    plan = plan_text(joined)
    assert plan.count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan


def test_seller_delivery_delay_counts_late_rows(spark):
    est = dt.datetime(2025, 1, 10)
    orders = spark.createDataFrame(
        [("o1", "c", "delivered", TS, None, None, dt.datetime(2025, 1, 9, 23), est),
         ("o2", "c", "delivered", TS, None, None, dt.datetime(2025, 1, 10, 23), est),
         ("o3", "c", "delivered", TS, None, None, dt.datetime(2025, 1, 13), est),
         ("o4", "c", "delivered", TS, None, None, None, est),
         ("o5", "c", "shipped", TS, None, None, dt.datetime(2025, 1, 20), est)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp "
        "timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    facts_like = orders.select(F.lit("s").alias("seller_id"), "order_id", "order_status",
                               *metrics.DELIVERY_STAMPS)
    (row,) = metrics.seller_delivery_delay(facts_like).collect()
    # days from estimate: -1, 0, 3; the undelivered and the shipped order do not count
    assert (row["delivered_lines"], row["late_lines"], row["late_share"], row["avg_delay_days"]) == \
        (3, 1, 0.3333, 0.67)


def test_parse_timestamp_text(spark):
    # made-up stamps: one valid, one with an impossible day, one not a stamp
    df = spark.createDataFrame([("2024-03-01 10:20:30",), ("2024-02-30 00:00:00",), ("soon",)], "t string")
    got = [r[0] for r in df.select(dates.parse_timestamp("t", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got[0] == dt.datetime(2024, 3, 1, 10, 20, 30) and got[1:] == [None, None]


def test_half_up_mean_matches_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=10_000_00), min_size=1, max_size=7))
    def check(cents_list):
        prices = [c / 100 for c in cents_list]
        df = spark.createDataFrame([("c", "o", p) for p in prices],
                                   "customer_id string, order_id string, price double")
        got = metrics.customer_spending(df).first()["avg_item_price"]
        exact = (Decimal(sum(cents_list)) / Decimal(len(cents_list)) / 100).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(str(got)) == exact

    check()


def test_hot_group_of_copies_counts_once(spark):
    orders, lines, products, sellers, buyers, geo, reviews, payments = _tables(spark)
    copies = spark.createDataFrame([("o1", 3, "p1", "s1", TS, 5.0, 0.5)] * 3000,
                                   lines.schema)
    facts_rows = facts.order_facts(orders, lines.unionByName(copies), products, sellers, buyers,
                                   geo, reviews, payments)
    got = {(r["order_item_id"], r["price"]) for r in facts_rows.collect()}
    assert got == {(1, 10.0), (2, 20.0), (3, 5.0)} and facts_rows.count() == 3


def test_review_response_time_splits_early_answers(spark):
    from martlake.plans.reviews import review_response_time
    day = dt.datetime(2025, 1, 1)
    rows = [("r1", "o1", 5, day, day + dt.timedelta(hours=1)),
            ("r2", "o2", 5, day, day + dt.timedelta(hours=2)),
            ("r2", "o2", 5, day, day + dt.timedelta(hours=2)),
            ("r3", "o3", 5, day, day - dt.timedelta(hours=3)),
            ("r4", "o4", None, day, day + dt.timedelta(minutes=1))]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                     "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz")
    got = {r["review_score"]: (r["reviews"], r["early_answers"], r["avg_answer_hours"])
           for r in review_response_time(df).collect()}
    assert got == {5: (3, 1, 1.5), None: (1, 0, 0.02)}


def test_great_circle_distance(spark):
    from martlake.plans.orders import great_circle_km
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, 10.0, 20.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(got[0] - 111.195) < 0.01 and got[1] == 0.0


def test_json_objects_may_repeat_a_key(spark):
    from martlake.functions.jsonfields import field, is_json_object
    objects = ['{"a":1,"a":2}', "{}", ' {"a":{"b":[1]},"a":"2"} \n', '{"b":{"c":1,"c":2},"a":2}']
    others = [None, "", "{'a':1}", "{a:1}", '{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}', '[{"a":1}]', '"x"', '{"a":NaN}', '{"a":1', '{"a":1,}']
    table = spark.createDataFrame([(t,) for t in objects + others], "t string").coalesce(1)
    assert [r[0] for r in table.select(is_json_object("t")).collect()] == [True] * len(objects) + [False] * len(others)
    assert [r[0] for r in table.limit(len(objects)).select(field("t", "a")).collect()] == ["2", None, "2", "2"]
