"""Reports on small tables whose answers can be worked out by hand."""

from __future__ import annotations

import os

from martlake.plans import cities, profiling, reviews


def test_city_names_unify_accents_case_and_white_space():
    assert cities.unified_name("  São \t PAULO ") == cities.unified_name("são paulo") == "sao paulo"


def test_word_scores_take_the_callers_words(spark):
    # made-up reviews
    df = spark.createDataFrame([("Good good", 5), ("good", None), ("bad", 1), (None, 2)],
                               "review_comment_message string, review_score int")
    got = {r["word"]: tuple(r)[1:] for r in reviews.word_review_scores(df, lambda t: t.lower().split()).collect()}
    assert got == {"good": (2, 5.0), "bad": (1, 1.0)}
    assert reviews.word_review_scores(df).where("word = 'Good'").first()["reviews"] == 1


def test_city_report_leaves_its_files(spark, tmp_path):
    # made-up export lines; the second has no city
    data = [(1, "f.csv", 2, "1,Ann,Oslo,N,NO,2023-01-05,True"), (2, "f.csv", 3, "2,Bo,,N,NO,2023-01-06,false"),
            (3, "f.csv", 4, "1,Ann,Oslo,N,NO,2023-01-04,false"), (4, "f.csv", 5, "x,Cy,Oslo,N,NO,2023-01-01,true")]
    lines = spark.createDataFrame(data, "line_id long, file_name string, line_number long, line string")
    got = {r["city"]: tuple(r)[1:3] for r in cities.city_activity_report(spark, lines, str(tmp_path)).collect()}
    assert got == {"Oslo": (1, 1), "": (1, 0)}
    assert os.listdir(tmp_path / "exports" / "file_name=f.csv")


def test_skew_report_counts_parts_and_the_top_key(spark, data_root):
    df = spark.createDataFrame([("b",)] * 3 + [("a",)] * 3 + [("c",)], "k string")
    row = profiling.partition_skew_report(df, ("k",)).first()
    assert (row["distinct_keys"], row["top_key"], row["top_key_rows"]) == (3, "a", 3)
    assert row["smallest_part_rows"] == 0 and row["largest_part_rows"] >= 3
    real = profiling.run_partition_skew_report(spark, os.path.join(data_root, "sf0.01")).collect()
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_lines.parquet")).count()
    assert [r["key_column"] for r in real] == ["order_id", "product_id", "seller_id"]
    for r in real:
        assert r["largest_part_rows"] >= max(r["top_key_rows"], lines / 10)
        assert r["distinct_keys"] < 1000 or r["largest_part_keys"] <= 0.15 * r["distinct_keys"]
