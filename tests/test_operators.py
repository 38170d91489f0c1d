"""Library operators on small hand-made inputs, each against a brute-force answer."""

from __future__ import annotations

import datetime as dt
import json
import operator
import os

import pytest
from pyspark.sql import functions as F

from martlake.functions import csvlines, jsonfields, text
from martlake.operators import aggregates, catalog, quality, relational, udfs
from martlake.plans import api_loads
from martlake.plans.customer_exports import (ExportValidationError, csv_dropmalformed_read,
                                             csv_permissive_read, export_validation,
                                             load_export_files,
                                             require_valid_exports, write_export_files)
from martlake.session import unique_name
from martlake.sinks import files as file_sinks
from martlake.sinks import tables
from martlake.sources import documents, files, synth
from martlake.sources.api import api_json_source

HEADER = csvlines.CUSTOMER_HEADER


def _lines(spark, rows):
    data = [(i, "f1.csv", i + 1, line) for i, line in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_number long, line string")


# made-up export lines: good, wrong type, too short, too long, odd spacing and case
EXPORT = [HEADER, "1,Ann,Oslo,N,NO,2023-01-05,True", "x2,Bo,Oslo,N,NO,2023-01-05,True",
          "3,Cy,Rome,S", "4,Di,Rome,S,IT,2023-01-05,false,extra", "", HEADER,
          " 5 , Ed ,Rome,S,IT,2023-02-28,FALSE  ", "6,Fa,Rome,S,IT,2023-02-30,true"]


def test_csv_read_modes(spark, tmp_path):
    lines = _lines(spark, EXPORT)
    keep = {r["line_id"]: r for r in csv_permissive_read(spark, lines, str(tmp_path / "p")).collect()}
    assert sorted(keep) == [1, 2, 3, 4, 7, 8]
    assert keep[1]["corrupt_record"] is None and keep[7]["corrupt_record"] is None
    assert keep[7]["customer_id"] == 5 and keep[7]["name"] == "Ed" and keep[7]["is_active"] is False
    assert keep[2]["customer_id"] is None and keep[2]["corrupt_record"] == EXPORT[2]
    assert keep[3]["country"] is None and keep[3]["corrupt_record"] == EXPORT[3]
    assert keep[4]["customer_id"] == 4 and keep[4]["corrupt_record"] == EXPORT[4]
    assert keep[8]["registration_date"] is None and keep[8]["corrupt_record"] == EXPORT[8]
    good = sorted(r["line_id"] for r in
                  csv_dropmalformed_read(spark, lines, str(tmp_path / "d")).collect())
    assert good == [1, 7]


def test_csv_reads_keep_raw_lines_and_trim_all_white_space(spark, tmp_path):
    # made-up lines: an empty flag, fields padded with tabs, a line of spaces
    lines = _lines(spark, [HEADER, "007,Bo, Oslo ,N,NO,,True", "\t8\t,\tCy,Rome,S,IT,2023-01-05,\ttrue\t", "  "])
    keep = {r["line_id"]: r for r in csv_permissive_read(spark, lines, str(tmp_path / "p")).collect()}
    assert keep[1]["corrupt_record"] == "007,Bo, Oslo ,N,NO,,True" and keep[1]["customer_id"] == 7
    assert keep[2]["corrupt_record"] is None and (keep[2]["name"], keep[2]["is_active"]) == ("Cy", True)
    assert keep[3]["corrupt_record"] == "  "
    dropped = csv_dropmalformed_read(spark, lines, str(tmp_path / "d"))
    assert dropped.count() == 1 and [r["customer_id"] for r in dropped.collect()] == [8]
    assert export_validation(lines).first()["first_bad_line"] == 2


def test_folder_load_reports_rows_views_and_unreadable_files(spark, tmp_path):
    lines = _lines(spark, [HEADER, "1,Ann,Oslo,N,NO,2023-01-05,True", "  ", "", HEADER])
    folder = write_export_files(lines, str(tmp_path / "e"), False)
    broken = tmp_path / "e" / "file_name=f2.csv"
    broken.mkdir()
    (broken / "part-0.txt.gz").write_bytes(b"not a compressed file")  # made up to fail on read
    report, views = load_export_files(spark, folder)
    assert {tuple(r) for r in report.collect()} == {("f1.csv", 3, True), ("f2.csv", None, False)}
    assert sorted(views) == ["f1.csv", "f2.csv"]
    assert spark.table(views["f1.csv"]).where("name = 'Ann'").count() == 1


def test_every_bad_export_is_named(spark):
    data = [(i, f"f{i:03}.csv", 1, "bad line") for i in range(150)]
    lines = spark.createDataFrame(data, "line_id long, file_name string, line_number long, line string")
    with pytest.raises(ExportValidationError, match="f000.csv.*f149.csv"):
        require_valid_exports(export_validation(lines))


def test_only_whole_json_objects_count(spark):
    # made-up message values
    good = [b'{"a": 1}', b' {"a": {"b": [1, 2]}} ', b'{}']
    bad = [b'{"a": 1} x', b"{'a': 1}", b'{"a": 1},{"b": 2}', b'{"a": ', b'[1]', b'3', b'', b'{"a": "\xff"}', None]
    df = spark.createDataFrame([(v,) for v in good + bad], "v binary")
    got = df.select(jsonfields.is_json_object(F.col("v").cast("string"))).collect()
    assert [r[0] for r in got] == [True] * len(good) + [False] * len(bad)


def test_publishing_reports_the_delivered_count(spark, tmp_path):
    from martlake.plans.customer_topic import publish_with_report
    messages = publish_with_report(spark, _lines(spark, EXPORT), str(tmp_path / "t"))
    assert spark.read.json(str(tmp_path / "t" / "delivery")).first()["delivered"] == 2 == messages.count()
    assert spark.read.parquet(str(tmp_path / "t" / "topic")).count() == 2


def test_bronze_returns_every_text_unchanged(spark, tmp_path):
    from martlake.plans.medallion import land_bronze, read_bronze
    # made-up texts that CSV files tend to change
    texts = ["", None, " a ", 'say "hi"', "back\\slash", "end\\", '\\"', "one\ntwo", "one\r\ntwo", "\r", "a,b", "#x", '"', "null"]
    df = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "n int, t string, last string")
    path = land_bronze({"texts": df}, str(tmp_path))["texts"]
    back = read_bronze(spark, path, df.schema)
    assert [r["t"] for r in back.orderBy("n").collect()] == texts and back.count() == len(texts)


def test_export_validation_reports_then_fails(spark):
    lines = _lines(spark, EXPORT)
    (row,) = export_validation(lines).collect()
    assert (row["data_lines"], row["first_bad_line"], row["ok"]) == (6, 3, False)
    with pytest.raises(ExportValidationError, match="f1.csv"):
        require_valid_exports(export_validation(lines))
    require_valid_exports(export_validation(_lines(spark, EXPORT[:2])))


def test_failfast_mode_raises(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("1,2023-01-05\nx,2023-01-05\n")
    with pytest.raises(Exception):
        files.csv_failfast(spark, str(path), "id long, d date").collect()


def test_parse_delimited_by_position(spark):
    df = spark.createDataFrame([("7,a,True",), ("x,b,true",), ("",)], "value string")
    out = csvlines.parse_delimited(df, [("id", "long"), ("name", "string"), ("flag", "boolean")])
    got = [tuple(r)[1:] for r in out.collect()]
    assert got == [(7, "a", True), (None, "b", False), (None, None, False)]


def test_top_k_distinct_with_heavy_repeats(spark):
    rows = [(5, "a")] * 50 + [(4, "b")] * 30 + [(3, "c"), (2, "d"), (1, "e")]
    df = spark.createDataFrame(rows, "v int, s string")
    got = [tuple(r) for r in relational.top_k_distinct(df, 3, [F.desc("v")]).collect()]
    assert got == [(5, "a"), (4, "b"), (3, "c")]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("10", 10), ("9", 9), ("100", 100)], "s string, n int")
    assert sorted(r["n"] for r in relational.filter_range(df, "s", "1", "2").collect()) == [10, 100]
    assert sorted(r["n"] for r in relational.filter_range(df, "n", 1, 20).collect()) == [9, 10]
    assert [r["n"] for r in relational.tail_rows(df, 1, [F.col("n")]).collect()] == [100]
    assert [r["s"] for r in relational.top_values(df, "s", 1).collect()] == ["9"]
    assert relational.cast_columns(df, {"s": "int"}).schema["s"].dataType.simpleString() == "int"


def test_quality_helpers(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, None), (2, 3.0, "")],
                               "k int, v double, t string")
    counts = {r["column_name"]: r["null_count"] for r in quality.null_counts(df).collect()}
    assert counts == {"k": 1, "v": 3, "t": 1}
    assert quality.clean_rows(df).count() == 2
    assert quality.fill_nulls(df, {"v": 0.0}).where("v IS NULL").count() == 0
    assert quality.null_out_value(df, "t", "").where("t IS NULL").count() == 2
    stats = {r["measure"]: r for r in quality.describe_stats(df, ["k"]).collect()}
    assert stats["k"]["count"] == 3 and stats["k"]["max"] == 2.0
    keep = quality.dedupe_by_key(df.where("k IS NOT NULL"), ["k"], ["t"], descending=True)
    assert sorted((r["k"], r["t"]) for r in keep.collect()) == [(1, "a"), (2, "")]


def test_user_functions(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("a", None)], "k string, v int")
    mapped = udfs.map_rows(df, lambda p: p.assign(v=p["v"] * 2), "k string, v double",
                           keep=lambda p: p["k"] == "a")
    assert sorted(r["v"] for r in mapped.collect() if r["v"] is not None and r["v"] == r["v"]) == [2.0, 6.0]
    flat = udfs.flat_map_rows(df, lambda r: [{"k": r["k"]}] * 2, "k string")
    assert flat.count() == 8
    folded = {r["k"]: r["value"] for r in udfs.reduce_by_key(df, "k", "v", operator.mul, "long").collect()}
    assert folded == {"a": 3, "b": 2}


def test_group_and_count_helpers(spark):
    df = spark.createDataFrame([("x", "p", 1), ("x", "q", 2), ("y", "p", 3)],
                               "k string, c string, n int")
    assert {tuple(r) for r in aggregates.count_by_key(df, "k").collect()} == {("x", 2), ("y", 1)}
    assert aggregates.global_aggregate(df, {"n": "sum"}).first()[0] == 6
    fl = {r["k"]: (r["first"], r["last"])
          for r in aggregates.first_last_by_key(df, "k", "c", ["n"]).collect()}
    assert fl == {"x": ("p", "q"), "y": ("p", "p")}


def test_text_and_json_helpers(spark):
    df = spark.createDataFrame([("a.b.c",)], "t string")
    assert df.select(text.token_at("t", ".", 1)).first()[0] == "b"
    assert text.upper_case(df, "t").first()["t_upper"] == "A.B.C"
    # made-up API bodies
    bodies = spark.createDataFrame([('{"explaination": "x", "title": null}',), ("oops",)], "b string")
    out = jsonfields.json_extract_defaults(bodies, "b", {"explanation": ("explanation", "explaination"),
                                                       "title": "title"}, default="")
    assert [tuple(r)[1:] for r in out.collect()] == [("x", ""), ("", "")]


def test_catalog_helpers(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    assert catalog.temp_view_sql(spark, "SELECT sum(n) FROM t", t=df).first()[0] == 6
    name = unique_name("shared")
    view = catalog.global_temp_view(df, name)
    assert spark.newSession().table(view).count() == 3
    with catalog.cached_frame(df) as cached:
        assert cached.count() == 3 and cached.is_cached
    assert catalog.repartition_rows(df, 4, "n").rdd.getNumPartitions() == 4
    assert catalog.coalesce_partitions(df.repartition(4), 1).rdd.getNumPartitions() == 1
    assert catalog.partition_profile(df.repartition(2)).agg(F.sum("rows")).first()[0] == 3
    table = unique_name("nums")
    tables.external_table_from(df, table, str(tmp_path / "nums"))
    catalog.cache_table(spark, table, lazy=True)
    assert spark.catalog.isCached(table)
    catalog.uncache_table(spark, table)
    kinds = {r["col_name"]: r["data_type"] for r in catalog.describe_table(spark, table).collect()}
    assert kinds["n"] == "int"
    assert table in {r["tableName"] for r in catalog.list_tables(spark).collect()}
    tables.drop_table(spark, table)
    assert os.listdir(tmp_path / "nums")


def test_file_sinks_and_documents(spark, tmp_path):
    df = spark.createDataFrame([(1, "a|b", dt.date(2024, 1, 2)), (2, "c", None)], "n int, s string, d date")
    file_sinks.csv_write_single(df.repartition(3), str(tmp_path / "one"), sep="|")
    assert len([f for f in os.listdir(tmp_path / "one") if f.endswith(".csv")]) == 1
    back = spark.read.schema("n int, s string, d date").options(header=True, sep="|").csv(str(tmp_path / "one"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    file_sinks.parquet_write(df, str(tmp_path / "parts"), partition_by=["n"])
    assert {"n=1", "n=2"} <= set(os.listdir(tmp_path / "parts"))
    documents.document_write(df, str(tmp_path / "docs"), mode="overwrite")
    docs = documents.document_scan(spark, str(tmp_path / "docs"), "n int, s string, d date")
    assert sorted(map(tuple, docs.collect())) == sorted(map(tuple, df.collect()))


def test_generated_tables_use_known_values_and_reach_their_size(spark, tmp_path):
    values = synth.Vocabulary(["N", "S"], ["toys"], ["cash", "card"], [])
    a = synth.generate(spark, "purchase_lines", 200, values, parents=50)
    b = synth.generate(spark, "purchase_lines", 200, values, parents=50).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where("purchase < 0 OR purchase >= 50 OR category <> 'toys'").count() == 0
    assert synth.generate(spark, "purchases", 5, values).where("status IS NOT NULL").count() == 0
    for name, path in synth.write_marketplace(spark, str(tmp_path / "m"), 0.2, values).items():
        size = sum(f.stat().st_size for f in (tmp_path / "m" / name).glob("*.csv"))
        assert 0.9 < size / (0.2 * 2**20) < 1.1
    parcels = spark.read.csv(str(tmp_path / "m" / "parcels"), header=True, inferSchema=True)
    purchases = spark.read.csv(str(tmp_path / "m" / "purchases"), header=True, inferSchema=True)
    assert parcels.join(purchases, "purchase", "left_anti").count() == 0


def test_common_values_are_the_most_frequent(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "v string")
    assert synth.common_values(df, "v", 2) == ["b", "a"]


def test_api_fetch_and_load_is_idempotent(spark, tmp_path):
    # made-up API responses served from local files
    good = tmp_path / "a.json"
    good.write_text(json.dumps({"title": "T", "explaination": "E", "url": "u", "date": "2024-02-03",
                                "media_type": "image"}))
    urls = [f"file://{good}", f"file://{tmp_path}/missing.json"]
    fetched = {r["url"]: r for r in api_json_source(
        spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert fetched[urls[0]]["fetched"] and not fetched[urls[1]]["fetched"]
    requests = spark.createDataFrame([(f"file://{good}?/daily-media",)], "url string")
    requests = requests.withColumn("url", F.regexp_replace("url", r"\?/daily-media$", ""))
    table = unique_name("media")
    responses = (api_json_source(requests).withColumn("fetch_id", F.lit(1).cast("long"))
                 .withColumn("requested_at", F.lit(dt.datetime(2024, 2, 3)))
                 .withColumn("http_status", F.lit(200))
                 .withColumn("request_url", F.lit("https://api.example.invalid/daily-media")))
    for _ in range(2):
        loaded = api_loads.load_media(spark, responses, table, str(tmp_path / "media"))
    rows = loaded.collect()
    assert len(rows) == 1 and rows[0]["explanation"] == "E"
    assert rows[0]["media_date"] == dt.date(2024, 2, 3)


def test_failfast_load_writes_report_then_raises(spark, tmp_path):
    from martlake.plans.customer_exports import csv_failfast_load
    lines = _lines(spark, EXPORT)
    with pytest.raises(ExportValidationError, match="f1.csv"):
        csv_failfast_load(spark, lines, str(tmp_path / "load"))
    report = spark.read.parquet(str(tmp_path / "load" / "_validation")).collect()
    assert [(r["file_name"], r["ok"]) for r in report] == [("f1.csv", False)]
    good = csv_failfast_load(spark, _lines(spark, EXPORT[:2]), str(tmp_path / "good"))
    assert [r["customer_id"] for r in good.collect()] == [1]


def test_file_sources(spark, tmp_path):
    csv = tmp_path / "c.csv"
    csv.write_text("id,name,zip\n1,a,01001\n2,b,02002\n")
    inferred = files.csv_scan_inferred(spark, str(csv))
    assert dict(inferred.dtypes)["id"] == "int" and dict(inferred.dtypes)["zip"] == "int"
    typed = files.csv_scan_typed(spark, str(csv), "id long, name string, zip string")
    assert [r["zip"] for r in typed.collect()] == ["01001", "02002"]
    assert set(dict(files.csv_scan_strings(spark, str(csv)).dtypes).values()) == {"string"}
    lines = files.text_scan(spark, str(csv))
    assert relational.drop_header_lines(lines, "id,name,zip").count() == 2
    tagged = files.with_source_file(typed)
    assert {r["source_file"] for r in tagged.collect()} == {"c.csv"}
    files.range_table(spark, 5).write.parquet(str(tmp_path / "ids"))
    assert files.sql_on_files(spark, str(tmp_path / "ids"), limit=3).count() == 3
    assert files.parquet_scan(spark, str(tmp_path / "ids")).count() == 5
    assert files.list_files(spark, str(tmp_path / "ids"), "*.parquet").count() >= 1
    lookup = files.inline_table(spark, [("credit_card", "Credit Card")], "code string, label string")
    assert lookup.first()["label"] == "Credit Card"


def test_manifest_ingest_lands_each_listed_csv(spark, tmp_path):
    from martlake.sources.manifest import manifest_ingest
    # made-up source files and a pretty-printed manifest listing them
    for name, rows in [("a.csv", "id,v\n1,x\n2,y\n"), ("b.csv", "id,v\n3,z\n")]:
        (tmp_path / name).write_text(rows)
    entries = [{"csv_related_url": str(tmp_path / "a.csv"), "file_name": "first.csv"},
               {"csv_related_url": str(tmp_path / "b.csv"), "file_name": "second.csv"}]
    (tmp_path / "manifest.json").write_text(json.dumps(entries, indent=2))
    report = {r["file_name"]: r["rows"] for r in
              manifest_ingest(spark, str(tmp_path / "manifest.json"), str(tmp_path / "bronze")).collect()}
    assert report == {"first.csv": 2, "second.csv": 1}
    landed = spark.read.options(header=True).csv(str(tmp_path / "bronze" / "first.csv"))
    assert sorted(r["v"] for r in landed.collect()) == ["x", "y"]


def test_api_etl_pipeline_loads_once(spark, tmp_path):
    # made-up API response served from a local file under a daily-media folder
    folder = tmp_path / "daily-media"
    folder.mkdir()
    body = folder / "r.json"
    body.write_text(json.dumps({"title": "T", "explanation": "E", "url": "u",
                                "date": "2024-05-06", "media_type": "video"}))
    requests = spark.createDataFrame([(f"file://{body}",)], "url string")
    table = unique_name("media_etl")
    for _ in range(2):
        loaded = api_loads.api_etl_pipeline(spark, requests, table, str(tmp_path / "t"))
    rows = loaded.collect()
    assert len(rows) == 1 and rows[0]["media_type"] == "video"
    assert rows[0]["media_date"] == dt.date(2024, 5, 6)


def test_table_replace_twice_keeps_one_copy(spark, tmp_path, sf001):
    from martlake.plans.cleaning import replace_payments_table
    payments = spark.read.parquet(os.path.join(sf001, "order_payments.parquet"))
    table = unique_name("payments")
    for _ in range(2):
        out = replace_payments_table(spark, payments, table, str(tmp_path / "payments"))
    assert out.count() == payments.count()
    assert dict(out.dtypes)["payment_value"] == "float"
    files_written = [f for _, _, fs in os.walk(tmp_path / "payments") for f in fs
                     if f.endswith(".parquet")]
    assert len(files_written) <= 2 * payments.rdd.getNumPartitions()


def test_external_tables_and_ctas(spark, tmp_path):
    csv = tmp_path / "in.csv"
    csv.write_text("id,name\n1,a\n2,b\n")
    name = unique_name("ext_csv")
    tables.external_csv_table(spark, name, str(csv), "id int, name string")
    assert spark.table(name).count() == 2
    copy = unique_name("ctas")
    tables.create_table_as(spark, copy, f"SELECT * FROM {name}", location=str(tmp_path / "copy"),
                           options={"compression": "snappy"})
    assert sorted(r["name"] for r in spark.table(copy).collect()) == ["a", "b"]
    assert any(f.endswith(".snappy.parquet") for f in os.listdir(tmp_path / "copy"))
