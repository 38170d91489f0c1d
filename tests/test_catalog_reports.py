"""Reports about the extracts themselves: their references and their columns."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from martlake.operators.joins import left_join_on
from martlake.plans import data_dictionary, references
from martlake.sources.extracts import SOURCE_TABLES


def test_orphans_are_set_aside_unchanged(spark, tmp_path):
    # Made-up tables: repeated parents and children, NULLs, and a clashing column name.
    tables = {"lines": spark.createDataFrame([("a", 1, None), ("x", 2, "p"), ("x", 2, "p"), (None, 3, "q"), ("A", 4, "p")],
                                             "k string, n int, _parent string"),
              "parents": spark.createDataFrame([("a",), ("a",), (None,)], "k string")}
    report = references.quarantine(spark, tables.get, str(tmp_path), [("lines", "k", "parents"), ("parents", "k", "lines")])
    assert [tuple(r) for r in report.collect()] == [("lines", "k", "parents", 5, 1, 3, 2), ("parents", "k", "lines", 3, 1, 0, 0)]
    out = spark.read.parquet(str(tmp_path / "lines.k"))
    assert out.columns == ["k", "n", "_parent"] and Counter(map(tuple, out.collect())) == {("x", 2, "p"): 2, ("A", 4, "p"): 1}
    assert spark.read.parquet(str(tmp_path / "parents.k")).isEmpty()


def test_every_reference_has_an_output(spark, sf001, tmp_path):
    from martlake.sources.extracts import Extracts
    tables = Extracts(spark, sf001)
    for row in references.quarantine(spark, tables.table, str(tmp_path)).collect():
        out = spark.read.parquet(str(tmp_path / f"{row['child_table']}.{row['child_column']}"))
        assert out.schema == tables.table(row["child_table"]).schema and out.count() == row["orphan_rows"]
        assert out.exceptAll(tables.table(row["child_table"])).isEmpty()


def test_left_join_on_a_frame_with_itself(spark):
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "id int, boss int")
    rows = left_join_on(staff, staff, "boss", "id").select("left.id", "right.id").collect()
    assert sorted(map(tuple, rows)) == [(1, None), (2, 1), (3, None)]


def test_column_values(spark):
    rows = [(1, "é", 0.0, b"\xff", None), (2, "É", -0.0, b"\xfe", None), (3, "e ", None, b"\xff", None)]
    table = spark.createDataFrame(rows, "id long, `a b` string, x double, raw binary, nothing int")
    found = [tuple(r)[1:] for r in data_dictionary.column_values(table).orderBy("position").collect()]
    assert found == [(3, True), (3, True), (1, False), (2, False), (0, False)]
    assert {tuple(r)[1:] for r in data_dictionary.column_values(table.where("id > 5")).collect()} == {(0, False)}
    assert not any(r["is_key"] for r in data_dictionary.column_values(table.union(table)).collect())


def test_dictionary_matches_duckdb(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        found = {(r["table_name"], r["position"]): tuple(r)[1:] for r in data_dictionary.run_data_dictionary(spark, path).collect()}
        wanted = {}
        for name in SOURCE_TABLES:
            table = duckdb.read_parquet(os.path.join(path, f"{name}.parquet"))
            rows = len(table)
            for i, column in enumerate(table.columns):
                n = table.aggregate(f'count(DISTINCT "{column}")').fetchall()[0][0]
                kind = spark.read.parquet(os.path.join(path, f"{name}.parquet")).dtypes[i][1]
                wanted[name, i + 1] = (column, i + 1, kind, n, n == rows > 0)
        assert found == wanted
