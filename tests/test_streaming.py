"""Customer topic: decoding, restarts without duplicates, order-free upsert."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from martlake.streaming import customers, history
from martlake.streaming.messages import decode_messages

T0 = dt.datetime(2025, 1, 1)


def _msg(i, customer, updated, name="n", value=None):
    # made-up customer records for the test
    body = value if value is not None else json.dumps(
        {"customer_id": customer, "name": f"{name}{customer}", "city": "C", "state": "S",
         "country": "X", "registration_date": "2023-02-30" if customer == 3 else "2023-01-05",
         "is_active": True, "updated_at": updated})
    return (i, "customers", 0, i, str(customer).encode(), None if body is None else body.encode(),
            T0 + dt.timedelta(minutes=i))


def _write(spark, rows, path):
    spark.createDataFrame(rows, customers.EVENT_SCHEMA).write.mode("append").parquet(path)


BATCHES = [
    [_msg(0, 1, 100), _msg(1, 2, 100), _msg(2, 1, 300, "late-proof")],
    [_msg(3, 1, 200, "late"), _msg(4, 3, 50), (5, "customers", 0, 5, b"9", None, T0),
     _msg(6, 9, 1, value="{'customer_id': 9, 'is_active': True}")],
    [_msg(7, 2, 100, "tie"), _msg(8, 1, 300, "late-proof"), _msg(9, 4, 5, value='{"customer_id": 4, "na')],
]


def _all_rows():
    return [r for b in BATCHES for r in b]


def test_decode_flags_bad_messages(spark):
    df = spark.createDataFrame(_all_rows(), customers.EVENT_SCHEMA)
    got = {r["msg_id"]: r["good"] for r in decode_messages(df).collect()}
    assert [k for k, v in sorted(got.items()) if not v] == [5, 6, 9]
    (row,) = decode_messages(df).where("msg_id = 4").collect()
    assert row["registration_date"] is None


def test_ingest_restart_adds_no_duplicates(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    _write(spark, BATCHES[0], topic)
    customers.ingest_customer_stream(spark, topic, out, max_files_per_trigger=1)
    _write(spark, BATCHES[1], topic)
    _write(spark, BATCHES[2], topic)
    paths = customers.ingest_customer_stream(spark, topic, out, max_files_per_trigger=1)
    ids = sorted(r["msg_id"] for r in customers.read_ingested(spark, paths["records"]).collect())
    assert ids == [0, 1, 2, 3, 4, 7, 8]
    rejected = sorted(r["msg_id"] for r in spark.read.parquet(paths["rejected"]).collect())
    assert rejected == [5, 6, 9]


def test_upsert_keeps_latest_whatever_the_batches(spark, tmp_path):
    expected = {1: (300, 8), 2: (100, 7), 3: (50, 4)}
    for split in (1, 3):
        topic, out = str(tmp_path / f"topic{split}"), str(tmp_path / f"out{split}")
        if split == 1:
            _write(spark, _all_rows(), topic)
        else:
            for b in BATCHES:
                _write(spark, b, topic)
        table = customers.upsert_customer_stream(spark, topic, out, max_files_per_trigger=1)
        state = customers.current_state(spark, table)
        got = {r["customer_id"]: (r["updated_at"], r["msg_id"]) for r in state.collect()}
        assert got == expected
        assert state.groupBy("customer_id").count().where(F.col("count") > 1).count() == 0


def test_kafka_rows_map_to_events(spark):
    from martlake.streaming.messages import kafka_events
    # made-up broker rows in the Kafka source layout
    rows = spark.createDataFrame(
        [(b"1", b'{"customer_id": 1}', "customers", 0, 5, T0, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    (event,) = kafka_events(rows).collect()
    assert event["msg_offset"] == 5 and event["msg_key"] == bytearray(b"1")
    assert decode_messages(kafka_events(rows)).first()["good"]


def test_registered_streams_read_a_file_and_a_folder_alike(spark, sf001, tmp_path):
    from martlake.plans import customer_topic
    spark.read.parquet(f"{sf001}/order_events.parquet").repartition(3).write.parquet(f"{tmp_path}/order_events.parquet")
    for job in (customer_topic.run_customer_stream_ingest, customer_topic.run_customer_stream_upsert):
        whole, parts = job(spark, sf001), job(spark, str(tmp_path))
        assert whole.count() > 0
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_dropped_lines_do_not_depend_on_the_columns(spark, sf001):
    from martlake.plans.customer_exports import run_csv_dropmalformed_read
    rows = run_csv_dropmalformed_read(spark, sf001)
    assert rows.count() == len(rows.collect())


def _plain_history(rows):
    """Versions per customer, worked out one message at a time."""
    times = {}
    for i, _, _, _, _, value, _ in rows:
        record = json.loads(value)
        key = record["customer_id"], record["updated_at"]
        times[key] = max(times.get(key, (-1, None)), (i, record["name"]))
    out = []
    for customer in {c for c, _ in times}:
        versions = []
        for updated, (_, name) in sorted((t, v) for (c, t), v in times.items() if c == customer):
            if not versions or versions[-1][1] != name:
                versions.append((updated, name))
        ends = [t for t, _ in versions[1:]] + [None]
        out += [(customer, n + 1, name, start, end, end is None) for n, ((start, name), end) in enumerate(zip(versions, ends))]
    return sorted(out, key=repr)


def test_history_takes_late_and_repeated_messages(spark, tmp_path):
    """Made-up messages over some days, in random order and with copies, in one batch and in several with stops."""
    rng, day = random.Random(8), history.DAY_MS
    rows = [_msg(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(60) * day // 7, rng.choice("abc")) for i in range(120)]
    rows += [(200 + r[0], *r[1:3], 200 + r[3], *r[4:]) for r in rng.sample(rows, 10)]
    rng.shuffle(rows)
    wanted = _plain_history(rows)
    assert len(wanted) > 30
    for name, parts in (("one", [rows]), ("several", [rows[i::4] for i in range(4)])):
        topic, out = str(tmp_path / f"topic-{name}"), str(tmp_path / f"out-{name}")
        for part in parts:
            _write(spark, part, topic)
            table = history.update_history(spark, topic, out, buckets=3, max_files_per_trigger=3)
        found = history.read_history(spark, table)
        assert sorted((tuple(r) for r in found.select("customer_id", "version", "name", "valid_from", "valid_to",
                                                      "is_current").collect()), key=repr) == wanted
        view = spark.table(history.register_history_view(spark, f"history_{name}", table))
        assert view.exceptAll(found).isEmpty() and found.exceptAll(view).isEmpty()


def test_late_message_splits_a_stored_period(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    periods = []
    for part in ([_msg(0, 1, 100, "a"), _msg(1, 1, 300, "a"), _msg(2, 1, 500, "b")], [_msg(3, 1, 200, "late")]):
        _write(spark, part, topic)
        table = history.update_history(spark, topic, out)
        rows = history.read_history(spark, table).orderBy("version").collect()
        periods.append([(r["name"], r["valid_from"], r["valid_to"]) for r in rows])
    assert periods == [[("a1", 100, 500), ("b1", 500, None)],
                       [("a1", 100, 200), ("late1", 200, 300), ("a1", 300, 500), ("b1", 500, None)]]
