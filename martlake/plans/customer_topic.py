"""Customer topic jobs over the extracts: publish, ingest, current state.

The message topic extract (order_events) is consumed as a stream with the
file transport; the export lines are published as messages to a topic
folder under the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import fresh_dir, unique_name
from martlake.sources.extracts import Extracts
from martlake.streaming import customers, history


def _topic_table(base: str) -> str:
    """The topic's table as a stream source.

    The pattern matches only the table itself; a stream reads what a pattern
    matches, be it one file or a folder of part files.
    """
    return f"{base.rstrip('/')}/order_events.parque[t]"


def run_customer_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish the well-formed export lines to a topic folder; returns the messages.

    The number of delivered messages goes to ``delivery`` beside the topic.
    """
    return publish_with_report(spark, Extracts(spark, base).customer_csv_lines,
                               fresh_dir(spark, "customer-topic"))


def publish_with_report(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Publish to ``folder/topic`` and write the delivered count to ``folder/delivery``."""
    messages, delivered = customers.publish_customers(spark, lines, f"{folder}/topic")
    spark.range(1).select(F.lit(delivered).cast("long").alias("delivered")).write.json(f"{folder}/delivery")
    return messages


def run_customer_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Consume the customer topic into a records table; returns the good records."""
    paths = customers.ingest_customer_stream(spark, _topic_table(base), fresh_dir(spark, "customer-ingest"))
    table = customers.register_records_table(spark, unique_name("customer_records"),
                                             paths["records"])
    return spark.table(table).select(*customers.INGEST_COLUMNS)


def run_customer_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the customer topic into a current-state table; returns its latest version."""
    table = customers.upsert_customer_stream(spark, _topic_table(base), fresh_dir(spark, "customer-state"))
    return spark.table(customers.register_state_view(spark, unique_name("customer_state"), table))


def run_customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Build the history of every customer from the topic; returns its versions with their periods."""
    table = history.update_history(spark, _topic_table(base), fresh_dir(spark, "customer-history"))
    return spark.table(history.register_history_view(spark, unique_name("customer_history"), table))


# DuckDB statements of the jobs above, used as test oracles.
_DECODED_SQL = r"""
SELECT msg_id, msg_offset, msg_timestamp, v,
       TRY_CAST(json_extract(v, '$.customer_id') AS BIGINT) AS customer_id,
       json_extract_string(v, '$.name') AS name, json_extract_string(v, '$.city') AS city,
       json_extract_string(v, '$.state') AS state, json_extract_string(v, '$.country') AS country,
       CASE WHEN regexp_matches(json_extract_string(v, '$.registration_date'),
                                '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(try_strptime(json_extract_string(v, '$.registration_date'), '%Y-%m-%d')
                          AS DATE) END AS registration_date,
       TRY_CAST(json_extract(v, '$.is_active') AS BOOLEAN) AS is_active,
       TRY_CAST(json_extract(v, '$.updated_at') AS BIGINT) AS updated_at
FROM (SELECT *, CASE WHEN json_valid(decode(msg_value))
                      AND json_type(decode(msg_value)) = 'OBJECT'
                     THEN decode(msg_value) END AS v
      FROM order_events)
WHERE v IS NOT NULL AND json_type(v, '$.customer_id') IN ('BIGINT', 'UBIGINT')
"""

CUSTOMER_STREAM_INGEST_SQL = f"""
SELECT msg_id, msg_offset, customer_id, name, city, state, country, registration_date,
       is_active, updated_at, msg_timestamp
FROM ({_DECODED_SQL})
"""

CUSTOMER_STREAM_UPSERT_SQL = f"""
SELECT customer_id, name, city, state, country, registration_date, is_active, updated_at, msg_id
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY updated_at DESC NULLS LAST, msg_id DESC) AS rn
      FROM ({_DECODED_SQL})) WHERE rn = 1
"""

CUSTOMER_HISTORY_SQL = f"""
WITH m AS (
  SELECT *, {{'a': name, 'b': city, 'c': state, 'd': country, 'e': registration_date, 'f': is_active}} AS record
  FROM ({_DECODED_SQL})
  WHERE json_type(v, '$.updated_at') IN ('BIGINT', 'UBIGINT')
  QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY msg_id DESC) = 1),
changes AS (
  SELECT *, lag(record) OVER w AS before, row_number() OVER w AS place
  FROM m WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
  QUALIFY place = 1 OR record IS DISTINCT FROM before)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, name, city, state, country, registration_date,
       is_active, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)
"""

CUSTOMER_PUBLISH_SQL = r"""
WITH s AS (
  SELECT line_id, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
  FROM customer_csv_lines
  WHERE line <> '' AND line <> 'customer_id,name,city,state,country,registration_date,is_active'),
ok AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS customer_id, f[2] AS name, f[3] AS city, f[4] AS state,
         f[5] AS country, f[6] AS registration_date, lower(f[7]) = 'true' AS is_active
  FROM s
  WHERE len(f) = 7 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_strptime(f[6], '%Y-%m-%d') IS NOT NULL AND lower(f[7]) IN ('true', 'false'))
SELECT line_id, CAST(CAST(customer_id AS VARCHAR) AS BLOB) AS key,
       CAST(to_json({'customer_id': customer_id, 'name': name, 'city': city, 'state': state,
                     'country': country, 'registration_date': registration_date,
                     'is_active': is_active}) AS BLOB) AS value
FROM ok
"""
