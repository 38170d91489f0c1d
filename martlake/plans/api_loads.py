"""Loads of HTTP API responses.

Responses are rows of (fetch_id, request_url, requested_at, http_status,
body).  The jobs keep successful JSON-object responses, pick their fields
with column expressions, and load them into a table.  Loads are idempotent:
a re-run appends only keys the table does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import jsonfields
from martlake.functions.dates import parse_date
from martlake.session import fresh_dir, unique_name
from martlake.sinks.tables import append_new_keys, create_table_if_absent
from martlake.sources.api import api_json_source
from martlake.sources.extracts import Extracts

MEDIA_COLUMNS = ("media_date date, title string, explanation string, url string, "
                 "media_type string, fetch_id bigint")

# Layout of a crew-roster response body.
CREW_SCHEMA = "message string, number int, people array<struct<craft:string,name:string>>"


def _successful(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where(F.col("request_url").contains(endpoint)
                           & (F.col("http_status") == 200)
                           & jsonfields.is_json_object("body"))


def media_date_parse(responses: DataFrame) -> DataFrame:
    """The date text of every JSON response with a 'date' key, parsed in the
    first layout that gives a real date, and the fetch date."""
    with_date = responses.where(jsonfields.has_key("body", "date"))
    text = jsonfields.field("body", "date")
    return with_date.select("fetch_id", text.alias("date_text"),
                            parse_date(text).alias("media_date"),
                            F.to_date("requested_at").alias("fetched_date"))


def media_records(responses: DataFrame) -> DataFrame:
    """One record per media date (the earliest response, then the smallest
    fetch id); responses without a valid date give one record each."""
    ok = _successful(responses, "/daily-media")
    records = ok.select(
        parse_date(jsonfields.field("body", "date"), ("yyyy-MM-dd",)).alias("media_date"),
        jsonfields.field("body", "title").alias("title"),
        jsonfields.field("body", "explanation", "explaination").alias("explanation"),
        jsonfields.field("body", "url").alias("url"),
        jsonfields.field("body", "media_type").alias("media_type"),
        "fetch_id", "requested_at")
    dated = (records.where(F.col("media_date").isNotNull())
             .groupBy("media_date")
             .agg(F.min_by(F.struct(*records.columns),
                           F.struct("requested_at", "fetch_id")).alias("_r"))
             .select("_r.*"))
    undated = records.where(F.col("media_date").isNull())
    return dated.unionByName(undated).drop("requested_at")


def load_media(spark: SparkSession, responses: DataFrame, table: str,
               location: str | None = None) -> DataFrame:
    """Create the media table if absent and append dates it does not hold yet
    (records without a date are keyed by fetch id).  Returns the table."""
    create_table_if_absent(spark, table, MEDIA_COLUMNS, location)
    key = F.coalesce(F.col("media_date").cast("string"),
                     F.concat(F.lit("fetch:"), F.col("fetch_id").cast("string")))
    append_new_keys(spark, media_records(responses), table, key)
    return spark.table(table)


def crew_roster_fanout(responses: DataFrame) -> DataFrame:
    """One row per person of each successful crew-roster response."""
    ok = _successful(responses, "/crew-roster").select("fetch_id", "body")
    people = jsonfields.json_explode_records(ok, "body", CREW_SCHEMA, "people")
    name, craft = F.col("_item.name"), F.col("_item.craft")
    message = F.format_string("%s is currently in space flying on the %s! Hello! :)", name, craft)
    return people.select("fetch_id", "position", name.alias("name"), craft.alias("craft"),
                         F.col("_doc.number").alias("number"), message.alias("message"))


def run_media_date_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parsed dates of every API response with a date field."""
    return media_date_parse(Extracts(spark, base).api_records)


def run_api_media_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the media responses into a new table under the work folder."""
    return load_media(spark, Extracts(spark, base).api_records, unique_name("media_records"),
                      fresh_dir(spark, "media-table"))


def run_crew_roster_fanout(spark: SparkSession, base: str) -> DataFrame:
    """One row per person of each successful crew-roster response."""
    return crew_roster_fanout(Extracts(spark, base).api_records)


def api_etl_pipeline(spark: SparkSession, requests: DataFrame, table: str,
                     location: str | None = None, url_col: str = "url") -> DataFrame:
    """Fetch each requested URL, pick the media fields and append new dates to
    ``table`` (created when absent).  Returns the table."""
    fetched = (api_json_source(requests, url_col)
               .withColumn("fetch_id", F.xxhash64("url"))
               .withColumn("requested_at", F.localtimestamp())
               .withColumn("http_status", F.coalesce("http_status", F.lit(0)))
               .withColumnRenamed("url", "request_url"))
    return load_media(spark, fetched, table, location)


# DuckDB statements of the jobs above, used as test oracles.
MEDIA_DATE_PARSE_SQL = """
SELECT fetch_id, json_extract_string(body, '$.date') AS date_text,
       CAST(coalesce(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d'),
                     try_strptime(json_extract_string(body, '$.date'), '%d/%m/%Y'),
                     try_strptime(json_extract_string(body, '$.date'), '%m/%d/%Y')) AS DATE)
         AS media_date,
       CAST(requested_at AS DATE) AS fetched_date
FROM api_records
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'date')
"""

API_MEDIA_LOAD_SQL = """
WITH r AS (
  SELECT fetch_id, requested_at,
         CAST(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d') AS DATE) AS media_date,
         json_extract_string(body, '$.title') AS title,
         coalesce(json_extract_string(body, '$.explanation'),
                  json_extract_string(body, '$.explaination')) AS explanation,
         json_extract_string(body, '$.url') AS url,
         json_extract_string(body, '$.media_type') AS media_type
  FROM api_records
  WHERE contains(request_url, '/daily-media') AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT')
SELECT media_date, title, explanation, url, media_type, fetch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY media_date ORDER BY requested_at, fetch_id) AS rn
  FROM r WHERE media_date IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT media_date, title, explanation, url, media_type, fetch_id FROM r WHERE media_date IS NULL
"""

CREW_ROSTER_FANOUT_SQL = """
WITH r AS (
  SELECT fetch_id, CAST(json_extract(body, '$.number') AS INTEGER) AS number,
         CAST(json_extract(body, '$.people') AS STRUCT(craft VARCHAR, name VARCHAR)[]) AS people
  FROM api_records
  WHERE contains(request_url, '/crew-roster') AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT')
SELECT fetch_id, CAST(pos AS INTEGER) AS position, people[pos].name AS name,
       people[pos].craft AS craft, number,
       people[pos].name || ' is currently in space flying on the ' || people[pos].craft
         || '! Hello! :)' AS message
FROM (SELECT *, generate_subscripts(people, 1) AS pos FROM r)
"""

