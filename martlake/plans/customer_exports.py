"""Jobs over raw customer CSV export lines.

The extract holds every line of every export file with its file name and
line number.  Some jobs parse the lines in place (by position, as text);
the others first write the lines out as CSV files, one export per folder,
and read them back with Spark's CSV reader in one of its parse modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions import csvlines
from martlake.operators import aggregates, relational
from martlake.session import fresh_dir, unique_name
from martlake.sources import files
from martlake.sources.extracts import Extracts

CUSTOMER_COLUMNS = ["customer_id", "name", "city", "state", "country", "registration_date",
                    "is_active"]


def customer_lines_parse(lines: DataFrame) -> DataFrame:
    """Every non-header line parsed by position into typed fields."""
    kept = relational.drop_header_lines(lines, csvlines.CUSTOMER_HEADER, "line")
    return csvlines.parse_positional(kept).select("line_id", *CUSTOMER_COLUMNS)


def customers_per_city(lines: DataFrame) -> DataFrame:
    """Customer lines per exact city text (NULL for short lines)."""
    return aggregates.count_by_key(customer_lines_parse(lines), "city", "customers")


def active_customers_per_state(lines: DataFrame) -> DataFrame:
    """Lines flagged exactly 'True' per exact state text."""
    parsed = customer_lines_parse(lines)
    return aggregates.filtered_count_by_key(parsed, F.col("is_active"), "state",
                                            "active_customers")


def distinct_active_cities(lines: DataFrame) -> DataFrame:
    """Distinct city texts of lines flagged exactly 'True'."""
    return relational.distinct_values(customer_lines_parse(lines), "city", F.col("is_active"))


def matching_key_count(lines: DataFrame, text: str = "Dunmoor") -> DataFrame:
    """Lines containing ``text`` and their distinct first fields."""
    return aggregates.matching_key_count(lines, text, "line", ",")


def largest_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The n greatest lines in binary order, ties by line id, ranked 1 to n."""
    top = relational.top_values(lines.select("line_id", "line"), "line", n, "line_id")
    # ``top`` holds n rows, so ranking them in one partition is cheap.
    w = Window.orderBy(F.desc("line"), F.asc("line_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_id", "line")


# ---------------------------------------------------------------- exports as files

def write_export_files(lines: DataFrame, folder: str, data_only: bool) -> str:
    """Write the export lines as CSV text under ``folder``, one sub-folder per
    export file name.

    ``data_only`` writes only data lines, each prefixed with its line id so a
    typed read can be traced back; Spark splits large exports over tasks by
    their size.  Otherwise the lines are written as they came, in line order,
    one file per export (the header is its first line, so it cannot be split).
    """
    if data_only:
        body = (lines.where(csvlines.is_data_line("line"))
                .select("file_name", F.concat_ws(",", F.col("line_id").cast("string"),
                                                 F.col("line")).alias("value"))
                .hint("rebalance", F.col("file_name")))
    else:
        body = (lines.repartition("file_name")
                .sortWithinPartitions("file_name", "line_number")
                .select("file_name", F.col("line").alias("value")))
    body.write.mode("overwrite").partitionBy("file_name").text(folder)
    return folder


def _typed_read(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    schema = f"line_id long, {csvlines.CUSTOMER_SCHEMA}"
    return files.csv_read_mode(spark, folder, schema, mode, header=False,
                               corrupt_column="corrupt_record", recursiveFileLookup=True)


def _required_present() -> F.Column:
    # Spark's CSV reader reads an empty field as NULL without flagging the
    # record; a well-formed line has all three of these.
    return (F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull()
            & F.col("is_active").isNotNull())


def csv_permissive_read(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Typed rows of every data line; malformed lines keep their raw text."""
    written = spark.read.text(write_export_files(lines, folder, True), lineSep="\n",
                              recursiveFileLookup=True)
    raw = written.select(F.substring_index("value", ",", 1).cast("long").alias("line_id"),
                         F.expr("substring(value, instr(value, ',') + 1)").alias("line"))
    corrupt = F.when(~F.coalesce("well_formed", F.lit(False)), F.col("line"))
    return csvlines.parse_strict(raw).select("line_id", *CUSTOMER_COLUMNS,
                                             corrupt.alias("corrupt_record"))


def csv_dropmalformed_read(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Typed rows of well-formed data lines only."""
    df = _typed_read(spark, write_export_files(lines, folder, True), "DROPMALFORMED")
    return df.where(_required_present()).select("line_id", *CUSTOMER_COLUMNS)


def export_validation(lines: DataFrame) -> DataFrame:
    """Per export file: data lines, the first malformed line number, and ok."""
    data = lines.where(csvlines.is_data_line("line"))
    report = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.min(F.when(~csvlines.well_formed("line"), F.col("line_number"))).alias("first_bad_line"))
    files_seen = lines.select("file_name").distinct()
    return (files_seen.join(report, "file_name", "left")
            .select("file_name", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
                    "first_bad_line", F.col("first_bad_line").isNull().alias("ok")))


class ExportValidationError(ValueError):
    """Raised when an export file holds a malformed line."""


def require_valid_exports(report: DataFrame) -> None:
    """Raise naming the bad files of a validation report (after it was written).

    Only the failing files' names and first bad lines reach the driver.
    """
    bad = report.where(~F.col("ok")).orderBy("file_name").select("file_name", "first_bad_line").collect()
    if bad:
        listing = ", ".join(f"{r['file_name']} (line {r['first_bad_line']})" for r in bad)
        raise ExportValidationError(f"malformed customer export lines in: {listing}")


def csv_failfast_load(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Write the validation report beside the exports, then fail if any file is bad;
    when every file is good, return the strictly typed rows."""
    report = export_validation(lines)
    report.write.mode("overwrite").parquet(f"{folder}/_validation")
    require_valid_exports(spark.read.parquet(f"{folder}/_validation"))
    return _typed_read(spark, write_export_files(lines, f"{folder}/exports", True), "FAILFAST")


def csv_folder_load(spark: SparkSession, lines: DataFrame, folder: str,
                    view_prefix: str = "customer_export") -> tuple[DataFrame, dict[str, str]]:
    """Write each export as a file, then load them all (see ``load_export_files``)."""
    return load_export_files(spark, write_export_files(lines, folder, False), view_prefix)


def load_export_files(spark: SparkSession, folder: str,
                      view_prefix: str = "customer_export") -> tuple[DataFrame, dict[str, str]]:
    """Register one view per export file, and report per file its rows
    (non-empty lines after the first) and whether it loaded.

    A file that cannot be read is reported with NULL rows; the others load.
    """
    listing = (files.list_files(spark, folder, "*.txt*")
               .select(F.regexp_extract("path", r"file_name=([^/]+)/[^/]*$", 1).alias("file_name"),
                       "path", "length"))
    header_schema = ", ".join(f"`{c}` string" for c in csvlines.CUSTOMER_FIELDS)
    rows = (spark.read.schema(header_schema)
            .options(header=True, quote="\u0000", recursiveFileLookup=True,
                     ignoreCorruptFiles=True)
            .csv(folder)
            .withColumn("path", F.col("_metadata.file_path")))
    # A readable file yields at least its first line as text; a file that
    # fails to read yields nothing and is reported as not loaded.  Each file is
    # in line order, so the first line is the one at the file's start: the
    # first row of the split that begins there.
    text = (spark.read.options(lineSep="\n", recursiveFileLookup=True, ignoreCorruptFiles=True).text(folder)
            .select("value", F.col("_metadata.file_path").alias("path"),
                    F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at")))
    readable = text.groupBy("path").agg(
        (F.count_if(F.col("value") != "") - F.min_by(F.col("value") != "", "at").cast("int")).alias("_rows"))
    per_path = (listing.join(readable, "path", "left")
                .withColumn("_loaded", F.col("_rows").isNotNull() | (F.col("length") == 0)))
    report = (per_path.groupBy("file_name")
              .agg(F.bool_and("_loaded").alias("loaded"), F.sum("_rows").alias("_rows"))
              .withColumn("rows", F.when(F.col("loaded"), F.coalesce("_rows", F.lit(0)))))
    views = {}
    for r in listing.select("file_name").distinct().collect():
        name = unique_name(f"{view_prefix}_{_safe(r['file_name'])}")
        rows.where(F.col("_metadata.file_path").contains(f"file_name={r['file_name']}/")) \
            .drop("path").createOrReplaceTempView(name)
        views[r["file_name"]] = name
    return report.select("file_name", F.col("rows").cast("long"), "loaded"), views


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


# ---------------------------------------------------------------- jobs

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return Extracts(spark, base).customer_csv_lines


def run_customer_lines_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every non-header export line parsed by position into typed fields."""
    return customer_lines_parse(_lines(spark, base))


def run_customers_per_city(spark: SparkSession, base: str) -> DataFrame:
    """Export lines per exact city text."""
    return customers_per_city(_lines(spark, base))


def run_active_customers_per_state(spark: SparkSession, base: str) -> DataFrame:
    """Export lines flagged exactly 'True' per exact state text."""
    return active_customers_per_state(_lines(spark, base))


def run_distinct_active_cities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cities of export lines flagged exactly 'True'."""
    return distinct_active_cities(_lines(spark, base))


def run_matching_key_count(spark: SparkSession, base: str, text: str = "Dunmoor") -> DataFrame:
    """Lines containing ``text`` and their distinct first fields."""
    return matching_key_count(_lines(spark, base), text)


def run_largest_lines(spark: SparkSession, base: str) -> DataFrame:
    """The five greatest export lines in binary order."""
    return largest_lines(_lines(spark, base))


def run_csv_permissive_read(spark: SparkSession, base: str) -> DataFrame:
    """Exports written as CSV under the work folder, read back in PERMISSIVE mode."""
    return csv_permissive_read(spark, _lines(spark, base), fresh_dir(spark, "exports-permissive"))


def run_csv_dropmalformed_read(spark: SparkSession, base: str) -> DataFrame:
    """Exports written as CSV under the work folder, read back in DROPMALFORMED mode."""
    return csv_dropmalformed_read(spark, _lines(spark, base),
                                  fresh_dir(spark, "exports-dropmalformed"))


def run_csv_failfast_check(spark: SparkSession, base: str) -> DataFrame:
    """Validation report of every export; ``require_valid_exports`` fails a load on it."""
    return export_validation(_lines(spark, base))


def run_csv_folder_load(spark: SparkSession, base: str) -> DataFrame:
    """Load report of the exports written one file each under the work folder."""
    report, _ = csv_folder_load(spark, _lines(spark, base), fresh_dir(spark, "exports-folder"))
    return report


# DuckDB statements of the jobs above, used as test oracles.
_POSITIONAL_SQL = r"""
SELECT line_id,
       CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END
         AS customer_id,
       f[2] AS name, f[3] AS city, f[4] AS state, f[5] AS country,
       CASE WHEN regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS registration_date,
       coalesce(f[7] = 'True', false) AS is_active
FROM (SELECT line_id, string_split(line, ',') AS f FROM customer_csv_lines
      WHERE line <> 'customer_id,name,city,state,country,registration_date,is_active')
"""

CUSTOMER_LINES_PARSE_SQL = _POSITIONAL_SQL

CUSTOMERS_PER_CITY_SQL = f"SELECT city, count(*) AS customers FROM ({_POSITIONAL_SQL}) GROUP BY city"

ACTIVE_CUSTOMERS_PER_STATE_SQL = (
    f"SELECT state, count(*) AS active_customers FROM ({_POSITIONAL_SQL}) WHERE is_active "
    "GROUP BY state")

DISTINCT_ACTIVE_CITIES_SQL = f"SELECT DISTINCT city FROM ({_POSITIONAL_SQL}) WHERE is_active"

MATCHING_KEY_COUNT_SQL = """
SELECT count(*) AS matching_lines, count(DISTINCT split_part(line, ',', 1)) AS distinct_keys
FROM customer_csv_lines WHERE contains(line, 'Dunmoor')
"""

LARGEST_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line DESC, line_id) AS INTEGER) AS rank, line_id, line
FROM customer_csv_lines ORDER BY line DESC, line_id LIMIT 5
"""

_STRICT_SQL = r"""
SELECT line_id, file_name, line_number, line, f,
       len(f) = 7
       AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
       AND regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       AND try_strptime(f[6], '%Y-%m-%d') IS NOT NULL
       AND lower(f[7]) IN ('true', 'false') AS ok
FROM (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS f
      FROM customer_csv_lines
      WHERE line <> '' AND line <> 'customer_id,name,city,state,country,registration_date,is_active')
"""

CSV_DROPMALFORMED_READ_SQL = f"""
SELECT line_id, CAST(f[1] AS BIGINT) AS customer_id, f[2] AS name, f[3] AS city, f[4] AS state,
       f[5] AS country, CAST(strptime(f[6], '%Y-%m-%d') AS DATE) AS registration_date,
       lower(f[7]) = 'true' AS is_active
FROM ({_STRICT_SQL}) WHERE ok
"""

CSV_PERMISSIVE_READ_SQL = f"""
SELECT line_id,
       CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END
         AS customer_id,
       f[2] AS name, f[3] AS city, f[4] AS state, f[5] AS country,
       CASE WHEN regexp_matches(f[6], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) END AS registration_date,
       CASE WHEN lower(f[7]) = 'true' THEN true WHEN lower(f[7]) = 'false' THEN false END
         AS is_active,
       CASE WHEN NOT ok THEN line END AS corrupt_record
FROM ({_STRICT_SQL})
"""

CSV_FAILFAST_CHECK_SQL = f"""
WITH f AS (SELECT DISTINCT file_name FROM customer_csv_lines),
r AS (SELECT file_name, count(*) AS data_lines,
             min(CASE WHEN NOT ok THEN line_number END) AS first_bad_line
      FROM ({_STRICT_SQL}) GROUP BY file_name)
SELECT f.file_name, coalesce(r.data_lines, 0) AS data_lines, r.first_bad_line,
       r.first_bad_line IS NULL AS ok
FROM f LEFT JOIN r USING (file_name)
"""

CSV_FOLDER_LOAD_SQL = """
WITH firsts AS (SELECT file_name, min(line_number) AS first_line FROM customer_csv_lines
                GROUP BY file_name)
SELECT c.file_name, count(*) FILTER (WHERE c.line <> '' AND c.line_number > f.first_line) AS rows,
       true AS loaded
FROM customer_csv_lines c JOIN firsts f USING (file_name) GROUP BY c.file_name
"""
