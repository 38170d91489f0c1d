"""File sinks: CSV and Parquet.

Writes go to folders on a shared file system.  Spark commits each task's
output through its output committer, so a task retried after a lost
executor leaves no partial files in the final folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def csv_write(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",",
              header: bool = True) -> None:
    """CSV with a header, one file per partition; fail if present, or overwrite."""
    df.write.mode(mode).options(header=header, sep=sep).csv(path)


def csv_write_single(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                     header: bool = True) -> None:
    """Exactly one CSV file in ``path``; for small results only, since one
    task writes every row."""
    df.coalesce(1).write.mode(mode).options(header=header, sep=sep).csv(path)


def parquet_write(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, **options) -> None:
    """Parquet folder, optionally one sub-folder per partition value.

    With ``partition_by``, rows are first grouped by the partition columns so
    that each task writes few files.
    """
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def json_lines_write(df: DataFrame, path: str, mode: str = "append", **options) -> None:
    """One JSON document per row (JSON Lines files)."""
    df.write.mode(mode).options(**options).json(path)
