"""Fetch JSON over HTTP (or file URLs) for each row of a request table.

The requests are spread over tasks; each task fetches its rows' URLs and
returns the body, or a fallback body with ``fetched = false`` when a call
fails, so one bad endpoint never fails the job.  Spark may retry a task, so
only idempotent requests (GET) belong here.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "url string, http_status int, body string, fetched boolean"


def _fetch(url: str, timeout: float) -> tuple[int, str]:
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        status = getattr(resp, "status", None) or 200
        return int(status), resp.read().decode("utf-8", "replace")


def api_json_source(requests: DataFrame, url_col: str = "url", fallback: str = "{}",
                    timeout: float = 10.0) -> DataFrame:
    """One row per request: url, status, body (or ``fallback``) and ``fetched``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch[url_col]:
                try:
                    status, body = _fetch(url, timeout)
                    out.append((url, status, body, True))
                except Exception:
                    out.append((url, None, fallback, False))
            yield pd.DataFrame(out, columns=["url", "http_status", "body", "fetched"])
    return requests.select(url_col).mapInPandas(run, FETCH_SCHEMA)
