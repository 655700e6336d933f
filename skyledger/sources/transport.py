"""Transports that answer API requests: recorded replies or live HTTP.

A transport turns a table of requests into a table of attempts (one row per
HTTP attempt: run_id, location_id, requested_at, status, error, body). The
fetch operators only see that table, so tests and replays need no network.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = (
    "response_id bigint, run_id bigint, location_id bigint, requested_at timestamp, "
    "status int, error string, body string"
)


class Transport(Protocol):
    """Answers a table of requests with a table of attempts (ATTEMPT_SCHEMA)."""

    def fetch(self, requests: DataFrame) -> DataFrame: ...


class RecordedTransport:
    """Replays recorded attempts (e.g. the ``responses`` table) for the requests."""

    def __init__(self, attempts: DataFrame):
        self.attempts = attempts

    def fetch(self, requests: DataFrame) -> DataFrame:
        keys = ["run_id", "location_id"]
        return self.attempts.join(requests.select(*keys).distinct(), keys, "left_semi")


def urllib_opener(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url``; returns (status, error, body). Timeouts give a NULL status."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, None, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        text = e.read().decode("utf-8", "replace") or None
        return e.code, f"{e.code} Error: {e.reason}", text
    except Exception as e:  # timeouts and connection errors have no status
        return None, str(e), None


class HttpTransport:
    """Fetches live over HTTP from executors, a bounded number of calls per task.

    Requests are spread over ``partitions`` tasks, which caps the number of
    concurrent calls against the API. Each request is tried up to
    ``retries + 1`` times until a 200; every attempt becomes one row.
    ``opener(url, timeout) -> (status, error, body)`` performs one call and
    can be replaced, e.g. by a fake in tests.
    """

    def __init__(self, base_url: str, partitions: int = 4, timeout: float = 30.0, retries: int = 2,
                 opener=urllib_opener):
        self.base_url = base_url
        self.partitions = partitions
        self.timeout = timeout
        self.retries = retries
        self.opener = opener

    def fetch(self, requests: DataFrame) -> DataFrame:
        base, timeout, retries, opener = self.base_url, self.timeout, self.retries, self.opener

        def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            import datetime as dt
            import urllib.parse

            for pdf in batches:
                rows = []
                for r in pdf.itertuples(index=False):
                    query = urllib.parse.urlencode(
                        {
                            "latitude": r.latitude,
                            "longitude": r.longitude,
                            "start_date": str(r.start_date),
                            "end_date": str(r.end_date),
                            "hourly": r.hourly,
                            "timezone": r.timezone,
                        }
                    )
                    for _ in range(retries + 1):
                        at = dt.datetime.now(dt.timezone.utc)
                        status, error, body = opener(f"{base}?{query}", timeout)
                        rows.append((r.run_id, r.location_id, at, status, error, body))
                        if status == 200:
                            break
                yield pd.DataFrame(
                    rows, columns=["run_id", "location_id", "requested_at", "status", "error", "body"]
                )

        schema = "run_id bigint, location_id bigint, requested_at timestamp, status int, error string, body string"
        out = requests.repartition(self.partitions).mapInPandas(call, schema)
        return out.withColumn("response_id", F.monotonically_increasing_id()).select(
            *[c.split(" ")[0] for c in ATTEMPT_SCHEMA.split(", ")]
        )
