"""Calling out to a weather provider, spread over the cluster.

The only Python on executors in the ingest path: a user's function (or an
HTTP transport) is applied to a partitioned table of locations with
``mapInPandas``.  Every call yields exactly one row, a record or a failure
with its reason, so one bad location or a timeout never stops the rest.
Results should be stored before they are used twice: calling a service is a
side effect, and recomputing a lost partition would call it again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Provider = Callable[[str], tuple[str, dict]]
Transport = Callable[[str], tuple[int | None, str | None]]


def apply_provider(
    locations: DataFrame,
    provider: Provider,
    record_schema: T.StructType,
    location_col: str = "location",
    partitions: int | None = None,
) -> DataFrame:
    """``(location, key, <record fields>..., error)`` for each location row:
    ``provider(location)`` returns ``(key, record)`` with ``record`` a dict of
    the schema's fields, or raises; a raise becomes ``error``."""
    fields = record_schema.fieldNames()
    out_schema = T.StructType(
        [T.StructField(location_col, T.StringType()), T.StructField("key", T.StringType())]
        + list(record_schema.fields)
        + [T.StructField("error", T.StringType())]
    )
    columns = out_schema.fieldNames()

    def run(batches):
        for pdf in batches:
            rows = []
            for loc in pdf[location_col]:
                try:
                    key, record = provider(loc)
                    rows.append([loc, key] + [record.get(f) for f in fields] + [None])
                except Exception as exc:  # every failure becomes a row
                    rows.append([loc, None] + [None] * len(fields) + [f"{type(exc).__name__}: {exc}"])
            yield pd.DataFrame(rows, columns=columns)

    src = locations.select(location_col)
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, out_schema)


RESPONSE_SCHEMA = T.StructType([
    T.StructField("requested_location", T.StringType()),
    T.StructField("request_ms", T.LongType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def fetch(requests: DataFrame, transport: Transport, partitions: int | None = None) -> DataFrame:
    """One stored response per request row ``(requested_location,
    request_ms)``: HTTP status and body, or both null when the transport
    failed, and the time the answer came."""
    columns = RESPONSE_SCHEMA.fieldNames()

    def run(batches):
        for pdf in batches:
            rows = []
            for loc, req in zip(pdf["requested_location"], pdf["request_ms"]):
                try:
                    status, body = transport(loc)
                except Exception:  # a transport error is a response without status
                    status, body = None, None
                rows.append([loc, int(req), int(time.time() * 1000), status, body])
            yield pd.DataFrame(rows, columns=columns).astype({"status": "Int32"})

    src = requests.select("requested_location", "request_ms")
    if partitions:
        src = src.repartition(partitions)
    return src.mapInPandas(run, RESPONSE_SCHEMA)


def http_transport(url: str, app_id: str, timeout_s: float = 60.0, units: str = "metric") -> Transport:
    """A transport querying a weather service by place name with
    ``q=<name>&units=<units>&appid=<app_id>``; non-2xx answers keep their
    status and body, network errors raise (and become failures)."""
    def call(location: str):
        query = urllib.parse.urlencode({"q": location, "units": units, "appid": app_id})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
    return call
