"""Weather lookups over HTTP, one request per place, spread over the cluster.

Places are split into ``partitions`` tasks; each task issues its requests in
turn, so ``partitions`` bounds how many requests run at once against the
service. Requests use metric units and a per-request timeout. A 4xx or 5xx
answer or a network error is recorded, not raised, with the API key removed
from the error text. The transport is a function argument, so a test or a
different client can stand in for the network.

Lookups have side effects on a remote service and a task may be retried,
so the result should be written once and read back, never recomputed.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.sources.payloads import mask_secrets

Transport = Callable[[str, dict, float], tuple[int | None, str | None, str | None]]

FETCHED = T.StructType([
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("city_name", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampNTZType(), True),
])


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET with query parameters; returns (status, body, error)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, body, f"{e.code} Error for url: {full}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e} url={full}"


def _fetcher(url: str, api_key: str, timeout: float, transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for lat, lon, name in zip(pdf["lat"], pdf["lon"], pdf["city_name"]):
                params = {"appid": api_key, "units": "metric", "lat": lat, "lon": lon}
                status, body, error = transport(url, params, timeout)
                ok = status is not None and 200 <= status < 400
                out.append({
                    "lat": lat, "lon": lon, "city_name": name,
                    "status": status, "body": body, "error": None if ok else error,
                    "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                })
            frame = pd.DataFrame(out, columns=FETCHED.fieldNames())
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return fetch


def _ship_by_value(fn) -> None:
    """Send this module's code (and a transport's) to executors with the task.

    Executors then need no installed copy of the package to run a lookup.
    """
    import sys

    from pyspark import cloudpickle

    for name in {__name__, getattr(fn, "__module__", None)}:
        module = sys.modules.get(name) if name else None
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def fetch_payloads(
    locations: DataFrame,
    url: str,
    api_key: str,
    transport: Transport | None = None,
    partitions: int = 8,
    timeout: float = 10.0,
) -> DataFrame:
    """One lookup per place: (lat, lon, city_name, status, body, error, fetched_at)."""
    transport = transport or urllib_transport
    _ship_by_value(transport)
    fetch = _fetcher(url, api_key, timeout, transport)
    fetched = locations.select("lat", "lon", "city_name").repartition(partitions).mapInPandas(fetch, FETCHED)
    return fetched.withColumn("error", mask_secrets(F.col("error")))
