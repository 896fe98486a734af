"""HTTP JSON fetches as a distributed operator.

A request table (one row per call: url, optional params map) is mapped with
``mapInPandas``: each task opens one session, issues one GET per row with a
timeout and returns status, body and error as columns, so a failed call is a
row, not a failed job.  The transport is injectable (a callable
``(url, params, timeout) -> (status, body, error)``); it must be importable
or picklable on the executors.  Responses are side effects: materialise the
result once (write it) rather than recomputing it, and bound concurrency
with the request table's partition count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, dict | None, float], tuple[int | None, str | None, str | None]]

RESPONSE_FIELDS = "http_status int, body string, error string"


def urllib_transport(url: str, params: dict | None, timeout: float):
    """GET with the standard library; HTTP errors keep their status and body."""
    import urllib.error
    import urllib.parse
    import urllib.request
    full = url + (("&" if "?" in url else "?") + urllib.parse.urlencode(params) if params else "")
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace"), None
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def http_json_fetch(requests: DataFrame, transport: Transport | None = None, timeout: float = 10.0,
                    url_col: str = "url", params_col: str | None = "params") -> DataFrame:
    """One GET per request row; adds http_status, body and error columns."""
    send = transport or urllib_transport
    out_schema = requests.schema.simpleString()[len("struct<"):-1] + ", " + RESPONSE_FIELDS
    has_params = params_col is not None and params_col in requests.columns

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = []
            for i in range(len(pdf)):
                params = pdf[params_col].iat[i] if has_params else None
                params = dict(params) if params is not None else None
                try:
                    results.append(send(pdf[url_col].iat[i], params, timeout))
                except Exception as err:
                    results.append((None, None, f"{type(err).__name__}: {err}"))
            out = pdf.copy()
            out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            yield out

    return requests.mapInPandas(fetch, out_schema)


def fetch_once(requests: DataFrame, transport: Transport | None = None, timeout: float = 10.0,
               url_col: str = "url", params_col: str | None = "params") -> DataFrame:
    """``http_json_fetch`` with the responses materialised in the shared
    checkpoint folder, so later actions, and task retries after a lost
    executor, reuse them instead of calling the service again."""
    from larder.session import cut_lineage
    return cut_lineage(http_json_fetch(requests, transport, timeout, url_col, params_col))


def keyed_requests(keys: DataFrame, url_template: str, key_col: str = "asset") -> DataFrame:
    """Fill ``{key}`` in a URL template for each key row (one request per key)."""
    return keys.withColumn("url", F.replace(F.lit(url_template), F.lit("{key}"), F.col(key_col)))


def with_fallback(responses: DataFrame, ok: "F.Column", default_body: dict) -> DataFrame:
    """Use a default payload where the call, its status or its parsing failed."""
    default = json.dumps(default_body)
    return (responses.withColumn("used_fallback", ~ok)
            .withColumn("body", F.when(ok, F.col("body")).otherwise(F.lit(default))))


def keyed_fetch(keys: DataFrame, url_template: str, transport: Transport | None = None,
                key_col: str = "asset", timeout: float = 10.0) -> DataFrame:
    """One request per key (``{key}`` filled into the template) and that key's
    USD price picked from the response: (key, http_status, error, usd)."""
    from larder.operators.prices import price_usd
    fetched = http_json_fetch(keyed_requests(keys, url_template, key_col), transport, timeout, params_col=None)
    return fetched.select(key_col, "http_status", "error",
                          price_usd(F.col("body"), F.col(key_col), F.col("http_status")).alias("usd"))
