"""Fetch the bytes behind URLs inside tasks.

Each distinct URL is fetched once, in the task that holds it, with a
timeout, a size cap and an allow-list of schemes.  Failures become rows
with an ``error`` instead of failed tasks, so one bad URL never stops a job.
With the bytes landed (as in ``picture_files``) the fetch is a join instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.session import ship_package

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def fetch_one(url: str | None, timeout: float, max_bytes: int | None, schemes: tuple[str, ...]):
    """``(status, content_type, content, error)`` for one URL; never raises."""
    import urllib.error
    import urllib.parse
    import urllib.request

    if url is None:
        return None, None, None, "null_url"
    scheme = urllib.parse.urlsplit(url).scheme.lower()
    if scheme not in schemes:
        return None, None, None, "scheme_not_allowed"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read() if max_bytes is None else resp.read(max_bytes + 1)
            if max_bytes is not None and len(body) > max_bytes:
                return resp.status, resp.headers.get("Content-Type"), None, "too_large"
            return resp.status, resp.headers.get("Content-Type"), body, None
    except urllib.error.HTTPError as e:
        return e.code, e.headers.get("Content-Type") if e.headers else None, None, f"http_{e.code}"
    except Exception as e:
        return 0, None, None, type(e).__name__


def fetch_urls(urls: DataFrame, column: str = "url", timeout: float = 10.0, max_bytes: int | None = None,
               schemes: tuple[str, ...] = ("http", "https")) -> DataFrame:
    """One row per distinct URL with ``http_status, content_type, content, error``."""
    ship_package(urls.sparkSession)
    distinct = urls.select(F.col(column).alias("url")).distinct()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(u, *fetch_one(u, timeout, max_bytes, schemes)) for u in pdf["url"]]
            out = pd.DataFrame(rows, columns=["url", "http_status", "content_type", "content", "error"])
            yield out.astype({"http_status": "Int32"})

    return distinct.mapInPandas(fetch, FETCHED)
