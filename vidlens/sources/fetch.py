"""Fetching paged API responses as a Spark job.

A table of seeds (channel ids, playlist ids, comma-joined video ids) is
spread over partitions; each task walks its seeds' pages one request at a
time and lands one row per request in the responses schema. Parallelism is
the number of partitions, which bounds concurrent requests against the API
quota; within one seed requests are serial because each page needs the
previous page's token.

Paging kinds: ``none`` (one request), ``token`` (next-page token in the
body), ``offset`` (offset and limit parameters), ``next_url`` (the body
carries the next page's URL) and ``page_number`` (1-based page parameter).
A seed stops at the item cap, at its last page, or at its first failed
request, which is landed with its status so later stages can see it.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vidlens.schemas import RESPONSES

Transport = Callable[[str, dict], tuple[int, str | None]]


@dataclass(frozen=True)
class Paging:
    """How an endpoint pages and where its items and continuation live."""

    kind: str = "none"
    items_key: str = "items"
    token_key: str = "nextPageToken"
    token_param: str = "pageToken"
    size_param: str = "maxResults"
    offset_param: str = "offset"
    page_param: str = "page"
    next_key: str = "next"
    url_param: str = "url"

    def __post_init__(self):
        if self.kind not in ("none", "token", "offset", "next_url", "page_number"):
            raise ValueError(f"unknown paging kind: {self.kind}")


class HttpTransport:
    """GET ``base_url/endpoint?params`` and return (status, body text).

    The API key is added to the request only; it never appears in landed
    rows or error text.
    """

    def __init__(self, base_url: str, api_key: str | None = None, key_param: str = "key",
                 timeout: float = 30.0):
        self.base_url, self.api_key, self.key_param, self.timeout = base_url.rstrip("/"), api_key, key_param, timeout

    def __call__(self, endpoint: str, params: dict) -> tuple[int, str | None]:
        params = dict(params)
        url = params.pop("url", None) or f"{self.base_url}/{endpoint}"
        if self.api_key:
            params[self.key_param] = self.api_key
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        full = f"{url}{'&' if '?' in url else '?'}{query}" if query else url
        try:
            with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


def _request(transport: Transport, endpoint: str, params: dict, attempts: int,
             wait: float) -> tuple[int | None, str | None, int, str | None]:
    status, body, error = None, None, None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(endpoint, params)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:
            status, body, error = None, None, type(exc).__name__
        if status == 200:
            return status, body, attempt, None
        if attempt < attempts:
            time.sleep(wait)
    return status, body, attempts, error


def _walk(seed: str, fixed: dict, transport: Transport, endpoint: str, paging: Paging,
          max_items: int | None, page_size: int, attempts: int, wait: float,
          pause: float = 0.0, seed_param: str = "seed") -> Iterator[dict]:
    got, page_no, cont, seen = 0, 1, None, []
    while True:
        if pause and page_no > 1:
            time.sleep(pause)
        params = {**fixed, seed_param: seed}
        if paging.kind != "none":
            size = page_size if max_items is None else min(page_size, max_items - got)
            params[paging.size_param] = size
        if paging.kind == "token" and cont:
            params[paging.token_param] = cont
        elif paging.kind == "offset":
            params[paging.offset_param] = got
        elif paging.kind == "page_number":
            params[paging.page_param] = page_no
        elif paging.kind == "next_url" and cont:
            params[paging.url_param] = cont
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status, body, used, error = _request(transport, endpoint, params, attempts, wait)
        try:
            doc = json.loads(body) if body and status == 200 else {}
        except ValueError:
            doc = {}
        items = doc.get(paging.items_key) if isinstance(doc, dict) else None
        # Where pages are only counted, the end shows as a shorter or an empty page, or as the same one again and again.
        counted = status == 200 and page_no > 1 and paging.kind in ("offset", "page_number")
        if counted and (not items or seen[-2:] == [items, items]):
            return
        yield {"endpoint": endpoint, "seed": seed, "page_no": page_no, "fetched_at": fetched_at,
               "status": status, "attempts": used, "error": error, "body": body}
        if status != 200 or paging.kind == "none" or not isinstance(items, list) or not items:
            return
        if counted and len(items) < len(seen[0]):
            return
        got, seen = got + len(items), [*seen[:1], *seen[-1:], items]
        if max_items is not None and got >= max_items:
            return
        if paging.kind == "token":
            cont = doc.get(paging.token_key)
            if not cont:
                return
        elif paging.kind == "next_url":
            cont = doc.get(paging.next_key)
            if not cont:
                return
        page_no += 1


def fetch_pages(seeds: DataFrame, transport: Transport, endpoint: str, paging: Paging = Paging(),
                max_items: int | None = 400, page_size: int = 50, attempts: int = 3,
                wait: float = 5.0, seed_col: str = "seed", partitions: int | None = None,
                pause: float = 0.0, seed_param: str | None = None) -> DataFrame:
    """Expand a table of seeds into landed responses, one row per request.

    Columns of ``seeds`` other than ``seed_col`` are sent as fixed request
    parameters and carried, as text, onto every row landed for that seed. The seed
    itself is sent as ``seed_param``, by default the name of its column.
    ``wait`` is the delay between attempts of one request; ``pause`` is the
    delay between consecutive requests of a task, which with ``partitions``
    bounds the request rate against the API quota.
    Filter seeds before this step: predicates do not push through a Python map.
    """
    # Ship this module's code with the task, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    extra = [c for c in seeds.columns if c != seed_col]
    src = seeds.select(seed_col, *extra)
    if partitions:
        src = src.repartition(partitions, seed_col)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for i, rec in enumerate(pdf.to_dict("records")):
                if pause and i:
                    time.sleep(pause)
                fixed = {c: (None if pd.isna(rec[c]) else str(rec[c])) for c in extra}
                for landed in _walk(str(rec[seed_col]), fixed, transport, endpoint, paging,
                                    max_items, page_size, attempts, wait, pause, seed_param or seed_col):
                    rows.append({**landed, **fixed})
            out = pd.DataFrame(rows, columns=[*out_schema.fieldNames()])
            yield out.astype({"page_no": "Int32", "status": "Int32", "attempts": "Int32"})

    out_schema = T.StructType(RESPONSES.fields + [T.StructField(c, T.StringType()) for c in extra])
    return src.mapInPandas(run, out_schema)
