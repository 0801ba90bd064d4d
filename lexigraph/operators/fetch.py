"""Fetching pages over the network, paced per host.

One request per routed line.  Hosts are dealt over a fixed number of tasks, and each task
keeps a clock for every host it has: it takes their lines in turn and waits only until the
next host may be asked again.  So many hosts are fetched side by side, each at its own
pace.  A host split into ``host_slots`` queues is fetched by up to that many tasks, each at
a fraction of the pace, so that a host with half of all lines still spreads out.  Status,
body, error and latency are stored per line; nothing is retried.  Store the result before
reuse: a second action or a task retry repeats the requests.
"""

from __future__ import annotations

import sys
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import url_host
from lexigraph.session import python_stage_partitions, ship_by_value

FETCH_SCHEMA = (
    "line_no bigint, fetch_url string, fetched_at timestamp, status int, content_type string, "
    "elapsed_ms int, html string, error string"
)


def urllib_fetcher(user_agent: str = "lexigraph/0.1"):
    """A fetcher over the standard library with TLS verification on.

    Returns ``f(url, timeout) -> (status, content_type, body, error)``.
    """

    def fetch(url: str, timeout: float):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", errors="replace")
                return resp.status, resp.headers.get("Content-Type"), body, None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
            return e.code, e.headers.get("Content-Type") if e.headers else None, body, str(e)
        except Exception as e:
            return None, None, None, f"{type(e).__name__}: {e}"

    return fetch


def page_fetch(seeds: DataFrame, fetcher=None, delay: float = 5.0, timeout: float = 15.0, host_slots: int = 1) -> DataFrame:
    """Fetch every seed's ``fetch_url``; one output row per line.

    Requests to one host start at least ``delay`` seconds after the last one ended."""
    fetch = fetcher or urllib_fetcher()
    ship_by_value(sys.modules[fetch.__module__])
    pause = delay * host_slots

    def run(batches):
        import datetime

        import pandas as pd

        free_at = {}
        for pdf in batches:
            out = []
            for line_no, url, host in zip(pdf["line_no"], pdf["fetch_url"], pdf["host"]):
                time.sleep(max(0.0, free_at.get(host, 0.0) - time.monotonic()))
                started = datetime.datetime.now(datetime.timezone.utc)
                t0 = time.monotonic()
                status, ctype, body, error = fetch(url, timeout)
                free_at[host] = time.monotonic() + pause
                out.append((line_no, url, started, status, ctype, int((time.monotonic() - t0) * 1000), body, error))
            yield pd.DataFrame(
                out,
                columns=["line_no", "fetch_url", "fetched_at", "status", "content_type", "elapsed_ms", "html", "error"],
            )

    queue = ["host", "slot"]
    slot = F.pmod(F.xxhash64("fetch_url"), F.lit(host_slots))
    queued = seeds.select("line_no", "fetch_url", F.coalesce(url_host("fetch_url"), F.lit("")).alias("host"), slot.alias("slot"))
    # A given number of partitions is one that adaptive execution leaves as it is.
    queued = queued.repartition(python_stage_partitions(seeds.sparkSession), *queue)
    turn = F.row_number().over(Window.partitionBy(*queue).orderBy("line_no", "fetch_url"))
    queued = queued.withColumn("turn", turn).sortWithinPartitions("turn", *queue)
    return queued.select("line_no", "fetch_url", "host").mapInPandas(run, FETCH_SCHEMA)
