"""Jobs from the URL manifest and the stored crawl to extracted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.spreading import spread
from lexigraph.operators import crawl as C
from lexigraph.operators import extract as X
from lexigraph.operators import manifest as M
from lexigraph.operators.discovery import crawl_list, discover_urls
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks import files
from lexigraph.sources.tables import read_table


def _manifest(spark, base_dir):
    return read_table(spark, base_dir, "url_manifest")


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "fetched_pages")


def manifest_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manifest line as listed, read with the declared schema."""
    return _manifest(spark, base_dir).select("line_no", "source", "url")


def manifest_validate(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """A status for every manifest line; rejected lines are also written to
    ``rejects_path`` with their reason."""
    checked = cut_lineage(M.manifest_validate(_manifest(spark, base_dir)))
    rejected = checked.where("reason is not null").select("line_no", "reason")
    _manifest(spark, base_dir).join(rejected, "line_no").write.parquet(rejects_path or work_path(spark, "rejected_lines"))
    return checked


def seed_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.seed_entities(_manifest(spark, base_dir))


def manifest_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.manifest_preview(_manifest(spark, base_dir))


def crawl_replay(spark: SparkSession, base_dir: str, unusable_path: str | None = None) -> DataFrame:
    """Routed lines with their stored fetch; those without a usable one are also written
    to ``unusable_path`` with status and error."""
    X.unusable_lines(_manifest(spark, base_dir), _pages(spark, base_dir)).write.parquet(unusable_path or work_path(spark, "unusable_lines"))
    replay = C.crawl_replay(M.seed_entities(_manifest(spark, base_dir)), _pages(spark, base_dir))
    return replay.drop("url")


def latest_page_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_page_per_url(_pages(spark, base_dir))


def resume_pending_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.resume_pending_fetches(M.seed_entities(_manifest(spark, base_dir)), _pages(spark, base_dir))


def discover_new_urls(spark: SparkSession, base_dir: str, list_path: str | None = None) -> DataFrame:
    """Addresses that stored pages link to but that are neither stored nor listed.

    They are also written to ``list_path`` as a headed CSV list (source, url) for the
    next crawl."""
    manifest = _manifest(spark, base_dir)
    found = cut_lineage(discover_urls(manifest, _pages(spark, base_dir), read_table(spark, base_dir, "pages")))
    files.write_csv(crawl_list(found, manifest), list_path or work_path(spark, "new_urls"))
    return found


def fetch_health_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fetch_health_by_host(_pages(spark, base_dir))


def wiki_paragraph_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.wiki_paragraph_content(_pages(spark, base_dir))


def page_list_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.page_list_texts(_pages(spark, base_dir))


def wiki_related_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.wiki_related_entities(_pages(spark, base_dir))


def page_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.page_titles(_pages(spark, base_dir))


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.article_texts(_pages(spark, base_dir))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per routed manifest line with a usable stored fetch."""
    return X.crawl_to_records(_manifest(spark, base_dir), _pages(spark, base_dir))


def run_crawl_to_records(manifest: DataFrame, fetched_pages: DataFrame, out_dir: str) -> dict:
    """Route, replay, extract and write.

    Writes the records as JSON Lines per source (``out_dir/records``), the
    routed lines set aside because their fetch is not usable, with status and
    error (``out_dir/unusable``), and the wiki content-length report
    (``out_dir/wiki_stats``).  The replay and the texts of the pages are each
    stored once, so the crawl log is scanned once and pages are parsed once for
    all outputs.  A page that many lines list is stored once, not for each line.

    ``documents`` holds one record for each page and site, that of its first line.
    """
    spark = manifest.sparkSession
    replay = cut_lineage(C.crawl_replay(M.seed_entities(manifest), fetched_pages, with_html=False))
    usable = replay.filter(F.col("usable"))
    texts = files.write_table(X.site_texts(C.bodies(fetched_pages, usable)), work_path(spark, "site_texts"))
    # Dealt out, because each line of a page that very many lines list gets its whole text.
    lines, dealt = spread(usable, texts, ["fetch_id"], ["line_no"])
    recs = X.site_records(lines, dealt, ["fetch_id", "salt"]).select(*X.RECORD_COLUMNS)
    first = usable.groupBy("fetch_id", "source").agg(F.min("line_no").alias("line_no"))
    files.write_records_jsonl(recs, f"{out_dir}/records")
    replay.filter(~F.col("usable")).select(
        "line_no", "source", "entity", "fetch_url", "fetch_id", "status", "error"
    ).write.mode("overwrite").parquet(f"{out_dir}/unusable")
    X.wiki_content_length_stats(recs).write.mode("overwrite").parquet(f"{out_dir}/wiki_stats")
    return {
        "records": recs,
        "documents": X.site_records(first, texts),
        "lines": usable,
        "unusable": spark.read.parquet(f"{out_dir}/unusable"),
        "wiki_stats": spark.read.parquet(f"{out_dir}/wiki_stats"),
    }


def crawl_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full crawl-to-records job; returns one record per usable line."""
    out = work_path(spark, "crawl_to_records")
    return run_crawl_to_records(_manifest(spark, base_dir), _pages(spark, base_dir), out)["records"]


def records_jsonl_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records as JSON Lines per source and read them back."""
    out = work_path(spark, "records_jsonl")
    files.write_records_jsonl(records(spark, base_dir), out)
    return files.read_records_jsonl(spark, out)


def document_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.crawled_documents(_manifest(spark, base_dir), _pages(spark, base_dir))


def wiki_content_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.wiki_content_length_stats(records(spark, base_dir))


def approx_content_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.content_length_quantiles(records(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

ROUTED_LINES_CTE = """routed AS (
  SELECT line_no, source, url,
    url_decode(replace(regexp_replace(
      trim(CASE WHEN source = 'investopedia' THEN replace(string_split(url, '/')[-1], '.asp', '')
                ELSE string_split(url, '/')[-1] END,
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' ||
           chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) ||
           chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) ||
           chr(8239) || chr(8287) || chr(12288)),
      '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]$|$)', '%25\\1', 'g'), '+', '%2B')) AS entity,
    trim(replace(url, '&apos;', '%27'),
         chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' ||
         chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) ||
         chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) ||
         chr(8239) || chr(8287) || chr(12288)) AS fetch_url
  FROM url_manifest WHERE source IN ('wiki', 'investopedia') AND url IS NOT NULL)"""

MANIFEST_READ_SQL = "SELECT line_no, source, url FROM url_manifest"

MANIFEST_VALIDATE_SQL = """WITH c AS (
  SELECT line_no, source, url,
    CASE WHEN source IS NULL THEN 'null_source' WHEN url IS NULL THEN 'null_url'
         WHEN source NOT IN ('wiki', 'investopedia') THEN 'unknown_source' END AS reason
  FROM url_manifest)
SELECT line_no, CASE WHEN reason IS NULL THEN source ELSE 'rejected' END AS status, reason,
  CASE WHEN reason IS NULL THEN (SELECT min(d.line_no) FROM c d WHERE d.reason IS NULL AND d.source = c.source
                                 AND d.url = c.url AND d.line_no < c.line_no) END AS duplicate_of
FROM c"""

SEED_ENTITIES_SQL = f"""WITH {ROUTED_LINES_CTE}
SELECT line_no, source, url, entity, fetch_url FROM routed"""

MANIFEST_PREVIEW_SQL = f"""WITH {ROUTED_LINES_CTE}
SELECT source, line_no, url, entity, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_no) AS rank FROM routed) WHERE rank <= 5"""

DISTINCT_FETCHES_CTE = """f AS (SELECT DISTINCT * FROM fetched_pages)"""

CRAWL_REPLAY_SQL = f"""WITH {ROUTED_LINES_CTE}, {DISTINCT_FETCHES_CTE},
ranked AS (SELECT r.line_no, f.*, (f.status = 200 AND f.html IS NOT NULL) AS ok,
  row_number() OVER (PARTITION BY r.line_no ORDER BY coalesce(f.status = 200 AND f.html IS NOT NULL, false) DESC,
                     f.fetched_at DESC, f.fetch_id DESC) AS rk
  FROM routed r JOIN f ON f.url = r.fetch_url)
SELECT r.line_no, r.source, r.entity, r.fetch_url, k.fetch_id, k.fetched_at, k.status, k.html, k.error,
  coalesce(k.ok, false) AS usable
FROM routed r LEFT JOIN (SELECT * FROM ranked WHERE rk = 1) k USING (line_no)"""

LATEST_PAGE_PER_URL_SQL = f"""WITH {DISTINCT_FETCHES_CTE},
u AS (SELECT url, count(*) AS attempts, count(*) FILTER (WHERE NOT coalesce(status = 200 AND html IS NOT NULL, false)) AS failures
      FROM f GROUP BY url),
ok AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk
       FROM f WHERE status = 200 AND html IS NOT NULL)
SELECT ok.url, fetch_id, fetched_at, html, attempts, failures FROM ok JOIN u USING (url) WHERE rk = 1"""

RESUME_PENDING_FETCHES_SQL = f"""WITH {ROUTED_LINES_CTE}, {DISTINCT_FETCHES_CTE},
last AS (SELECT url, status, error FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rk FROM f) WHERE rk = 1),
cnt AS (SELECT url, count(*) AS attempts, bool_or(coalesce(status = 200 AND html IS NOT NULL, false)) AS has_ok
        FROM f GROUP BY url)
SELECT r.line_no, r.source, r.url, r.fetch_url, coalesce(c.attempts, 0) AS attempts,
  l.status AS last_status, l.error AS last_error
FROM routed r LEFT JOIN cnt c ON c.url = r.fetch_url LEFT JOIN last l ON l.url = r.fetch_url
WHERE NOT coalesce(c.has_ok, false)"""

FETCH_HEALTH_BY_HOST_SQL = f"""WITH {DISTINCT_FETCHES_CTE},
h AS (SELECT CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host,
        status, html, elapsed_ms FROM f)
SELECT host, count(*) AS attempts, count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS usable,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE status IS NULL) AS no_response,
  CAST(quantile_disc(elapsed_ms, 0.5) AS INTEGER) AS median_elapsed_ms
FROM h GROUP BY host"""
