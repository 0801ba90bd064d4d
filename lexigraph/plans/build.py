"""The whole build in one call: manifest and stored crawl to records, a
deterministic stand-in model, triples, the graph store and topic reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.spreading import spread
from lexigraph.functions.text import py_strip
from lexigraph.operators import crawl as C
from lexigraph.operators import extract as X
from lexigraph.operators import inference as I
from lexigraph.operators import triples as T
from lexigraph.operators.answers import current_answers, explode_relation_lines
from lexigraph.operators.fetch import page_fetch
from lexigraph.operators.manifest import seed_entities
from lexigraph.operators.topics import cluster_report
from lexigraph.plans.graph import load_triples_into_store
from lexigraph.plans.records import run_crawl_to_records
from lexigraph.plans.topics import fit_topics, write_cluster_csvs
from lexigraph.session import cut_lineage, work_path
from lexigraph.sinks.files import write_records_jsonl
from lexigraph.sinks.graph_store import path_exists
from lexigraph.sources.manifest import read_manifest_csv
from lexigraph.sources.tables import read_table


def build_graph(manifest: DataFrame, fetched_pages: DataFrame, entities: DataFrame, relations: DataFrame,
                out_dir: str, topics: int = 10) -> DataFrame:
    """Run every stage and return the merged edge set with ``is_new``.

    Outputs under ``out_dir``: ``records`` (JSON Lines per source), the set
    aside lines, ``answers`` (a stand-in answer for each page and site, stored
    before parsing), ``rejects`` (quarantined relation lines), ``graph`` (the
    store: vertices, then edges) and ``topics`` (keyword and assignment CSVs).
    Running it twice gives the same edges and adds nothing to the store.
    """
    spark = manifest.sparkSession
    crawled = run_crawl_to_records(manifest, fetched_pages, out_dir)
    # Records of one page and site have the same text: the first of them is asked about and
    # parsed for all.
    document = ["fetch_id", "source"]
    I.standin_answers(crawled["documents"], keys=("line_no", *document)).write.mode("overwrite").parquet(f"{out_dir}/answers")
    stored = spark.read.parquet(f"{out_dir}/answers").withColumnRenamed("line_no", "first_line")
    parsed = cut_lineage(T.parse_lines(explode_relation_lines(stored, ["first_line", *document])))
    stated = parsed.filter(F.col("reason").isNull())
    store = load_triples_into_store(spark, stated, entities, relations, f"{out_dir}/graph")

    # Rejects and topics count a relation line once for each record (manifest line).
    records = crawled["lines"].select(F.col("line_no").alias("record_line"), *document)

    def for_each_record(lines: DataFrame) -> DataFrame:
        dealt, lines = spread(records, lines, document, ["record_line"])
        return dealt.join(lines, [*document, "salt"])

    rejected = parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != "empty"))
    for_each_record(rejected).select("record_line", "fetch_id", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    texts = stated.join(records.groupBy(document).agg(F.count("*").alias("records")), document)
    keys = ["first_line", "line_no", *document, "records"]
    fit = fit_topics(cut_lineage(texts.select(*keys, T.triple_text().alias("relations"))), topics, keys=keys, copies="records")
    assigned = for_each_record(fit["assigned"])
    write_cluster_csvs(fit["keywords"], cluster_report(assigned, ["record_line", "line_no"]), f"{out_dir}/topics")
    before = relations.select("src", "relation", "dst", F.lit(False).alias("is_new"))
    out = store.edges().join(before, ["src", "relation", "dst"], "left")
    return out.select("src", "relation", "dst", F.coalesce("is_new", F.lit(True)).alias("is_new"))


def run_full_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point: the whole build from the stored tables in ``base_dir``."""
    return build_graph(
        read_table(spark, base_dir, "url_manifest"),
        read_table(spark, base_dir, "fetched_pages"),
        read_table(spark, base_dir, "kg_entities"),
        read_table(spark, base_dir, "kg_relations"),
        out_dir or work_path(spark, "full_build"),
    )


PAGE_COLUMNS = ["fetch_id", "url", "fetched_at", "status", "content_type", "elapsed_ms", "html", "error"]
ANSWER_COLUMNS = ["answer_id", "fetch_id", "model", "answered_at", "answer", "error"]


def _with_log(stored: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Rows stored before and those that earlier runs logged."""
    stored = stored.select(*columns)
    if not path_exists(stored.sparkSession, path):
        return stored
    return stored.unionByName(stored.sparkSession.read.schema(stored.schema).parquet(path))


def build_from_list(list_path: str, out_dir: str, pages: DataFrame, answers: DataFrame, entities: DataFrame, relations: DataFrame,
                    ask: Callable[[DataFrame], DataFrame], model: str, fetcher: Callable | None = None, delay: float = 5.0) -> DataFrame:
    """Build the graph from a headed CSV list of sources and urls.

    Every outside call is logged under ``out_dir`` before its result is used, so a rerun
    with the same folder fetches only urls without a usable page and asks only about
    documents without an answer.  ``pages``, ``answers``, ``entities`` and ``relations`` are
    what was stored before.

    ``fetcher(url, timeout)`` returns status, content type, body and error; see
    ``page_fetch`` for the pace.  ``ask(documents)`` takes ``fetch_id, text`` and returns
    ``fetch_id, answer`` and, if calls can fail, ``error``; for a chat model pass
    ``lambda docs: complete(prompt_messages(docs), backend)``.

    Outputs: ``pages``, ``answers``, ``records`` (JSON Lines per source), ``graph`` and
    ``topics``.  Returns one row per distinct fetch_url: whether it was requested, is
    usable now, was asked about, and the triples in its current answer.
    """
    spark = pages.sparkSession
    listed = read_manifest_csv(spark, list_path).where(py_strip("url") != "")
    seeds = cut_lineage(seed_entities(listed))
    page_log, answer_log = f"{out_dir}/pages", f"{out_dir}/answers"

    pending = C.resume_pending_fetches(seeds, _with_log(pages, page_log, PAGE_COLUMNS))
    pending = cut_lineage(pending.groupBy("fetch_url").agg(F.min("line_no").alias("line_no")))
    fetched = page_fetch(pending, fetcher, delay).withColumn("fetch_id", F.xxhash64("fetch_url", "fetched_at"))
    fetched.withColumnRenamed("fetch_url", "url").select(*PAGE_COLUMNS).write.mode("append").parquet(page_log)

    known_pages = _with_log(pages, page_log, PAGE_COLUMNS)
    replay = cut_lineage(C.crawl_replay(seeds, known_pages, with_html=False))
    records = cut_lineage(X.records_from_replay(replay, known_pages).select(*X.RECORD_COLUMNS))
    write_records_jsonl(records, f"{out_dir}/records")

    answered = current_answers(_with_log(answers, answer_log, ANSWER_COLUMNS))
    documents = X.document_corpus(records).select("fetch_id", "text")
    to_ask = cut_lineage(documents.join(answered, "fetch_id", "left_anti"))
    replies = ask(to_ask)
    error = F.col("error") if "error" in replies.columns else F.lit(None).cast("string")
    replies = replies.select("fetch_id", "answer", error.alias("error"), F.lit(model).alias("model"), F.current_timestamp().alias("answered_at"))
    replies = replies.withColumn("answer_id", F.xxhash64("fetch_id", "answered_at"))
    replies.select(*ANSWER_COLUMNS).write.mode("append").parquet(answer_log)

    triples = cut_lineage(T.answers_to_triples(_with_log(answers, answer_log, ANSWER_COLUMNS)))
    load_triples_into_store(spark, triples, entities, relations, f"{out_dir}/graph")
    texts = cut_lineage(T.triple_texts(triples))
    fit = fit_topics(texts)
    write_cluster_csvs(fit["keywords"], cluster_report(fit["assigned"]), f"{out_dir}/topics")

    counts = triples.groupBy("fetch_id").agg(F.count("*").cast("int").alias("triples"))
    urls = replay.select("fetch_url", "fetch_id", "usable").distinct()
    out = urls.join(pending.select("fetch_url", F.lit(True).alias("requested")), "fetch_url", "left")
    out = out.join(to_ask.select("fetch_id", F.lit(True).alias("asked")), "fetch_id", "left")
    out = out.join(counts, "fetch_id", "left")
    no = F.lit(False)
    return out.select(
        "fetch_url", F.coalesce("requested", no).alias("requested"), "usable", F.coalesce("asked", no).alias("asked"),
        F.when(F.col("usable"), F.coalesce("triples", F.lit(0))).otherwise(0).alias("triples"),
    )
