"""Relations from articles that are too long for one call of the model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions import passages as passage_rules
from lexigraph.operators.answers import explode_relation_lines
from lexigraph.operators.graph import EDGE_KEY
from lexigraph.operators.triples import relation_lines_clean, triples_literal
from lexigraph.session import ship_by_value

#: Code points of text that one call may hold.
PASSAGE_CHARS = 12_000
PASSAGE_KEY = ["fetch_id", "passage"]


def cut_passages(documents: DataFrame, limit: int = PASSAGE_CHARS) -> DataFrame:
    """``fetch_id, passage, text``: each document's text in pieces that fit."""
    ship_by_value(passage_rules)
    return documents.select("fetch_id", "text").mapInPandas(passage_rules.passage_batches(limit), passage_rules.PASSAGE_SCHEMA)


def answered_passages(passages: DataFrame, ask: Callable[..., DataFrame], path: str) -> DataFrame:
    """Answers for all passages, stored at ``path``: ``fetch_id, passage, answer``.

    ``ask(passages, keys=...)`` is called only for those without a stored answer, so a
    rerun repeats no call that gave one."""
    stored = passages.sparkSession.read.schema("fetch_id long, passage long, answer string")
    # The first write makes the folder, so that the table can be read in any case.
    passages.sparkSession.createDataFrame([], "fetch_id long, passage long, answer string").write.mode("append").parquet(path)
    answered = stored.parquet(path).where("answer is not null").select(*PASSAGE_KEY)
    pending = passages.join(answered, PASSAGE_KEY, "left_anti")
    ask(pending, keys=PASSAGE_KEY).select(*PASSAGE_KEY, "answer").write.mode("append").parquet(path)
    return stored.parquet(path).where("answer is not null")


def passage_triples(answers: DataFrame) -> DataFrame:
    """The different triples of each document, with the number of ``passages`` whose answer
    states them and the first of these."""
    lines = relation_lines_clean(explode_relation_lines(answers, PASSAGE_KEY))
    stated = triples_literal(lines, PASSAGE_KEY).distinct()
    first = F.min("passage").cast("int").alias("first_passage")
    return stated.groupBy("fetch_id", *EDGE_KEY).agg(F.count("*").cast("int").alias("passages"), first)
