"""Writing and reading back the job's file outputs.

Outputs go to caller-given folders.  JSON Lines are written as UTF-8 with
non-ASCII characters unescaped; CSV values keep their leading and trailing
spaces and use doubled quotes, so a read with the same options gives the
values back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.ordering import with_positions

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_records_jsonl(records: DataFrame, path: str) -> None:
    """One JSON Lines output per source under ``path/source=<site>``.

    Wiki objects hold the entity, content and related entities; reference
    site objects the entity, title and article.  Only the sources present in
    ``records`` are replaced.
    """
    wiki = F.col("source") == "wiki"
    out = records.select(
        "source",
        "line_no",
        "entity",
        F.when(~wiki, F.col("title")).alias("title"),
        F.when(wiki, F.col("text")).alias("content"),
        F.when(~wiki, F.col("text")).alias("article"),
        F.when(wiki, F.col("related_entities")).alias("related_entities"),
    )
    # Each task keeps a file open for each source; else it would sort whole texts by source.
    conf = records.sparkSession.conf
    writers = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, "16")
    try:
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("encoding", "UTF-8")
            .partitionBy("source")
            .json(path)
        )
    finally:
        conf.set(OPEN_FILES, writers)


RECORD_JSON_SCHEMA = (
    "line_no bigint, entity string, title string, content string, article string, "
    "related_entities array<string>, source string"
)


def read_records_jsonl(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(RECORD_JSON_SCHEMA).json(path)
    return df.select(
        "source", "line_no", "entity", "title", F.coalesce("content", "article").alias("text"), "related_entities"
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV; rows are written in the DataFrame's order, part by part."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On read, a null is an unquoted empty field and '' a quoted one; Spark
# merges the two unless the null marker differs from the empty string.
CSV_READ_NULL_MARKER = "\u0000"


def read_csv_in_order(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed CSV output back with ``position``: its line order from 1."""
    df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", CSV_READ_NULL_MARKER)
        .csv(path)
    )
    tagged = df.select(
        "*",
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    ranked = with_positions(tagged, [F.col("_file"), F.col("_block"), F.col("_seq")])
    return ranked.drop("_file", "_block", "_seq")
