"""Declared schemas and readers for the job's stored tables.

Reading with a declared schema (never inference) keeps column types stable
and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "url_manifest": "line_no bigint, source string, url string",
    "fetched_pages": (
        "fetch_id bigint, url string, fetched_at timestamp, status int, "
        "content_type string, elapsed_ms int, html string, error string"
    ),
    "model_answers": (
        "answer_id bigint, fetch_id bigint, model string, temperature double, "
        "answered_at timestamp, answer string, error string, "
        "finish_reason string, completion_tokens int"
    ),
    "pages": "page_id bigint, url string, html string",
    "kg_entities": "name string, loaded_at timestamp",
    "kg_relations": "src string, relation string, dst string, loaded_at timestamp",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str | None = None, schema: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, files in arrival order.

    With ``name`` only files named ``<name>*.parquet`` are read (for instance
    ``model_answers.parquet`` or ``model_answers-0001.parquet``), so a folder
    holding several tables can feed one stream per table.  A table stored as a
    folder of that name, as Spark writes it, is read from there.
    """
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if name is not None and _is_folder(spark, table := f"{folder.rstrip('/')}/{name}.parquet"):
        folder = table
    elif name is not None:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
