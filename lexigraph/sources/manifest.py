"""Reading the headed text list of sources and URLs.

The list is read as lines, so every line keeps its physical line number
(``line_no``, the header being line 1) however Spark splits the file: rows
are ordered by (file, block start, position inside the block) and numbered
without moving them into one task.  A UTF-8 byte-order mark on the header and
CRLF line ends are accepted.  Fields are parsed with a declared schema; no
value is trimmed, case-folded or decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.ordering import with_positions

MANIFEST_FIELDS = "source string, url string"


def read_manifest_csv(spark: SparkSession, path: str, fields: str = MANIFEST_FIELDS) -> DataFrame:
    """Read a headed CSV list into ``line_no, source, url``."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    numbered = with_positions(lines, [F.col("_file"), F.col("_block"), F.col("_seq")], name="_pos", start=1)
    # Positions run across files; a header is each file's first line.
    first = numbered.groupBy("_file").agg(F.min("_pos").alias("_first"))
    numbered = numbered.join(F.broadcast(first), "_file")
    data = numbered.filter(F.col("_pos") > F.col("_first")).filter(F.col("value") != "")
    parsed = data.select(
        (F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        F.from_csv(F.col("value"), fields, {"mode": "PERMISSIVE"}).alias("r"),
    )
    return parsed.select("line_no", "r.*")
