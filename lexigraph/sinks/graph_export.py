"""The graph as CSV files that property-graph databases load in bulk.

``<path>/nodes`` holds one record per vertex: a numeric id, its name and its label.
``<path>/edges`` holds one per edge: the ids of its ends, its type, and the relation as a
property.  Headers follow the common convention of such loaders (``:ID``, ``:START_ID``).
Every value is quoted, so strings come back exactly: '' is no null, and outer spaces,
quotes, backslashes and line breaks stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.ordering import with_positions
from lexigraph.functions.spreading import spread
from lexigraph.session import cut_lineage
from lexigraph.sinks.files import CSV_OPTIONS, CSV_READ_NULL_MARKER

NODE_LABEL = "Entity"
EDGE_TYPE = "RELATION"
NODE_SCHEMA = "`id:ID` long, name string, `:LABEL` string"
EDGE_SCHEMA = "`:START_ID` long, `:END_ID` long, `:TYPE` string, relation string"
#: A file with line breaks inside values is read by one task, so files stay short.
FILE_RECORDS = 1_000_000


def _write(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS, quoteAll="true", emptyValue="", maxRecordsPerFile=FILE_RECORDS).csv(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue="", nullValue=CSV_READ_NULL_MARKER, maxCharsPerColumn="-1").csv(path)


def export_graph(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Write both files under ``path``, a new folder.

    Ids count from 0 in the order of the names.  ``vertices`` (column id) holds each name
    once, and both ends of every edge.
    """
    nodes = cut_lineage(with_positions(vertices.select("id"), [F.col("id")], name="node", start=0).select("node", "id"))
    _write(nodes.select(F.col("node").alias("id:ID"), F.col("id").alias("name"), F.lit(NODE_LABEL).alias(":LABEL")), f"{path}/nodes")
    for end, node, others in (("src", ":START_ID", ["relation", "dst"]), ("dst", ":END_ID", ["relation", ":START_ID"])):
        edges, found = spread(edges, nodes.select(F.col("id").alias(end), F.col("node").alias(node)), [end], [f"`{c}`" for c in others])
        edges = edges.join(found, [end, "salt"]).drop("salt")
    _write(edges.select(":START_ID", ":END_ID", F.lit(EDGE_TYPE).alias(":TYPE"), "relation"), f"{path}/edges")


def read_exported_edges(spark: SparkSession, path: str) -> DataFrame:
    """The edge file with the names that the node file gives its ends:
    ``start_id, end_id, src, relation, dst``."""
    nodes = _read(spark, f"{path}/nodes", NODE_SCHEMA).toDF("node", "name", "label")
    edges = _read(spark, f"{path}/edges", EDGE_SCHEMA).toDF("start_id", "end_id", "type", "relation")
    for node, end, others in (("start_id", "src", ["relation", "end_id"]), ("end_id", "dst", ["relation", "start_id"])):
        edges, found = spread(edges, nodes.select(F.col("node").alias(node), F.col("name").alias(end)), [node], others)
        edges = edges.join(found, [node, "salt"]).drop("salt")
    return edges.select("start_id", "end_id", "src", "relation", "dst")
