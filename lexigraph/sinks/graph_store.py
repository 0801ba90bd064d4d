"""A knowledge-graph store kept as two Parquet tables.

``<path>/vertices(name, loaded_at)`` and ``<path>/edges(src, relation, dst,
loaded_at)``.  A load adds only the vertices and edges the store lacks (one
distinct and one anti-join per table), so repeating a load changes nothing
and splitting or reordering batches gives the same store; nothing is deleted.
Vertices are appended before edges, so a failure never leaves an edge whose
end is not a vertex, and a rerun completes the load.  One writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERTEX_SCHEMA = "name string, loaded_at timestamp"
EDGE_SCHEMA = "src string, relation string, dst string, loaded_at timestamp"
EDGE_KEY = ["src", "relation", "dst"]
#: Marks a table that was created in full; readers skip names that begin with '_'.
CREATED = "_CREATED"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class GraphStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.vertices_path = f"{self.path}/vertices"
        self.edges_path = f"{self.path}/edges"

    def exists(self) -> bool:
        return self._finished(self.vertices_path) and self._finished(self.edges_path)

    def _finished(self, path: str) -> bool:
        """Whether the table was created in full: it then has our mark.

        Stores from before that mark have Spark's, which clusters may switch off."""
        return any(path_exists(self.spark, f"{path}/{mark}") for mark in (CREATED, "_SUCCESS"))

    def _create(self, rows: DataFrame, path: str) -> None:
        """Write a table anew and mark it; what a stopped attempt has left is replaced."""
        rows.write.mode("overwrite").parquet(path)
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{CREATED}")
        mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()

    def initialize(self, entities: DataFrame, relations: DataFrame) -> "GraphStore":
        """Create the tables from an existing graph; one that is complete stays."""
        if not self._finished(self.vertices_path):
            self._create(entities.select("name", "loaded_at"), self.vertices_path)
        if not self._finished(self.edges_path):
            self._create(relations.select(*EDGE_KEY, "loaded_at"), self.edges_path)
        return self

    def vertices(self) -> DataFrame:
        return self.spark.read.schema(VERTEX_SCHEMA).parquet(self.vertices_path)

    def edges(self) -> DataFrame:
        return self.spark.read.schema(EDGE_SCHEMA).parquet(self.edges_path)

    def missing_vertices(self, triples: DataFrame) -> DataFrame:
        names = triples.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
        return names.join(self.vertices().select("name"), "name", "left_anti")

    def missing_edges(self, triples: DataFrame) -> DataFrame:
        return triples.select(*EDGE_KEY).distinct().join(self.edges().select(*EDGE_KEY), EDGE_KEY, "left_anti")

    def upsert(self, triples: DataFrame, loaded_at=None) -> None:
        """Merge the triples' vertices, then their edges, into the store."""
        ts = loaded_at if loaded_at is not None else F.current_timestamp()
        self.missing_vertices(triples).select("name", ts.alias("loaded_at")).write.mode("append").parquet(
            self.vertices_path
        )
        self.missing_edges(triples).select(*EDGE_KEY, ts.alias("loaded_at")).write.mode("append").parquet(
            self.edges_path
        )
