"""lexigraph: turn crawled finance pages and language-model answers into a
knowledge graph and topic clusters, as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or paths), so jobs compose
with ``DataFrame.transform`` and run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
