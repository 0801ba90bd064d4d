"""Session helpers: working folders, lineage cuts and worker code shipping."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh temporary folder; on a
    cluster the setting is required, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        key = id(spark.sparkContext)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="lexigraph-")
        root = _LOCAL_FALLBACK[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/lexigraph/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and cut its plan.

    The rows are computed once into the cache (spilling to disk as needed)
    and the reliable checkpoint is written from there.

    With ``by``, the result is also hash-partitioned on those columns into
    ``spark.sql.shuffle.partitions`` parts and declares that partitioning, so
    later joins and aggregates on the same keys read it without a shuffle.
    ``df`` itself is computed under the session's settings (adaptive skew
    handling included); only the final repartition runs with adaptive
    execution off, because an adaptively coalesced output cannot declare a
    fixed partitioning.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    checkpoint_root(spark)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if by is None:
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    cached.count()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keyed = cached.repartition(parts, *by).persist(StorageLevel.MEMORY_AND_DISK)
        out = keyed.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    keyed.unpersist()
    cached.unpersist()
    return out


def python_stage_partitions(spark: SparkSession) -> int:
    """Partitions for a CPU-heavy Python stage.

    Parsing costs far more per byte than a shuffle, so such stages get an
    explicit partition count (adaptive execution does not coalesce it): the
    larger of the cluster's default parallelism and
    ``spark.sql.shuffle.partitions``, which is sized for the data.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def ship_by_value(*modules) -> None:
    """Pickle helper modules by value so Python workers need no install."""
    import pyspark.cloudpickle as cloudpickle

    for module in modules:
        try:
            cloudpickle.register_pickle_by_value(module)
        except ValueError:
            pass
