"""Joins whose frequent keys do not fill single tasks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are counted in this many groups, by hash.
GROUPS = 1 << 16


def spread(many: DataFrame, one: DataFrame, on: list[str], by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both tables with a column ``salt``, to be joined on ``[*on, "salt"]``.

    The rows of ``many`` are counted by groups of keys, so the counts have a fixed size.
    A group with more rows than an even share of one shuffle partition is dealt over
    salts by the hash of the columns ``by``, and the rows of ``one`` in that group are
    copied to each salt.  All other rows have salt 0.  Inner joins and those that keep
    rows of ``many`` (left, semi, anti) give what they give on ``on`` alone.

    ``many`` is read twice, so store it first if it is costly to compute.
    """
    spark = many.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(*on), F.lit(GROUPS)).cast("int").alias("key_group")
    counts = many.groupBy(group).count().collect()
    share = max(1, -(-sum(row["count"] for row in counts) // partitions))
    large = [(row["key_group"], -(-row["count"] // share)) for row in counts if row["count"] > share]
    if not large:
        return many.withColumn("salt", F.lit(0)), one.withColumn("salt", F.lit(0))
    groups, salts = (pa.array(column, pa.int32()) for column in zip(*large, strict=True))
    large = F.broadcast(spark.createDataFrame(pa.table({"key_group": groups, "salts": salts})))
    salts = F.coalesce("salts", F.lit(1))
    many = many.withColumn("key_group", group).join(large, "key_group", "left")
    one = one.withColumn("key_group", group).join(large, "key_group", "left")
    return (
        many.withColumn("salt", F.pmod(F.xxhash64(*by), salts).cast("int")).drop("key_group", "salts"),
        one.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("key_group", "salts"),
    )
