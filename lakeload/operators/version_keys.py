"""Lasting keys for the versions of a dimension, and facts that find their version in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.part_tables import BUCKETS, KeyedTable
from lakeload.session import run_dir


class VersionKeys:
    """One positive number per version (business key and start), stored under ``path``.

    A version keeps its number for good, also if a later batch no longer has it. Each bucket
    of business keys counts for itself, so that no step sees all versions at once: bucket b of
    n gives the numbers b + 1, b + 1 + n, b + 1 + 2n and so on.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        self.key, self.version = key, [key, "effective"]
        self.table = KeyedTable(spark, path, [key], buckets)

    def add(self, versions: DataFrame) -> None:
        """Give numbers to the versions that have none. Doing it again changes nothing."""
        new = versions.select(*self.version).dropna().distinct()
        known = self.table.read() if self.table.exists() else None
        if known is not None:
            new = new.join(known, self.version, "left_anti")
        buckets = self.table.touched(new)
        if known is not None and not buckets:
            return
        bucket = self.table.bucket()
        order = Window.partitionBy("_bucket").orderBy(*self.version)
        new = new.withColumn("_bucket", bucket).withColumn("_place", F.row_number().over(order) - 1)
        if known is None:
            rows = new.withColumn("_used", F.lit(0).cast("long"))
        else:
            kept = self.table.read(buckets)
            used = kept.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_used"))
            rows = new.join(used, "_bucket", "left").withColumn("_used", F.coalesce("_used", F.lit(0)))
        number = (F.col("_used") + F.col("_place")) * self.table.buckets + F.col("_bucket") + 1
        rows = rows.select(*self.version, number.cast("long").alias("sk"))
        self.table.put(rows if known is None else kept.unionByName(rows), buckets)

    def keyed(self, versions: DataFrame) -> DataFrame:
        """The versions with their number, ``sk``."""
        return versions.join(self.table.read(), self.version, "left")


def latest_before(
    probes: DataFrame, history: DataFrame, keys: Sequence[str], probe_time: str, effective: str, end: str, columns: Sequence[str]
) -> DataFrame:
    """Add to each probe ``columns`` of the version of its key that is valid at ``probe_time``,
    null if none is.

    Probes and versions are sorted together by key and time, and each probe takes the last
    version before it, so a key with many of both costs no more than their sum. The sorted
    rows are split into ranges that may cut a key; a range's first rows take over the last
    version of the same key in earlier ranges. So no task holds a hot key whole. Versions of
    one key must not overlap.
    """
    spark, keys = probes.sparkSession, list(keys)
    carried = F.struct(end, *columns)
    history = history.dropna(subset=[*keys, effective]).filter(F.col(end).isNull() | (F.col(end) > F.col(effective)))
    rows = probes.select(*keys, F.col(probe_time).alias("_at"), F.lit(1).alias("_kind"), F.struct(*probes.columns).alias("_probe"))
    rows = history.select(*keys, F.col(effective).alias("_at"), F.lit(0).alias("_kind"), carried.alias("_version")).unionByName(rows, allowMissingColumns=True)
    # Ranges are drawn from a sample, so all steps below must see the same drawing.
    ranged = rows.repartitionByRange(*keys, "_at", "_kind").withColumn("_range", F.spark_partition_id())
    path = run_dir(spark, "ranges")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    here = Window.partitionBy("_range", *keys).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("_found", F.last("_version", ignorenulls=True).over(here)).filter("_kind = 1")
    last = ranged.groupBy("_range", *keys).agg(F.max_by("_version", F.when(F.col("_kind") == 0, F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = last.select("_range", *keys, F.last("_last", ignorenulls=True).over(earlier).alias("_before")).filter("_before is not null")
    version = F.coalesce("_found", "_before")
    valid = version[end].isNull() | (F.col("_at") < version[end])
    return found.join(last, ["_range", *keys], "left").select(
        "_probe.*", *(F.when(valid, version[c]).alias(c) for c in columns)
    )
