"""Tuning settings, read from the Spark session. They affect how work is distributed, never the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with `spark.conf.set` or `--conf`."""

    name: str
    default: int | Setting

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        default = (
            self.default.of(spark)
            if isinstance(self.default, Setting)
            else self.default
        )
        return int(spark.conf.get(self.name, str(default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Ordered processing of a skewed group is split across tasks if the group has at least this many rows...
HOT_GROUP_ROWS = Setting("spark.keyward.hotGroupRows", 50_000)

# ...and at least 1/N of all rows. By default, this means it exceeds an average shuffle partition.
HOT_GROUP_SHARE_DIVISOR = Setting("spark.keyward.hotGroupOneIn", SHUFFLE_PARTITIONS)

# Once distributed iterations reduce a graph to this many edges, union-find finishes it in a single task.
UNION_FIND_MAX_EDGES = Setting("spark.keyward.remainderEdges", 100_000)

# Number of parts that a live table compacts into one.
PARTS_PER_COMPACTION = Setting("spark.keyward.partsPerCompaction", 32)
