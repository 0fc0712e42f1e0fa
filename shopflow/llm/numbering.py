"""Number the rows of each group in order, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id counts rows in its lower 33 bits, the partition stands above.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: Sequence[Column | str], folder: str) -> DataFrame:
    """Add ``pos`` (from 0) and ``size``, the number of rows of the group.

    ``group`` must not be null.  All rows are sorted over the whole cluster and written to
    ``folder``; a row's place follows from its place in its file and from how many rows of
    its group the files before hold, which is a short list.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("_file", F.shiftright("_row", ROW_BITS))
    runs = stored.groupBy(group, "_file").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        group, "_file",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(Window.partitionBy(group)).alias("size"),
    )
    return stored.join(starts, [group, "_file"]).select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("pos"), "size")
