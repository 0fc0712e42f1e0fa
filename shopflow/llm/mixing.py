"""Mix document sources to target weights by systematic sampling.

Every source gets a share of all words by weight, but at most three times its own.
Its documents should then appear target / size times each.  Systematic sampling makes
that whole copies: documents stand in order of size, each adds its expected copies to a
running total that starts at one random offset, and is emitted once for each integer
the total passes.  Because neighbours in that order are about equally long, the words
taken from a source differ from its target by no more than about one document.

Only DataFrame functions run here.  The running total spans partitions: documents are
range-partitioned and numbered once, the numbering is stored, and a short table with
one row per partition and source says how many documents of the source come before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table
from shopflow.sources.workspace import new_run_dir

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# monotonically_increasing_id keeps the partition above this bit and the row below it.
_PARTITION_BIT = 33
# Offsets are multiples of 2**-20, so adding one to a whole number is exact.
_OFFSET_STEPS = 1 << 20


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add each source's target to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  Targets are
    proportional to weight, stop at ``most`` times the source's size, and share what
    that leaves over: target = min(limit, level * weight) for the one level at which
    the targets add up to all words.  One row per source, so single-partition windows
    are fine.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    full = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    limited = (
        sizes.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("limit", (F.lit(most) * F.col("source_size")).cast("double"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("taken_up", F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, 0)) - F.col("limit"))
        .withColumn("weight_left", F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("all_words") - F.col("taken_up")) / F.col("weight_left"))
        # The first source, by the level that fills it, which stays below its limit.
        .withColumn("first_open", F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
        .withColumn("level", F.min("first_open").over(everything)["level"])
    )
    return limited.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def plan_copies(
    docs: DataFrame,
    size: Column,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs doc_id and source.  Returns one row per input row: ``doc`` (the whole
    row as a struct, so no column name can clash), ``size``, ``source_size``, ``target``
    (its source's) and ``copies`` (0 to ``most``).  Documents with a null source form a
    source of their own; repeated rows are sampled one by one; documents without words
    may be taken or not, which changes no total.  The same rows and seed give the same
    copies, however they are partitioned.
    """
    spark = docs.sparkSession
    order = ["source", "size", "doc_id"]
    folder = new_run_dir(spark, "mixing")
    (
        docs.select(F.struct("*").alias("doc"), size.cast("long").alias("size"))
        .select("doc", "size", F.col("doc.source").alias("source"), F.col("doc.doc_id").alias("doc_id"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/placed")
    )
    placed = spark.read.parquet(f"{folder}/placed").withColumn("part", F.shiftright("row", _PARTITION_BIT))

    runs = placed.groupBy("part", "source").agg(
        F.min("row").alias("first"), F.count("*").alias("n"), F.sum("size").alias("words")
    )
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    runs = runs.withColumn("before", before)
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("r.source")), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    runs = runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        "part",
        F.col("r.source").alias("run_source"),
        (F.col("before") - F.col("first")).alias("shift"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        offset.alias("offset"),
    )
    # A stored table has a known size, so documents are not shuffled again to meet a short one.
    runs.write.parquet(f"{folder}/runs")
    joined = placed.join(
        spark.read.parquet(f"{folder}/runs").withColumnRenamed("part", "run_part"),
        (F.col("part") == F.col("run_part")) & F.col("source").eqNullSafe(F.col("run_source")),
    )
    rank = F.col("row") + F.col("shift")
    passed = F.floor(F.col("rate") * (rank + 1) + F.col("offset")) - F.floor(F.col("rate") * rank + F.col("offset"))
    return joined.select("doc", "size", "source_size", "target", passed.cast("int").alias("copies"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it."""
    planned = plan_copies(docs, word_count("text"), seed=seed).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return plan_copies(docs, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
