import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopflow.sources import store

SCHEMA = StructType([StructField("k", StringType()), StructField("v", LongType()), StructField("day", StringType())])


def _rows(spark, path):
    return sorted(tuple(r) for r in store.read_keyed(spark, path, SCHEMA).select("k", "v", "day").collect())


def test_insert_new_keeps_stored_rows_and_ignores_replays(spark, scratch_dir):
    path = scratch_dir + "/t"
    first = spark.createDataFrame([("a", 1, "d1"), ("b", 2, "d1"), ("b", 0, "d1")], SCHEMA)
    store.insert_new(spark, path, first, SCHEMA, ["k"], ["day"], [F.col("v")])
    assert _rows(spark, path) == [("a", 1, "d1"), ("b", 0, "d1")]
    second = spark.createDataFrame([("a", 9, "d1"), ("c", 3, "d2")], SCHEMA)
    store.insert_new(spark, path, second, SCHEMA, ["k"], ["day"])
    store.insert_new(spark, path, second, SCHEMA, ["k"], ["day"])
    store.insert_new(spark, path, second.where(F.lit(False)), SCHEMA, ["k"], ["day"])
    assert _rows(spark, path) == [("a", 1, "d1"), ("b", 0, "d1"), ("c", 3, "d2")]


def test_merge_into_replaces_by_preference(spark, scratch_dir):
    path = scratch_dir + "/m"
    store.merge_into(spark, path, spark.createDataFrame([("a", 5, "d1")], SCHEMA), SCHEMA, ["k"], ["day"], [F.col("v")])
    store.merge_into(spark, path, spark.createDataFrame([("a", 3, "d1"), ("b", 7, "d1")], SCHEMA), SCHEMA, ["k"], ["day"], [F.col("v")])
    store.merge_into(spark, path, spark.createDataFrame([("a", 4, "d1")], SCHEMA), SCHEMA, ["k"], ["day"], [F.col("v")])
    assert _rows(spark, path) == [("a", 3, "d1"), ("b", 7, "d1")]


def _merge(spark, path, rows, prefer="v"):
    batch = spark.createDataFrame(rows, SCHEMA)
    store.merge_into(spark, path, batch, SCHEMA, ["k"], ["day"], [F.col(prefer)])
