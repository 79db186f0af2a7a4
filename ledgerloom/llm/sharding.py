"""Sharding by a two-pass external shuffle.

The first pass scatters records over shards and, within a shard, over buckets
small enough for a task's memory, by seeded hashes. The second pass shuffles
each bucket in memory (Spark's ``shuffle`` is a Fisher-Yates shuffle) and
writes it. No order or count of the whole corpus is needed.

A record's shard depends only on its id and the number of shards. Going from
n to n + 1 shards moves about 1 in n + 1 records, all into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.tables import table, text_bytes, without
from ledgerloom.session import new_run_path

ADDED = ("shard", "bucket", "place", "slot")


def shard_of(key: Column, shards: int, seed: int = 7) -> Column:
    """Shard of a key: each shard k in turn claims the key with probability 1 / (k + 1), and the last claim holds."""
    claims = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda k: F.when(F.pmod(F.xxhash64(F.lit(seed), key, k), k + 1) == 0, k).otherwise(0))
    return F.array_max(claims).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id", seed: int = 7,
                 bucket_bytes: int = 4 << 20) -> StructType:
    """Writes ``docs`` to ``path`` as Parquet, one folder per shard, records in random order.

    ``place`` numbers the records of a bucket; :func:`read_shards` numbers
    those of a shard. Rows with equal or null keys share a shard but are spread
    over its buckets. Input columns named shard, bucket, place or slot are
    left out. Returns the schema of the records; an empty table writes no
    shard, so that only this schema tells its columns.
    """
    docs = without(docs, *ADDED)
    total = docs.agg(F.sum(text_bytes(F.col("text")) + 64)).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    scattered = docs.select(
        F.struct("*").alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"))
    shuffled = (scattered.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
                .select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
                .select("record.*", "bucket", "place", "shard"))
    shuffled.write.partitionBy("shard").option("compression", "zstd").mode("errorifexists").parquet(path)
    return shuffled.schema


def read_shards(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Written records with ``slot``, their gapless number within the shard from 0.

    ``schema`` is what :func:`write_shards` returned; without it, it is read
    from the files, of which there must be some.
    """
    records = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (records.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before")))
    return (records.join(offsets, ["shard", "bucket"])
            .withColumn("slot", (F.col("__before") + F.col("place")).cast("long")).drop("__before"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``documents`` as 40 shards and lists where each document lies, now and with one shard more.

    A null text counts as no bytes.
    """
    path, shards = new_run_path(spark, "shards"), 40
    schema = write_shards(table(spark, folder, "documents"), path, shards)
    return read_shards(spark, path, schema).select(
        "doc_id", (text_bytes(F.col("text")) + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"), "slot", shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
