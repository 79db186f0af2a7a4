"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are brought to length 1 and projected on random directions; the
projections, shifted at random and cut into steps, name the vector's bucket.
Several independent tables make it likely that similar vectors meet in one.
Vectors that meet are compared by exact cosine, block by block, so that a full
bucket is spread over many tasks. Equal vectors count as one with a weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.ngram_join import joined
from ledgerloom.llm.tables import table
from ledgerloom.session import checkpoint, ship_package

TABLES, DIRECTIONS, STEP = 20, 8, 1.2
BLOCK = 128


def bucket_keys(vectors: DataFrame) -> DataFrame:
    """(vector_id, weight, v, keys): one bucket key per table for every distinct vector."""

    def project(batches):
        for batch in batches:
            lists = batch.column(2)
            size = np.diff(lists.offsets.to_numpy())
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                x = part.column(2).flatten().to_numpy().reshape(-1, width)
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.sqrt((x * x).sum(1, keepdims=True))
                random = np.random.default_rng(int(width))
                steps = np.floor(x @ random.normal(size=(width, TABLES * DIRECTIONS)) / STEP + random.random(TABLES * DIRECTIONS))
                mixed = steps.astype(np.int64).reshape(-1, TABLES, DIRECTIONS) * random.integers(1, 2**62, DIRECTIONS) * 2 + int(width)
                keys = pa.array(list(mixed.sum(2)), pa.list_(pa.int64()))
                yield pa.record_batch([*part.columns[:2], pa.array(list(x), pa.list_(pa.float64())), keys],
                                      ["vector_id", "weight", "v", "keys"])

    return vectors.mapInArrow(project, "vector_id long, weight long, v array<double>, keys array<long>")


def compare(rows: pa.Table, similar: float) -> pa.Table:
    """Links within the tiles of one bin: a row (a, null, n) for each vector's count and (a, b, 0) for what joins them.

    A pair counts only in the first table in which it meets.
    """
    tile, ids = rows["tile"].to_numpy(), rows["vector_id"].to_numpy()
    order = np.lexsort((ids, tile))
    rows, tile, ids = rows.take(pa.array(order)), tile[order], ids[order]
    weight, number = rows["weight"].to_numpy(), rows["number"].to_numpy()
    low, high, part = (rows[c].to_numpy() for c in ("low", "high", "part"))
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors = rows["v"].combine_chunks()
    at = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy()
    edges = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
    out = [np.zeros((3, 0), np.int64)]
    for i, j in zip(edges[:-1], edges[1:]):
        x = values[at[i] : at[j]].reshape(j - i, -1)
        own = (low[i:j] == high[i:j])[:, None] | (part[i:j, None] != part[None, i:j])
        a, b = np.nonzero(np.triu((x @ x.T >= similar) & own, 1))
        if not len(a):
            continue
        met = (keys[i:j][a] == keys[i:j][b]).argmax(1) == number[i]
        a, b = a[met], b[met]
        links = np.bincount(np.r_[a, b], np.r_[weight[i:j][b], weight[i:j][a]], j - i).astype(np.int64)
        label = joined(np.stack([a, b]), j - i)
        with_links, moved = np.flatnonzero(links), np.flatnonzero(label != np.arange(j - i))
        out.append(np.stack([ids[i:j][with_links], ids[i:j][with_links], links[with_links]]))
        out.append(np.stack([ids[i:j][label[moved]], ids[i:j][moved], np.zeros(len(moved), np.int64)]))
    a, b, n = np.concatenate(out, 1)
    return pa.table({"a": a, "b": b, "links": n})


def near_vectors(vectors: DataFrame, similar: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    Null and zero vectors and those with null or non-finite components link
    with nothing, as do vectors of different lengths. At the limit of
    similarity about 96 % of the pairs are found, above it more.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    v = F.col("embedding").cast("array<double>")
    fit = F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = checkpoint(vectors.select("vec_id", F.when(F.coalesce(fit, F.lit(False)), F.xxhash64(v)).alias("vector_id"), v.alias("v")))
    distinct = named.where("vector_id is not null").groupBy("vector_id").agg(F.count("*").alias("weight"), F.first("v").alias("v"))
    hashed = checkpoint(bucket_keys(distinct))
    met = hashed.select("vector_id", F.posexplode("keys").alias("number", "key"))
    full = met.groupBy("number", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK)
    part = F.pmod(F.xxhash64("vector_id", "number"), parts)
    tiles = (met.join(full, ["number", "key"])
             .select("vector_id", "number", "key", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
             .select("vector_id", "number", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "key")
             .withColumn("tile", F.xxhash64("number", "key", "low", "high")))
    tiles = checkpoint(tiles)
    bins = tiles.count() // (4 * BLOCK) + 1
    rows = tiles.join(hashed, "vector_id").select(
        F.pmod("tile", F.lit(bins)).alias("bin"), "tile", "number", "part", "low", "high", "vector_id", "weight", "v", "keys")
    found = checkpoint(rows.groupBy("bin").applyInArrow(lambda t: compare(t, similar), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("vector_id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("a <> b")).withColumnRenamed("id", "vector_id")
    facts = distinct.select("vector_id", "weight").join(links, "vector_id", "left").join(groups, "vector_id", "left").select(
        "vector_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vector_id").alias("group"))
    facts = checkpoint(named.select("vec_id", "vector_id").join(facts, "vector_id", "left"))
    first = facts.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("first"))
    result = facts.join(first, "group", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("group").isNull(), F.col("vec_id")).otherwise(F.col("first")).alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of every vector of ``embeddings``."""
    return near_vectors(table(spark, folder, "embeddings"))
