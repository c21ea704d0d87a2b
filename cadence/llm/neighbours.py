"""Exact search for the vectors with the largest inner products, through distances to pivots.

Vectors are rounded down to whole 64ths, so scores are integers. One more
component gives all vectors the same length; then the largest inner product is
the smallest distance, and the triangle inequality holds. Every vector is filed
under its nearest pivot and its distance from it (Jagadish et al. 2005,
"iDistance"). A query at distance d from a pivot finds everything within r of
itself in the ring from d - r to d + r around it. So it looks through the
nearest rings first, and stops when the next one lies further away than the last
of its best matches so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.batches import map_columns, share_package
from cadence.session import shared_root
from cadence.sources.tables import read_table

SCALE = 64
BEST = 20

# Pivots are fitted to about this many vectors; all vectors are filed and compared.
SAMPLE_ROWS = 8192
PIVOT_ROWS = 4096
MAX_PIVOTS = 64
RING_ROWS = 65536
DISTANCE_STEPS = 1024
QUERY_ROWS = 32768
# Each pass looks through this many times as many rings as the one before.
GROWTH = 8

EXACT_FLOAT = 2.0**53
EXACT_LONG = 2.0**62


def usable(vector: str) -> Column:
    """True for vectors without null and non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def whole_parts(vectors: pa.ListArray, length: int) -> np.ndarray:
    """The components in whole 64ths, one row per vector; short vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), length))
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    rows[np.arange(length) < sizes[:, None]] = values
    return rows


def raised(rows: np.ndarray, reach: float) -> np.ndarray:
    """The vectors with a last component that gives each the length `reach`."""
    return np.column_stack([rows, np.sqrt(np.maximum(0.0, reach**2 - (rows**2).sum(axis=1)))])


def gaps(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every row from every pivot."""
    squares = (rows**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(0.0, squares))


def fitted_pivots(rows: np.ndarray, count: int, steps: int = 5) -> np.ndarray:
    """Centres of `count` clusters of the rows, by a few steps of k-means from evenly spaced rows."""
    pivots = rows[np.linspace(0, len(rows) - 1, count).astype(int)]
    for _ in range(steps):
        nearest = gaps(rows, pivots).argmin(axis=1)
        pivots = np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else pivots[i] for i in range(count)])
    return pivots


def measured(vectors: DataFrame) -> tuple[int, int, float]:
    """Number of vectors, the longest one's components, and the greatest length."""

    def work(embeddings):
        length = int(np.diff(embeddings.offsets.to_numpy()).max(initial=0))
        return [[length], [float((whole_parts(embeddings, length)**2).sum(axis=1).max(initial=0.0))], [len(embeddings)]]

    sizes = map_columns(vectors.select("vector"), {"length": "int", "square": "double", "n": "long"}, work, arrow=True, rows=4096)
    n, length, square = sizes.agg(F.sum("n"), F.max("length"), F.max("square")).first()
    return n or 0, length or 0, float(np.sqrt(square or 0.0))


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def compared(asked: pa.Table, filed: pa.Table, length: int, k: int) -> pa.Table:
    """The best rows of one ring for each query that has come to it, if they reach the query's bound."""
    filed = filed.combine_chunks()
    rows, ids = whole_parts(filed["vector"].combine_chunks(), length), filed["vec_id"].to_numpy()
    asking, query_ids = whole_parts(asked["vector"].combine_chunks(), length), asked["query_id"].to_numpy()
    bounds = asked["bound"].to_numpy()
    longest = [np.sqrt((part**2).sum(axis=1).max(initial=0.0)) for part in (rows, asking)]
    # Sums stay below the product of both lengths, so doubles are exact up to 2^53.
    kind = np.float64 if longest[0] * longest[1] < EXACT_FLOAT else np.int64
    rows, asking = rows.astype(kind).T, asking.astype(kind)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, (1 << 22) // max(1, len(ids)))
    for start in range(0, len(asking), step):
        scores = (asking[start:start + step] @ rows).astype(np.int64)
        scores[query_ids[start:start + step, None] == ids] = np.iinfo(np.int64).min
        if len(ids) > k:
            floor = np.maximum(np.partition(scores, -k, axis=1)[:, -k], bounds[start:start + step])
        else:
            floor = bounds[start:start + step]
        for query_id, row, least in zip(query_ids[start:start + step], scores, np.maximum(floor, np.iinfo(np.int64).min + 1)):
            hits = np.flatnonzero(row >= least)
            if len(hits) > k:
                hits = hits[np.lexsort((ids[hits], -row[hits]))[:k]]
            out.append((np.full(len(hits), query_id), ids[hits], row[hits]))
    columns = [np.concatenate(column) for column in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """For each query, the k vectors with the highest inner products with it, exactly.

    Both tables have vec_id (long) and vector (an array of floats or doubles);
    other columns are ignored. A query is not compared with vectors of its own
    vec_id. Components x become floor(64 * x), and the score is the inner
    product of these; ties go to the smaller vec_id. Returns query_id, rank
    (from 1), vec_id and score, fewer than k rows where there are fewer vectors.

    Vectors that are null, hold null or non-finite components, or have no
    vec_id take no part, nor do those longer than 2^31 in whole 64ths, whose
    scores need not fit a long. Short vectors count as if they ended in zeros.
    A vec_id that comes several times is listed as often; of such queries, the
    least vector asks.

    The driver gets a sample of the vectors for the pivots, and the number of
    vectors per pivot and distance step. Rings with too many vectors, such as
    many copies of one, are split.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    share_package(spark)
    kind = dict(vectors.dtypes)["vector"]
    short = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.floor(SCALE * x.cast("double")).cast("double")**2) < EXACT_LONG
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable("vector")).where(short).select("vec_id", "vector")
    queries = queries.where(F.col("vec_id").isNotNull() & usable("vector")).where(short)
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")).checkpoint()
    count, length, reach = measured(vectors)
    asked = queries.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not count or not asked:
        return empty

    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).toArrow()
    known = raised(whole_parts(sample["vector"].combine_chunks(), length), reach) if len(sample) else np.zeros((1, length + 1))
    pivots = fitted_pivots(known, min(len(known), MAX_PIVOTS, 1 + count // PIVOT_ROWS))
    width = max(2 * reach, 1.0) / DISTANCE_STEPS

    def file_under(ids, embeddings):
        distances = gaps(raised(whole_parts(embeddings, length), reach), pivots)
        nearest = distances.argmin(axis=1)
        distance = distances[np.arange(len(ids)), nearest]
        return [ids, embeddings, nearest, distance, (distance / width).astype(np.int64)]

    output = {"vec_id": "long", "vector": kind, "pivot": "int", "distance": "double", "step": "long"}
    filed = map_columns(vectors, output, file_under, arrow=True, rows=4096).checkpoint()
    steps = filed.groupBy("pivot", "step").agg(F.count(F.lit(1)).alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"))

    # Neighbouring steps share a ring until it is full; a step that is too full by itself gets several.
    rings, places, open_ring = [], [], None
    for pivot, step, n, low, high in steps.orderBy("pivot", "step").collect():
        if open_ring is None or open_ring[0] != pivot or open_ring[3] + n > RING_ROWS:
            open_ring, first = [pivot, low, high, 0], len(rings)
            rings += [open_ring] * -(-n // RING_ROWS)
        open_ring[2], open_ring[3] = high, open_ring[3] + n
        places.append((pivot, step, first, len(rings) - first))
    ring_pivot, ring_low, ring_high, _ = map(np.array, zip(*rings))
    where = spark.createDataFrame(places, "pivot int, step long, first int, parts int")
    blocks = -(-asked // QUERY_ROWS)
    filed = filed.join(F.broadcast(where), ["pivot", "step"]).select(
        "vec_id", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id", "distance"), F.col("parts"))).cast("int").alias("ring")
    )

    def rings_to_visit(done: int, until: int):
        """For each query, which rings from its `done`-th nearest on can still hold one of its best matches."""

        def work(ids, embeddings, bounds):
            rows = whole_parts(embeddings, length)
            from_pivots = gaps(np.column_stack([rows, np.zeros(len(rows))]), pivots)[:, ring_pivot]
            least = np.maximum(0.0, np.maximum(ring_low - from_pivots, from_pivots - ring_high))
            order = np.argsort(least, axis=1, kind="stable")[:, done:until]
            known = bounds.to_numpy(zero_copy_only=False).astype(np.float64)
            farthest = np.sqrt(np.maximum(0.0, (rows**2).sum(axis=1) + reach**2 - 2 * known)) + 1e-6 * (1 + reach)
            query, place = np.nonzero(np.take_along_axis(least, order, axis=1) <= farthest[:, None])
            return [ids.take(pa.array(query)), embeddings.take(pa.array(query)), bounds.take(pa.array(query)), order[query, place]]

        return work

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return compared(left, right, length, k)

    lowest = F.lit(-(1 << 62)).cast("long")
    best, done, until = None, 0, 1
    while done < len(rings):
        if best is None:
            asking = queries.withColumn("bound", lowest)
        else:
            reached = best.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bound"))
            asking = queries.join(reached, "query_id", "left").withColumn("bound", F.coalesce("bound", lowest))
        output = {"query_id": "long", "vector": kind, "bound": "long", "ring": "int"}
        visits = map_columns(asking, output, rings_to_visit(done, until), arrow=True, rows=1024)
        visits = visits.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        copies = filed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        found = visits.groupBy("ring", "block").cogroup(copies.groupBy("ring", "block")).applyInArrow(compare, "query_id long, vec_id long, score long")
        if best is not None:
            found = found.unionByName(best.select("query_id", "vec_id", "score"))
        best = best_of(found, k).checkpoint()
        done, until = until, until * GROWTH
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
