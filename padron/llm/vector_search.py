"""Exact search for the vectors with the highest inner product.

Vectors are quantised to integers, ``floor(scale * x)``, and one coordinate is
added that makes all of them equally long; the highest inner product is then
the smallest distance. The index keys every vector by its nearest pivot and
its distance to it, and cuts each pivot's vectors into rings (annuli) of
bounded size.

A query first searches the rings around its own distance to the pivots until
it has ``k`` results. The last of these bounds what can still get in: by the
triangle inequality a ring whose distances to its pivot differ from the
query's by more than that holds nothing better. All other rings are searched
in order of that difference, and the search stops at the first that is too
far. The result is exact whatever the pivots are; they are a bounded sample.

Equal vectors are one index entry with their ``k + 1`` smallest ids (more
could never be returned), so a very common vector costs no more than others.

Input with odd rows: vectors that are null, or hold a null or a component that
is not finite, take no part, nor do ids that are null; rows that repeat an id
and vector count once; vectors of another length than most do not match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.session import new_work_dir

K = 10
SCALE = 1024
PIVOTS = 64
#: Vectors in one ring, and queries compared with it at once.
RING = 4096
_ROUNDING = 1e-6


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Integer components, or null for a vector that takes no part."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(vector.isNotNull() & F.coalesce(whole, F.lit(False)),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(v: np.ndarray, square: float) -> np.ndarray:
    """With a coordinate added that brings every squared length to ``square``."""
    return np.hstack([v, np.sqrt(np.maximum(square - (v * v).sum(axis=1), 0))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def _keyed(pivots, square: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(_matrix(batch.column("v")), square), pivots.value)
                near = away.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "v": batch.column("v"), "ids": batch.column("ids"), "pivot": pa.array(near.astype(np.int32)),
                    "away": pa.array(away[np.arange(len(near)), near])})
    return run


def _plan(pivots, rings, square: float, k: int):
    """For every query, the rings to search first and, in order, all others with their bounds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, ring, low, high, held = rings.value
        for batch in batches:
            if batch.num_rows:
                away = _distances(_lifted(_matrix(batch.column("v")), square), pivots.value)[:, pivot]
                bound = np.maximum(np.maximum(low - away, away - high), 0)
                order = np.argsort(bound + away * 1e-9, axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) - held[order] < k).sum(axis=1)
                n = np.arange(len(order))[:, None]
                yield pa.RecordBatch.from_pydict({
                    "v": batch.column("v"), "first": pa.array(enough.astype(np.int32)),
                    "pivots": pa.array(list(pivot[order]), pa.list_(pa.int32())),
                    "rings": pa.array(list(ring[order]), pa.list_(pa.int64())),
                    "bounds": pa.array(list(bound[n, order]), pa.list_(pa.float64()))})
    return run


def _search(k: int):
    """Best ``k`` entries of one ring for each of its queries."""
    def run(queries: pa.Table, entries: pa.Table) -> pa.Table:
        schema = pa.schema([("v", pa.list_(pa.int64())), ("score", pa.int64()), ("ids", pa.list_(pa.int64()))])
        if not queries.num_rows or not entries.num_rows:
            return schema.empty_table()
        held, parts = _matrix(entries["v"]), []
        least = entries["ids"].combine_chunks()
        smallest = least.values.to_numpy()[least.offsets.to_numpy()[:-1]]
        for at in range(0, queries.num_rows, RING):
            own = queries.slice(at, RING)
            scores = _matrix(own["v"]) @ held.T
            # By score, then by the smallest id.
            best = np.stack([np.lexsort((smallest, -row))[:k] for row in scores])
            rows = np.repeat(np.arange(len(best)), best.shape[1])
            parts.append(pa.table({
                "v": own["v"].combine_chunks().take(pa.array(rows)),
                "score": pa.array(scores[rows, best.ravel()].astype(np.int64)),
                "ids": entries["ids"].combine_chunks().take(pa.array(best.ravel()))}, schema=schema))
        return pa.concat_tables(parts)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = K, *, id_col: str = "vec_id",
                    vector_col: str = "embedding", scale: int = SCALE, n_pivots: int = PIVOTS,
                    ring: int = RING) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, ties to smaller ids.

    ``queries`` holds rows like ``vectors``; a query never finds its own id.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-search")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def whole(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("v")).where(
            "id is not null and v is not null and size(v) > 0")

    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    entries = (whole(vectors).distinct().withColumn("nth", order).where(F.col("nth") <= k + 1)
               .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = whole(queries).distinct()
    length = F.aggregate("v", F.lit(0).cast("long"), lambda a, x: a + x * x)
    facts = entries.agg(F.max(length).alias("square"), F.mode(F.size("v")).alias("size")).first()
    if facts["square"] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    square, same = float(facts["square"]), F.size("v") == facts["size"]
    sample = entries.where(same).orderBy(F.xxhash64("v")).limit(n_pivots).select("v").toArrow()
    pivots = spark.sparkContext.broadcast(_lifted(_matrix(sample["v"]), square))

    # Rings hold vectors of neighbouring distances: shares of each pivot's entries by distance.
    keyed = stored(entries.where(same).mapInArrow(_keyed(pivots, square), "v array<long>, ids array<long>, pivot int, away double"), "keyed")
    cuts = keyed.groupBy("pivot").agg(F.count("*").alias("n"), F.percentile_approx(
        "away", [i / 64 for i in range(65)], 1000).alias("cuts"))
    parts = F.least(F.lit(64), F.ceil(F.col("n") / ring))
    slot = F.expr("size(filter(cuts, c -> c < away))")
    # Beyond 64 rings a pivot, equal shares of a ring are dealt by hash.
    share = F.expr(f"pmod(xxhash64(v), ceil(n / (64 * {ring})))")
    ringed = keyed.join(F.broadcast(cuts), "pivot").select(
        "v", "ids", "pivot", "away", (F.floor(slot * parts / 65) + 65 * share).cast("long").alias("ring"))
    ringed = stored(ringed, "ringed")
    held = ringed.groupBy("pivot", "ring").agg(F.min("away").alias("low"), F.max("away").alias("high"),
                                               F.sum(F.size("ids")).alias("held")).toArrow()
    rings = spark.sparkContext.broadcast([held[c].to_numpy() for c in ("pivot", "ring", "low", "high", "held")])

    texts = asked.select("v").distinct()
    plan = stored(texts.where(F.size("v") == facts["size"]).mapInArrow(
        _plan(pivots, rings, square, k + 1), "v array<long>, first int, pivots array<int>, rings array<long>, bounds array<double>"), "plan")
    steps = plan.select("v", "first", F.posexplode(F.arrays_zip("pivots", "rings", "bounds")).alias("at", "x")).select(
        "v", "first", "at", F.col("x.pivots").alias("pivot"), F.col("x.rings").alias("ring"), F.col("x.bounds").alias("bound"))

    def search(where: DataFrame) -> DataFrame:
        return (where.groupBy("pivot", "ring").cogroup(ringed.groupBy("pivot", "ring"))
                .applyInArrow(_search(k + 1), "v array<long>, score long, ids array<long>"))

    first = stored(search(steps.where("at < first").select("v", "pivot", "ring")), "first")
    by_score = Window.partitionBy("v").orderBy(F.desc("score"), "id")
    ranked = first.select("v", "score", F.explode("ids").alias("id")).withColumn("rank", F.row_number().over(by_score))
    # |q - x|^2 = 2 square - 2 q.x, as both are equally long.
    reach = ranked.where(F.col("rank") == k + 1).select(
        "v", (F.sqrt(F.greatest(F.lit(0.0), 2 * F.lit(square) - 2 * F.col("score"))) * (1 + _ROUNDING) + _ROUNDING).alias("reach"))
    rest = steps.where("at >= first").join(reach, "v", "left").where("reach is null or bound <= reach")
    found = first.union(search(rest.select("v", "pivot", "ring")))
    best = (found.select("v", "score", F.explode("ids").alias("id")).withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= k + 1))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("id").alias("query_id"), "v").join(best.drop("rank").withColumnRenamed("id", "vec_id"), "v")
            .where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
