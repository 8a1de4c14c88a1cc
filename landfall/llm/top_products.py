"""Exact search for the largest inner products, with vectors bucketed by length.

Queries go out in blocks of bounded size, each to all vectors where they lie.  A task puts the
vectors it reads into buckets of similar length.  The scores a query has so far, over its own
and the bucket's length, give the cosine that a vector of the bucket must reach.  Where that is
above one the bucket is skipped; where it is high a single coordinate rules most vectors out;
otherwise the vectors' lengths do.  What is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.tables import materialize

#: Queries in a block, and the longest vectors that give them their first thresholds.
QUERY_BLOCK, SEEDS = 8192, 1024
#: Within a bucket the shortest vector has at least this share of the longest one's length.
BUCKET_RATIO = 0.9
#: Median cosine threshold from which on a bucket is pruned by coordinate.
COORDINATE_FROM = 0.6


def _integers(scale: int):
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, is_query, vector in batch.itertuples(index=False, name=None):
                values = np.array([] if vector is None else vector, float)
                if vector is not None and np.isfinite(values).all():
                    values = np.floor(scale * values)
                    rows.append((key, is_query, len(values), float(np.sqrt(values @ values)), values.tobytes()))
            yield pd.DataFrame(rows, columns=["id", "is_query", "size", "length", "numbers"])

    return convert


@dataclass
class Vectors:
    ids: np.ndarray
    lengths: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, table: pd.DataFrame, size: int) -> Vectors:
        rows = table[table["size"] == size]
        numbers = np.frombuffer(b"".join(rows["numbers"]), float).reshape(len(rows), size)
        return cls(rows["id"].to_numpy(), rows["length"].to_numpy(), numbers)

    def take(self, rows: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[rows], self.lengths[rows], self.numbers[rows])


def products(queries: Vectors, rows: Vectors) -> np.ndarray:
    """Exact inner products: doubles hold them while no sum can pass 2**53."""
    if queries.lengths.max(initial=0) * rows.lengths.max(initial=0) < 2**53:
        return queries.numbers @ rows.numbers.T
    return queries.numbers.astype(np.int64) @ rows.numbers.astype(np.int64).T


def best_of(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, id, score), the k highest scores of each query, ties to smaller ids."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < k]


def search_bucket(queries: Vectors, least: np.ndarray, bucket: Vectors) -> np.ndarray:
    """Rows (query number, id, score) of all products that reach their query's least score."""
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.nan_to_num(least / (queries.lengths * bucket.lengths.max()), nan=-np.inf)
    active = np.flatnonzero((cosines <= 1 + 1e-9) | (least <= 0))
    if not len(active):
        return np.empty((0, 3), np.int64)
    found = []
    if np.median(cosines[active]) >= COORDINATE_FROM and bucket.lengths.min() > 0:
        units = bucket.numbers / bucket.lengths[:, None]
        for q in active:
            if not queries.lengths[q]:
                kept = np.arange(len(units))
            else:
                unit = queries.numbers[q] / queries.lengths[q]
                f = np.abs(unit).argmax()
                # The other coordinates add at most the product of what is left of both lengths.
                bound = unit[f] * units[:, f] + np.sqrt(np.maximum(0, 1 - unit[f] ** 2) * np.maximum(0, 1 - units[:, f] ** 2))
                kept = np.flatnonzero((bound + 1e-9) * queries.lengths[q] * bucket.lengths >= least[q])
            scores = products(queries.take([q]), bucket.take(kept))[0]
            hits = np.flatnonzero((scores >= least[q]) & (bucket.ids[kept] != queries.ids[q]))
            found.append(np.column_stack([np.full(len(hits), q), bucket.ids[kept][hits], scores[hits].astype(np.int64)]))
        return np.concatenate(found)
    own = queries.take(active)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(least[active] > 0, least[active] / own.lengths, 0).min()
    rows = bucket.take(bucket.lengths >= needed * (1 - 1e-9))
    scores = products(own, rows)
    q, r = np.nonzero((scores >= least[active][:, None]) & (own.ids[:, None] != rows.ids))
    return np.column_stack([active[q], rows.ids[r], scores[q, r].astype(np.int64)])


def _searcher(blocks: dict[int, tuple[Vectors, np.ndarray]], k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {size: np.empty((0, 3), np.int64) for size in blocks}
        floors = {size: least.copy() for size, (_, least) in blocks.items()}
        for batch in batches:
            for size in set(batch["size"]) & set(blocks):
                rows = Vectors.of(batch, size)
                rows = rows.take(np.argsort(-rows.lengths, kind="stable"))
                start = 0
                while start < len(rows.ids):
                    end = min(start + 2048, np.searchsorted(-rows.lengths, -BUCKET_RATIO * rows.lengths[start], "right"))
                    end = max(end, start + 1)
                    found = search_bucket(blocks[size][0], floors[size], rows.take(slice(start, end)))
                    start = end
                    if len(found):
                        best[size] = best_of(np.concatenate([best[size], found]), k)
                        last = best[size][k - 1 :]
                        full = last[last[:, 0] == best[size][: len(last), 0]]
                        floors[size][full[:, 0]] = np.maximum(floors[size][full[:, 0]], full[:, 2])
        for size, found in best.items():
            yield pd.DataFrame({"query_id": blocks[size][0].ids[found[:, 0]], "id": found[:, 1], "score": found[:, 2]})

    return search


def first_thresholds(queries: Vectors, seeds: Vectors, k: int) -> np.ndarray:
    """Each query's k-th highest score among the seeds, which the final one can't fall short of."""
    if len(seeds.ids) <= k:
        return np.full(len(queries.ids), -np.inf)
    scores = products(queries, seeds).astype(float)
    scores[queries.ids[:, None] == seeds.ids] = -np.inf
    return np.partition(scores, -k, axis=1)[:, -k]


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each query row the ``k`` other rows with the highest integer inner products.

    Components become ``floor(scale * x)``.  Columns: ``query_id``, ``rank`` from 1, the id and ``score``;
    ties go to smaller ids, and a query has fewer rows where there are fewer vectors.  Vectors that are
    null or hold null, infinite or NaN components take no part, nor do rows without an id; vectors of
    another length than the query's are no candidates.
    """
    table = materialize(vectors.where(F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(f"`{vector_column}`").alias("vector"),
    ).mapInPandas(_integers(scale), "id long, is_query boolean, size int, length double, numbers binary"), "vectors")
    seeds = table.orderBy(F.desc("length"), "id").limit(SEEDS).toPandas()
    groups = -(-table.where("is_query").count() // QUERY_BLOCK)
    results = []
    for group in range(groups):
        own = table.where("is_query").where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        blocks = {}
        for size in set(own["size"]):
            queries = Vectors.of(own, size)
            blocks[size] = queries, first_thresholds(queries, Vectors.of(seeds, size), k)
        results.append(materialize(
            table.select("id", "size", "length", "numbers").mapInPandas(
                _searcher(blocks, k), "query_id long, id long, score long"), "products"))
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for result in results:
        found = found.union(result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
