"""Hard negatives: for each anchor and positive, rows of other labels that score just below the positive.

The candidates are sorted by label and along a Hilbert curve, packed into blocks and written to Parquet.  Each block
keeps the least and largest value of every dimension, its zone map.  From an anchor and a zone map, interval arithmetic
gives bounds of all inner products with the block's rows, and an anchor reads only the blocks whose bounds meet one of its
score windows.  One promising block for each window is read first: its scores raise the window's lower end.

Anchors go out in groups of bounded size.  The vectors stay where they are and are never shuffled for a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.tables import materialize
from landfall.llm.top_products import Vectors, best_of, products
from landfall.session import scratch_folder

#: Rows of a block, and numbers in the vectors of one group of anchors.
BLOCK_ROWS, GROUP_NUMBERS = 1024, 1 << 19
#: Bits for each dimension of the Hilbert curve, and windows that are compared with a block at a time.
CURVE_BITS, WINDOWS_AT_ONCE = 3, 2048
_FAR = 2**62
CHOSEN = "part int, block long, windows binary"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on the Hilbert curve of points with coordinates from 0 to 2**bits - 1, as sortable bytes."""
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low).astype(np.uint8)
            x[0] ^= np.where(upper, low, swap).astype(np.uint8)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flips
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def _on_curve(scale: int, spread: float):
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                values = np.stack(rows["vector"]).astype(float) if size else np.zeros((len(rows), 0))
                cells = np.clip((values / (4 * spread) + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
                numbers = np.floor(scale * values)
                yield pd.DataFrame({"id": rows["id"], "label": rows["label"], "is_anchor": rows["is_anchor"], "size": size,
                                    "length": np.sqrt((numbers**2).sum(axis=1)), "numbers": [n.tobytes() for n in numbers],
                                    "curve": hilbert_keys(cells) if size else b""})

    return convert


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of consecutive rows with one label and one size, each with its zone map."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ready = len(rest) - BLOCK_ROWS
        if ready > 0:
            done = yield from _blocks(rest, ready)
            rest = rest.iloc[done:]
    if rest is not None and len(rest):
        yield from _blocks(rest, len(rest))


def _blocks(rows: pd.DataFrame, ready: int):
    """Blocks that start before ``ready``; returns where the next one starts."""
    key = rows[["size", "label"]].to_numpy()
    ends = np.append(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1, len(rows))
    start, out = 0, []
    while start < ready:
        end = min(start + BLOCK_ROWS, int(ends[np.searchsorted(ends, start, "right")]))
        part = rows.iloc[start:end]
        numbers = np.frombuffer(b"".join(part["numbers"]), float).reshape(len(part), int(key[start, 0]))
        out.append((int(key[start, 1]), int(key[start, 0]), numbers.min(axis=0).tobytes(), numbers.max(axis=0).tobytes(),
                    part["id"].to_numpy(np.int64).tobytes(), part["length"].to_numpy(float).tobytes(), numbers.tobytes()))
        start = end
    yield pd.DataFrame(out, columns=["label", "size", "low", "high", "ids", "lengths", "numbers"])
    return start


@dataclass
class Windows:
    """What a group of anchors looks for: the ``k`` highest scores from ``least`` to ``most`` in each window."""

    anchors: Vectors
    labels: np.ndarray
    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    k: int

    def reached(self, zones: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """For each window and zone map: whether the block may hold a wanted score, and the highest one possible."""
        size = self.anchors.numbers.shape[1]
        low, high = (np.frombuffer(b"".join(zones[c]), float).reshape(len(zones), size) for c in ("low", "high"))
        up, down = np.maximum(self.anchors.numbers, 0), np.minimum(self.anchors.numbers, 0)
        top = (up @ high.T + down @ low.T)[self.anchor]
        bottom = (up @ low.T + down @ high.T)[self.anchor]
        fits = (self.labels[self.anchor][:, None] == zones["label"].to_numpy()) == self.same_label
        return fits & (top >= self.least[:, None]) & (bottom <= self.most[:, None]), top

    def hits(self, chosen: np.ndarray, block: Vectors) -> np.ndarray:
        """Rows (window, id, score) of the block's scores within the chosen windows."""
        found = []
        for start in range(0, len(chosen), WINDOWS_AT_ONCE):
            windows = chosen[start : start + WINDOWS_AT_ONCE]
            own, which = np.unique(self.anchor[windows], return_inverse=True)
            scores = products(self.anchors.take(own), block)[which]
            fits = (scores >= self.least[windows][:, None]) & (scores <= self.most[windows][:, None])
            w, r = np.nonzero(fits & (self.anchors.ids[self.anchor[windows]][:, None] != block.ids))
            found.append(np.column_stack([windows[w], block.ids[r], scores[w, r].astype(np.int64)]))
        return np.concatenate(found)


def _best_block(windows: Windows):
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {"top": np.full(len(windows.anchor), -np.inf), "part": np.zeros(len(windows.anchor), int), "block": np.zeros(len(windows.anchor), int)}
        for zones in batches:
            reached, top = windows.reached(zones)
            top = np.where(reached, top, -np.inf)
            first = top.argmax(axis=1)
            top = top[np.arange(len(top)), first]
            better = top > best["top"]
            for name, values in (("top", top), ("part", zones["part"].to_numpy()[first]), ("block", zones["block"].to_numpy()[first])):
                best[name] = np.where(better, values, best[name])
        yield pd.DataFrame({"window": np.arange(len(windows.anchor)), **best})[best["top"] > -np.inf]

    return choose


def _all_blocks(windows: Windows):
    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for zones in batches:
            reached, _ = windows.reached(zones)
            lists = [np.flatnonzero(column).astype("<i8").tobytes() for column in reached.T]
            yield pd.DataFrame({"part": zones["part"], "block": zones["block"], "windows": lists})[reached.any(axis=0)]

    return choose


def _searcher(windows: Windows):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, least = np.empty((0, 3), np.int64), windows.least.copy()
        current = Windows(windows.anchors, windows.labels, windows.anchor, least, windows.most, windows.same_label, windows.k)
        for batch in batches:
            for chosen, ids, lengths, numbers in batch.itertuples(index=False, name=None):
                ids = np.frombuffer(ids, np.int64)
                block = Vectors(ids, np.frombuffer(lengths, float), np.frombuffer(numbers, float).reshape(len(ids), -1))
                best = best_of(np.concatenate([best, current.hits(np.frombuffer(chosen, np.int64), block)]), windows.k)
                raise_ends(least, best, windows.k)
        yield pd.DataFrame(best, columns=["window", "id", "score"])

    return search


def raise_ends(least: np.ndarray, best: np.ndarray, k: int) -> None:
    """Raise the lower end of each window that has ``k`` scores already to the last of them."""
    last = best[k - 1 :]
    full = last[last[:, 0] == best[: len(last), 0]]
    least[full[:, 0]] = np.maximum(least[full[:, 0]], full[:, 2])


def _read(blocks: DataFrame, chosen: DataFrame, windows: Windows) -> DataFrame:
    """The best scores of each task within the windows, from the chosen blocks and no others."""
    chosen = materialize(chosen, "chosen")
    # There are no more parts than the table has files, so their numbers may come to the driver.
    parts = [r["part"] for r in chosen.select("part").distinct().collect()]
    data = blocks.where(F.col("part").isin(parts)).join(chosen, ["part", "block"]).select("windows", "ids", "lengths", "numbers")
    return data.mapInPandas(_searcher(windows), "window long, id long, score long")


def search(blocks: DataFrame, windows: Windows) -> np.ndarray:
    """Rows (window, id, score): the best of each window, ties to smaller ids."""
    zones = blocks.where(F.col("size") == windows.anchors.numbers.shape[1]).select("part", "block", "label", "low", "high")
    first = zones.mapInPandas(_best_block(windows), "window long, top double, part int, block long").groupBy("window").agg(
        F.max_by(F.struct("part", "block"), "top").alias("b")).groupBy("b.part", "b.block").agg(F.collect_list("window").alias("w"))
    as_bytes = F.pandas_udf(lambda lists: lists.map(lambda x: np.asarray(x, "<i8").tobytes()), "binary")
    probed = _best(_read(blocks, first.select("part", "block", as_bytes("w").alias("windows")), windows), windows.k)
    raise_ends(windows.least, probed, windows.k)
    return _best(_read(blocks, zones.mapInPandas(_all_blocks(windows), CHOSEN), windows), windows.k)


def _best(found: DataFrame, k: int) -> np.ndarray:
    """The ``k`` best rows of each window.  Windows are few, as a group of anchors is of bounded size."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    rows = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").toPandas()
    return best_of(rows.to_numpy(np.int64).reshape(-1, 3), k)


def _group_negatives(blocks: DataFrame, group: pd.DataFrame, size: int, positives: int, negatives: int,
                     percent: tuple[int, int]) -> pd.DataFrame:
    anchors, labels = Vectors.of(group, size), group["label"].to_numpy()
    every = np.arange(len(group))
    near = search(blocks, Windows(anchors, labels, every, np.full(len(group), -_FAR), np.full(len(group), _FAR), True, positives))
    least, most = -(-percent[0] * near[:, 2] // 100), percent[1] * near[:, 2] // 100
    near, least, most = (x[least <= most] for x in (near, least, most))
    if not len(near):
        return pd.DataFrame()
    found = search(blocks, Windows(anchors, labels, near[:, 0], least, most, False, negatives))
    pair = near[found[:, 0]]
    rank = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0]) + 1
    return pd.DataFrame({"anchor_id": anchors.ids[pair[:, 0]], "positive_id": pair[:, 1], "rank": rank.astype(np.int32),
                         "negative_id": found[:, 1], "positive_score": pair[:, 2], "negative_score": found[:, 2]})


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its positives, up to ``negatives`` rows of other labels.

    An anchor's positives are the other rows of its label with the highest integer inner products, components being
    ``floor(scale * x)``.  Negatives score between ``percent[0]`` and ``percent[1]`` hundredths of the positive's score;
    the highest come first, ties by smaller id.  Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Labels and ids are integers.  Rows without an id, label or vector, or with a
    null, infinite or NaN component take no part, and vectors of different sizes never meet.  A row that is repeated
    counts each time.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), vector.alias("vector"), finite.alias("finite")
                          ).where("id IS NOT NULL AND label IS NOT NULL AND finite").drop("finite")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) / F.greatest(F.size("vector"), F.lit(1))
    spread = rows.agg(F.sqrt(F.avg(squares))).first()[0] or 1.0
    table = materialize(rows.mapInPandas(_on_curve(scale, spread), "id long, label long, is_anchor boolean, size int, "
                                         "length double, numbers binary, curve binary"), "vectors")
    order = ["size", "label", "curve", "id"]
    path = scratch_folder(spark, "blocks")
    table.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _packed, "label long, size int, low binary, high binary, ids binary, lengths binary, numbers binary").withColumns(
        {"block": F.monotonically_increasing_id(), "part": F.spark_partition_id()}).write.partitionBy("part").parquet(path)
    schema = ("label long, size int, low binary, high binary, ids binary, lengths binary, numbers binary, block long, part int")
    blocks = spark.read.schema(schema).parquet(path)

    results = scratch_folder(spark, "negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(results)
    for size, count in table.where("is_anchor").groupBy("size").count().collect():
        groups = -(-count * max(size, 1) // GROUP_NUMBERS)
        for group in range(groups):
            anchors = table.where("is_anchor").where((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(groups)) == group))
            found = _group_negatives(blocks, anchors.drop("curve").toPandas(), size, positives, negatives, percent)
            if len(found):
                spark.createDataFrame(found, columns).write.mode("append").parquet(results)
    return spark.read.schema(columns).parquet(results)
