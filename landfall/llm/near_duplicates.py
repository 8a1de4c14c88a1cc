"""Near-duplicate documents: MinHash bands, exact confirmation and connected components.

Documents with equal shingle sets are first merged into one node.  Nodes that agree on a
band of MinHash minima meet in a bucket, where each is compared with few centres and not
with all others: first with the bucket's smallest node, which connects large groups of
copies; later with two centres drawn anew for each band, for pairs that are still in
different components.  Such a pair must pass the signatures' estimate and then the comparison
of the full shingle sets.  At last, all nodes of a bucket that are still in different components
are compared by their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.shingles import mix, shingle_set
from landfall.llm.tables import materialize

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Members of one centre that are compared in one group.
CHUNK = 64
#: Shingles of the centres that one task holds; a longer text is held by itself.
CHUNK_SHINGLES = 2_000_000
#: Standard deviations by which an estimate may fall short of the threshold.
SLACK = 4.5
#: Bits of the map that tells which rows a join may need; it has at most a 64th as many rows.
SIEVE_BITS = 1 << 25

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (HASHES, 2), dtype=np.uint64)
_ROW_KEYS = np.random.default_rng(8).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of each band and one byte of each minimum, for estimates.

    Both are hashes of whole minima.  In a large set all minima are small, so their leading bits
    alone would agree between unrelated texts.
    """
    low = shingles & np.uint64(0xFFFFFFFF)
    best = np.full(HASHES, 2**64 - 1, np.uint64)
    for start in range(0, len(low), 4096):
        part = low[start : start + 4096]
        values = part * _FACTORS[:, :1]
        values += _FACTORS[:, 1:]
        np.minimum(best, values.min(axis=1), out=best)
    best = mix(best)
    bands = mix((best.reshape(BANDS, ROWS) * _ROW_KEYS).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    return bands.view(np.int64), best.astype(np.uint8)


def _sketcher(words: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                if len(found):
                    bands, short = signature(found)
                    rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bands, short.tobytes()))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "fingerprint", "bands", "bytes"])
            out.insert(0, "id", batch["id"].array)
            yield out

    return sketch


def _sifted(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``table`` without most rows whose key isn't in ``wanted``, so that a join shuffles fewer.

    Each wanted key sets one bit of a map of fixed size, which is broadcast.  No wanted row is lost;
    the more keys are wanted, the more others pass as well, and the join after this drops them.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    word, mask = F.shiftright(bit, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) AS int))")
    marks = wanted.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_mask"))
    return table.join(F.broadcast(marks), (word == F.col("_word")) & (mask.bitwiseAND(F.col("_mask")) != 0), "left_semi")


def _plausible(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose signatures agree about as often as the threshold asks."""
    least = threshold - SLACK * (threshold * (1 - threshold) / HASHES) ** 0.5

    @F.pandas_udf("boolean")
    def agree(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, HASHES) for x in (left, right))
        return pd.Series((a == b).mean(axis=1) >= least)

    short = nodes.select("node", "bytes")
    pairs = materialize(pairs, "pairs")
    left = short.withColumnRenamed("bytes", "_left")
    right = short.select(F.col("node").alias("center"), F.col("bytes").alias("_right"))
    return (pairs.join(_sifted(left, "node", pairs), "node").join(_sifted(right, "center", pairs), "center")
            .where(agree("_left", "_right")).select("center", "node"))


def _confirmer(words: int, threshold: float):
    percent = round(threshold * 100)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, centre_set = None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for center, chunk, is_member, node, text in batch.itertuples(index=False, name=None):
                found = shingle_set(text, words)
                if not is_member:
                    current, centre_set = (center, chunk), found
                elif current == (center, chunk):
                    both = len(np.intersect1d(centre_set, found, assume_unique=True))
                    if 100 * both >= percent * (len(centre_set) + len(found) - both):
                        links.append((center, node))
            yield pd.DataFrame(links, columns=["center", "node"]).astype("int64")

    return confirm


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (center, node) whose full shingle sets reach the threshold.

    A centre with many members is dealt out in chunks, each with a copy of the centre's text,
    and each chunk is read in order with only the centre's set in memory.
    """
    chunks = pairs.groupBy("center").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    members = pairs.join(chunks, "center").select(
        "center", F.pmod(F.xxhash64("node"), "chunks").alias("chunk"), F.lit(True).alias("is_member"),
        F.col("node").alias("id"))
    centres = chunks.select("center", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
                            F.lit(False).alias("is_member"), F.col("center").alias("id"))
    # Written out, so that the planner knows the size and leaves the texts in place where it is small.
    wanted = materialize(members.union(centres), "comparisons")
    texts = _sifted(docs, "id", wanted).join(wanted, "id").select("center", "chunk", "is_member", "id", "text")
    return (texts.repartition("center", "chunk").sortWithinPartitions("center", "chunk", "is_member")
            .mapInPandas(_confirmer(words, threshold), "center long, node long"))


def _meeter(words: int, threshold: float):
    percent = round(threshold * 100)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, centres, index = None, [], None
        for batch in batches:
            links = []
            for bucket, row, column, is_member, node, component, text in batch.itertuples(index=False, name=None):
                if current != (bucket, row, column):
                    current, centres, index = (bucket, row, column), [], None
                found = shingle_set(text, words)
                if not is_member:
                    centres.append((node, component, found))
                    continue
                if not centres:
                    continue
                if index is None:
                    nodes, components = (np.array([c[i] for c in centres]) for i in (0, 1))
                    sizes = np.array([len(c[2]) for c in centres])
                    shingles = np.concatenate([c[2] for c in centres])
                    order = np.argsort(shingles, kind="stable")
                    index, owners = shingles[order], np.repeat(np.arange(len(centres)), sizes)[order]
                    centres = [None]  # The index holds all that is needed of them.
                begin = np.searchsorted(index, found)
                count = np.searchsorted(index, found, "right") - begin
                # Places begin, begin + 1, ... of each shingle that centres have as well.
                places = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
                both = np.bincount(owners[places], minlength=len(nodes))
                near = (100 * both >= percent * (sizes + len(found) - both)) & (components != component)
                links += [(center, node) for center in nodes[near].tolist()]
            yield pd.DataFrame(links, columns=["center", "node"]).astype("int64")

    return meet


def remaining_links(members: DataFrame, docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (center, node) between all nodes of a bucket that are in different components.

    ``members`` has the columns bucket, node, component and n_shingles.  All nodes outside a bucket's
    most frequent component are compared with all nodes of the bucket.  The two sides are dealt into
    the rows and columns of a grid, so that no task holds or reads a whole bucket; a task has one
    row's shingles in memory and reads the column's texts one by one.  The sides of the grid grow with
    the square root of the bucket, and with them the copies of each text.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    buckets = parts.groupBy("bucket").agg(
        F.max(F.struct("n", "component", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"),
    ).where("n > main.n").select(
        "bucket", F.col("main.component").alias("main"),
        F.greatest(F.ceil(F.sqrt((F.col("n") - F.col("main.n")) / CHUNK)),
                   F.ceil((F.col("size") - F.col("main.size")) / CHUNK_SHINGLES)).alias("rows"),
        F.ceil(F.sqrt(F.col("n") / CHUNK)).alias("columns"))
    dealt = members.join(buckets, "bucket")
    row, column = (F.pmod(F.xxhash64("node", F.lit(c)), c) for c in ("rows", "columns"))

    def each(count):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    centres = dealt.where("component != main").select(
        "bucket", row.alias("row"), each("columns").alias("column"), F.lit(False).alias("is_member"),
        F.col("node").alias("id"), "component")
    others = dealt.select("bucket", each("rows").alias("row"), column.alias("column"), F.lit(True).alias("is_member"),
                          F.col("node").alias("id"), "component")
    wanted = materialize(centres.union(others), "comparisons")
    texts = _sifted(docs, "id", wanted).join(wanted, "id").select(
        "bucket", "row", "column", "is_member", "id", "component", "text")
    return (texts.repartition("bucket", "row", "column").sortWithinPartitions("bucket", "row", "column", "is_member")
            .mapInPandas(_meeter(words, threshold), "center long, node long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, threshold: float = 0.75) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``threshold`` (in whole hundredths); a component is named after its smallest id,
    whose document is the one kept.  Null and empty texts, or texts of white space, have no
    shingles and stay alone.  Ids are integers; rows that share an id count as one document,
    and a row without an id is kept with a null component.  An empty table gives no rows.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sketches = materialize(docs.mapInPandas(
        _sketcher(words), "id long, n_shingles long, fingerprint binary, bands array<long>, bytes binary"), "sketches")
    nodes = materialize(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("fingerprint").agg(
        F.min("id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "bytes")]), "nodes")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    draw = F.struct(F.xxhash64("bucket", "node").alias("h"), "node")
    centres = buckets.groupBy("bucket").agg(
        F.min("node").alias("first"), F.min(draw)["node"].alias("low"), F.max(draw)["node"].alias("high"),
    ).where("low != high")
    meetings = materialize(buckets.join(centres, "bucket").select("node", "first", "low", "high").distinct(), "meetings")

    first = meetings.where("first != node").select(F.col("first").alias("center"), "node").distinct()
    links = materialize(confirmed(_plausible(first, nodes, threshold), docs, words, threshold), "confirmed")
    labels = connected_components(links)

    of_node = labels.select("node", F.col("component").alias("_node"))
    of_center = labels.select(F.col("node").alias("center"), F.col("component").alias("_center"))
    apart = (meetings.select("node", F.explode(F.array("low", "high")).alias("center")).where("center != node")
             .select(F.greatest("center", "node").alias("node"), F.least("center", "node").alias("center")).distinct()
             .join(first, ["center", "node"], "left_anti")
             .join(of_node, "node", "left").join(of_center, "center", "left")
             .where(F.coalesce("_node", "node") != F.coalesce("_center", "center")).select("center", "node"))
    apart = materialize(_plausible(apart, nodes, threshold), "apart")
    if not apart.isEmpty():
        links = links.union(materialize(confirmed(apart, docs, words, threshold), "confirmed"))
        labels = connected_components(links)

    # Centres have met all others of their bucket; the rest meets here, as far as it isn't connected yet.
    rest = meetings.where("node NOT IN (first, low, high)").select(F.xxhash64("first", "low", "high").alias("bucket"), "node")
    rest = materialize(rest.join(labels, "node", "left").join(nodes.select("node", "n_shingles"), "node").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"), "n_shingles"), "rest")
    more = materialize(remaining_links(rest, docs, words, threshold), "confirmed")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    components = nodes.join(labels, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.select("id", "n_shingles", "fingerprint").join(components, "fingerprint", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
