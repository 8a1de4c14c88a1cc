"""Documents in flat token files, found by scanning for the end-of-document id.

The files hold nothing but token ids.  Tasks read blocks of fixed size and list the ends they
find; a scan over the blocks of a file then tells each block where the document that
reaches into it began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tables import materialize

BLOCK_TOKENS = 1 << 21


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a URI as Hadoop writes it."""
    scheme, colon, rest = path.partition(":")
    if colon and not rest.startswith("//"):
        path = f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(path)


def _scanner(end_id: int, kind: str, block_tokens: int):
    width = np.dtype(kind).itemsize

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block in batch.itertuples(index=False, name=None):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    first = block * block_tokens
                    data = file.read_at(block_tokens * width, first * width)
                ids = np.frombuffer(data[: len(data) // width * width], kind)
                ends = np.flatnonzero(ids == end_id) + first
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends], "stop": [first + len(ids)]})

    return scan


def document_tokens(spark: SparkSession, folder: str, end_id: int, kind: str = "<u2",
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the flat token files in ``folder``.

    Columns: ``path``, ``document`` (its number in the file, from 0), ``start`` (its first token's place)
    and ``tokens`` (with its end).  Tokens after a file's last end are a document without one.  ``kind``
    is the ids' numpy type.  Empty files have no documents; bytes that don't make up a whole id at the end
    of a file are ignored.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(f"length >= {width}")
    blocks = files.select("path", F.explode(F.sequence(
        F.lit(0), F.floor((F.floor(F.col("length") / width) - 1) / block_tokens).cast("int"))).alias("block"))
    scanned = materialize(blocks.repartition("path", "block").mapInPandas(
        _scanner(end_id, kind, block_tokens), "path string, block int, ends array<long>, stop long"), "token-ends")
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The scan over a file's blocks carries one small row for each block, not the ends.
    carried = scanned.select("path", "block", F.size("ends").alias("n"), last.alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("begin"))
    sizes = files.select("path", F.floor(F.col("length") / width).alias("size"))
    none = F.array().cast("array<long>")
    bounds = scanned.join(carried, ["path", "block"]).join(sizes, "path").select("path", "number", F.concat(
        F.array("begin"), F.transform("ends", lambda e: e + 1),
        F.when((F.col("stop") == F.col("size")) & (F.coalesce(last + 1, "begin") < F.col("stop")), F.array("stop"))
        .otherwise(none)).alias("bounds"))
    return bounds.select("path", "number", "bounds", F.posexplode(
        F.slice("bounds", F.lit(2), F.size("bounds"))).alias("i", "end")).select(
        "path", (F.col("number") + F.col("i")).alias("document"), F.get("bounds", F.col("i")).alias("start"),
        (F.col("end") - F.get("bounds", F.col("i"))).alias("tokens"))
