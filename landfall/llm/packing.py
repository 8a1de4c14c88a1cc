"""Packing documents into training sequences of balanced attention cost.

A document costs a linear share for its tokens and a quadratic one for attention within it.
Documents go, dearest first, to the cheapest sequence that has room.  Each task packs what it
reads, a bounded pool at a time, so nothing is shuffled and memory doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tokens import default_tokenizer, encoder

CAPACITY = 4096
#: Sequences that a pool fills.
POOL = 256
#: Cost of a token, and of a pair of tokens in one document.
LINEAR, QUADRATIC = 1.0, 1 / 2048
#: A document in wait: (row, start, length).
Piece = tuple[int, int, int]
Placed = list[tuple[int, int, int, int, int]]


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    return LINEAR * tokens + QUADRATIC * tokens * tokens


def fill(pieces: list[Piece], sequences: int, capacity: int) -> tuple[Placed, list[Piece]]:
    """Fill sequences completely: placed (sequence, offset, row, start, length), and what is left over.

    ``pieces`` holds at least as many tokens as the sequences take.  A piece that fits nowhere
    is cut; its first part fills the roomiest sequence.
    """
    free, costs = np.full(sequences, capacity), np.zeros(sequences)
    placed: Placed = []
    left: list[Piece] = []
    for row, start, length in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        while length:
            fits = free >= length
            if fits.any():
                best = int(np.where(fits, costs, np.inf).argmin())
            else:
                best = int(free.argmax())
            part = min(length, int(free[best]))
            if not part:
                left.append((row, start, length))
                break
            placed.append((best, capacity - int(free[best]), row, start, part))
            free[best] -= part
            costs[best] += cost(part)
            start, length = start + part, length - part
    return placed, left


def powers(tokens: int) -> list[int]:
    """The powers of two that add up to a number, largest first."""
    return [1 << i for i in range(tokens.bit_length() - 1, -1, -1) if tokens >> i & 1]


def _packer(tokenizer: str, end_id: int, capacity: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 32
        docs: dict[int, tuple] = {}
        waiting: list[Piece] = []
        tokens = count = 0

        def rows(placed: Placed) -> pd.DataFrame:
            return pd.DataFrame([
                (docs[row][0], start, length, docs[row][1][4 * start : 4 * (start + length)],
                 len(docs[row][1]) // 4, sequence + place, offset)
                for place, offset, row, start, length in placed
            ], columns=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for key, ids in zip(batch["id"].array, encode(batch["text"]), strict=True):
                ids += end
                docs[count] = (key, ids)
                waiting.append((count, 0, len(ids) // 4))
                tokens += len(ids) // 4
                count += 1
                while tokens >= POOL * capacity:
                    placed, waiting = fill(waiting, POOL, capacity)
                    yield rows(placed)
                    sequence += POOL
                    tokens = sum(p[2] for p in waiting)
                    docs = {p[0]: docs[p[0]] for p in waiting}
        # The rest fills whole sequences, and then shorter ones that need no padding either.
        for size, number in ((capacity, tokens // capacity), *((p, 1) for p in powers(tokens % capacity))):
            if number:
                placed, waiting = fill(waiting, number, size)
                yield rows(placed)
                sequence += number

    return pack


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``capacity`` tokens.

    Columns: the id, ``start`` and ``length`` (in the document's ids), ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence).  Each document ends with
    ``end_id``; null and empty texts consist of it alone.  Every id lies in exactly one piece.  Sequences
    are full, or end a partition with the length of a power of two; an empty table gives no rows.
    ``tokenizer`` is a file for the tokenizers library, of a kind that drops white space.
    """
    key = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInPandas(
        _packer(tokenizer or default_tokenizer(), end_id, capacity),
        f"id {key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)
