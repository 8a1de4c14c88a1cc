"""Stretches of a text in which the same words come round again and again, by string synchronising sets.

At each dyadic scale t, a hash picks few positions by nothing but the 2t words that follow them, so equal
passages have their picked positions in the same places.  Within a run of period q, where t <= q < 2t, the next
picked position with an equal context is exactly q words away: such pairs propose the periods, and the
words themselves then confirm a run and give its ends.  Passages with a period far below t would pick too many
positions.  They are found before, the shortest periods by direct comparison, and pick none.

All texts of a chunk are searched together, with marks between them that equal no word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.llm.shingles import mix

#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: The first scale; shorter periods are found by direct comparison.
FIRST_SCALE = 8
#: Texts are searched together up to this many bytes; a longer text is searched alone.
CHUNK_BYTES = 4_000_000
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_NEVER = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row, from block-wise minima of both directions."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, _NEVER)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def _first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common at their start."""
    size, step, done = min(len(a), len(b)), 64, 0
    while done < size:
        differs = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + len(differs), 2 * step
    return size


def _confirmed(words: np.ndarray, at: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs around positions with a proposed period, each extended as far as the words agree."""
    found = []
    order = np.lexsort((at, periods))
    at, periods = at[order], periods[order]
    i = 0
    while i < len(at):
        start, period = int(at[i]), int(periods[i])
        end = start + _first_difference(words[start:], words[start + period :])
        begin = start - _first_difference(words[:start][::-1], words[: start + period][::-1])
        if end - begin + period >= LEAST_PERIODS * period:
            found.append((begin, end - begin + period, period))
        # Further proposals of this period within the same stretch would find it again.
        same = np.searchsorted(periods, period, "right")
        i = max(i + 1, i + int(np.searchsorted(at[i:same], end)))
    return found


def _short_periods(words: np.ndarray) -> list[np.ndarray]:
    found = []
    for period in range(1, FIRST_SCALE):
        equal = np.zeros(max(len(words) - period, 0) + 2, bool)
        equal[1:-1] = words[:-period] == words[period:]
        begin, end = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
        length = end - begin + period
        long = length >= max(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.column_stack([begin, length, np.full(len(begin), period)])[long])
    return found


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds the texts' words as numbers, each text followed by a number that occurs nowhere else;
    ``sizes`` counts the words of each text, that mark included.
    """
    found = _short_periods(words)
    place = np.arange(len(words))
    size_at = np.repeat(sizes, sizes)
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    scale = 1
    while True:
        if scale >= FIRST_SCALE:
            # From here on only texts matter that can hold four periods of this scale.
            fit = size_at > LEAST_PERIODS * scale
            if not fit.all():
                place, size_at, codes = place[fit], size_at[fit], codes[fit]
            if not len(place):
                break
        longer = mix(codes[:-scale] * _STEP + codes[scale:])
        if scale >= FIRST_SCALE:
            known = np.concatenate(found)
            ruled = known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale)]
            order = codes
            if len(ruled):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, ruled[:, 0], 1)
                np.add.at(change, ruled[:, 0] + ruled[:, 1] - scale + 1, -1)
                order = np.where(np.cumsum(change)[place] > 0, _NEVER, codes)
            least = sliding_minimum(order, scale + 1)[: len(longer)]
            picked = np.flatnonzero((least != _NEVER) & ((order[: len(least)] == least) | (order[scale:][: len(least)] == least)))
            picked = picked[np.argsort(longer[picked], kind="stable")]
            distance = np.diff(picked)
            pair = (longer[picked[1:]] == longer[picked[:-1]]) & (distance >= scale) & (distance < 2 * scale)
            runs = _confirmed(words, place[picked[:-1][pair]], distance[pair])
            found.append(np.array(runs, np.int64).reshape(-1, 3))
        # The last positions have no longer context; none of them can start one within its text either.
        codes = np.concatenate([longer, mix(place[-scale:].astype(np.uint64) + _STEP)])
        scale *= 2
    runs = np.concatenate(found)
    # A stretch also repeats with multiples of its period; only the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(texts: pa.Array) -> pa.Array:
    """Runs and collapsed texts of one chunk."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    words, bounds = words.filter(filled), before[bounds]
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    sizes = np.diff(bounds)
    marks = np.arange(len(sizes)) + len(codes)
    runs = find_runs(np.insert(codes, bounds[1:], marks), sizes + 1)

    starts = bounds[:-1] + np.arange(len(sizes))
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] - owner + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] - owner + runs[:, 1], -1)
    kept = np.cumsum(repeated)[:-1] == 0
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - starts[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"])


def _search(texts: pa.Array) -> pa.Array:
    texts = pc.cast(texts, pa.string())
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    parts, start = [], 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
        parts.append(_searched(texts.slice(start, end - start)))
        start = end
    return pa.concat_arrays(parts)


def word_runs(text: Column | str) -> Column:
    """A struct of ``runs`` and ``collapsed`` for each text.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of words with smallest period
    ``period``, at least six words and four periods long, that can't be extended; ``runs`` has all of them by
    ``start`` and ``period``.  ``collapsed`` has the words, joined by single spaces, without those that lie
    in a run after its first period.  Null, empty and blank texts have no runs and collapse to an empty text.
    """
    return F.arrow_udf(_search, FOUND)(text)
