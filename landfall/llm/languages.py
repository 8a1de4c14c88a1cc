"""Languages of words in mixed text, by a linear-chain conditional random field.

A word's features are its affixes, its letter pairs and triples, and the word itself, which serves
as a learned lexicon.  Weights and the transitions between languages are learned together
from text whose languages change every few words.  Forward and backward messages then give
each word its probabilities.

Messages run over many texts at once: the words of a batch form one chain that starts anew
at each text.  The chain is cut into equal segments; first every segment's effect on the
message that enters it is worked out, then the messages inside all segments side by side.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About as many documents of each language serve the fit.
FIT_DOCUMENTS = 400
#: Parts of that sample that are fitted side by side; their weights are averaged.
FIT_PARTS = 4
#: Partitions for them; the numbers of four parts hash to different ones of seven.
FIT_PARTITIONS = 7
FIT_STEPS = 40
BUCKETS = 1 << 15
#: Words of a run in one language, on average, in the text made for the fit.
RUN_WORDS = 15
#: Words whose scores a process keeps, and words that go through one call.
KEPT_WORDS, CHAIN_WORDS = 400_000, 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return _LETTERS.findall(text.lower()) if text else []


def word_features(word: str) -> list[int]:
    """Hashed affixes, letter n-grams and the word itself."""
    w = f"<{word[:40]}>"
    grams = {w[:2], w[:3], w[:4], w[-2:], w[-3:], w[-4:], "=" + word}
    grams.update(w[i : i + 2] for i in range(len(w) - 1))
    grams.update(w[i : i + 3] for i in range(len(w) - 2))
    return [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def messages(scores: np.ndarray, starts: np.ndarray, step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward messages, each scaled to sum to one, along chains laid end to end.

    ``scores`` (words by labels) are positive, ``starts`` marks each chain's first word, ``step`` moves a
    message on by a word and ``first`` is the message before a chain's first word.
    """
    count, labels = scores.shape
    length = max(1, int(np.sqrt(count / 8)))
    segments = -(-count // length)
    padded = np.ones((segments * length, labels))
    padded[:count] = scores
    begins = np.zeros(segments * length, bool)
    begins[:count] = starts
    padded, begins = padded.reshape(segments, length, labels), begins.reshape(segments, length)
    effect = np.broadcast_to(np.eye(labels), (segments, labels, labels)).copy()
    for t in range(length):
        effect = np.where(begins[:, t, None, None], effect.sum(2, keepdims=True) * first, effect @ step)
        effect *= padded[:, t, None, :]
        effect /= effect.sum((1, 2), keepdims=True)
    entering = np.empty((segments, labels))
    current = first
    for s in range(segments):
        entering[s] = current
        current = current @ effect[s]
        current = current / current.sum()
    out = np.empty_like(padded)
    for t in range(length):
        entering = np.where(begins[:, t, None], first, entering @ step) * padded[:, t]
        entering /= entering.sum(1, keepdims=True)
        out[:, t] = entering
    return out.reshape(-1, labels)[:count]


def forward_backward(scores: np.ndarray, starts: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the forward and backward messages behind them."""
    labels = scores.shape[1]
    even = np.full(labels, 1 / labels)
    forward = messages(scores, starts, step, even)
    ends = np.append(starts[1:], True)
    backward = messages(scores[::-1], ends[::-1], step.T, even)[::-1]
    both = forward * backward / scores
    return both / both.sum(1, keepdims=True), forward, backward


def _mixed_text(texts: list[tuple[int, list[str]]], random: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Words and labels of all texts, cut into short runs that are shuffled."""
    runs = []
    for label, words in texts:
        cuts = np.cumsum(random.geometric(1 / RUN_WORDS, 2 * len(words) // RUN_WORDS + 2))
        bounds = [0, *cuts[cuts < len(words)], len(words)]
        runs += [(label, words[a:b]) for a, b in pairwise(bounds)]
    order = random.permutation(len(runs))
    words = [w for i in order for w in runs[i][1]]
    return words, np.repeat([runs[i][0] for i in order], [len(runs[i][1]) for i in order])


def fit_part(texts: list[tuple[int, list[str]]], labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and log transitions that make the labels of mixed text likely, by gradient steps."""
    words, truth = _mixed_text(texts, np.random.default_rng(5))
    kinds, kind = np.unique(words, return_inverse=True)
    features = [word_features(w) for w in kinds]
    widths = np.array([len(f) for f in features])
    flat, begins = np.concatenate(features), np.concatenate([[0], np.cumsum(widths)[:-1]])
    starts = np.zeros(len(words), bool)
    starts[::200] = True
    inner = np.flatnonzero(~starts)
    weights, moves = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    seen, seen_moves = np.full((BUCKETS, labels), 1e-8), np.full((labels, labels), 1e-8)
    target = np.eye(labels)[truth]
    observed = np.bincount(truth[inner - 1] * labels + truth[inner], minlength=labels**2).reshape(labels, labels)
    for _ in range(FIT_STEPS):
        sums = np.add.reduceat(weights[flat], begins) / np.sqrt(widths)[:, None]
        scores = np.exp(np.clip(sums, -30, 30))[kind]
        step = np.exp(moves)
        chance, forward, backward = forward_backward(scores, starts, step)
        missing = np.stack([np.bincount(kind, (target - chance)[:, y], len(kinds)) for y in range(labels)], 1)
        missing = np.repeat(missing / np.sqrt(widths)[:, None], widths, 0)
        slope = np.stack([np.bincount(flat, missing[:, y], BUCKETS) for y in range(labels)], 1) / len(words) - 1e-6 * weights
        norm = np.einsum("ti,ij,tj->t", forward[inner - 1], step, backward[inner])
        expected = (forward[inner - 1] / norm[:, None]).T @ backward[inner] * step
        slope_moves = (observed - expected) / len(words)
        seen += slope**2
        seen_moves += slope_moves**2
        weights += 0.3 * slope / np.sqrt(seen)
        moves += 0.3 * slope_moves / np.sqrt(seen_moves)
    return weights, moves


@dataclass(frozen=True)
class LanguageModel:
    names: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray


def fit(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from whole texts whose language is known; rows with a null in either column are left out.

    A hash of the text picks about ``FIT_DOCUMENTS`` documents of each language, or all there are.
    """
    known = labelled.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").alias("language")).dropna()
    counts = dict(known.groupBy("language").count().collect())
    names = tuple(sorted(counts))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for n in names for x in (n, min(1.0, FIT_DOCUMENTS / counts[n]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = known.where(draw < shares[F.col("language")])
    number = {n: i for i, n in enumerate(names)}

    def learn(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = sorted((number[x], letter_words(t)) for t, x in zip(rows["text"], rows["language"], strict=True))
        texts = [(y, words) for y, words in texts if words]
        fitted = [(*key, *(a.tobytes() for a in fit_part(texts, len(names))))] if texts else []
        return pd.DataFrame(fitted, columns=["part", "weights", "moves"])

    # Each part sends a whole model to the driver.  Groups keep their number however many partitions a session deals them to.
    dealt = sample.withColumn("part", F.pmod(F.hash(F.xxhash64("text")), F.lit(FIT_PARTS))).repartition(FIT_PARTITIONS, "part")
    models = dealt.groupBy("part").applyInPandas(learn, "part int, weights binary, moves binary")
    parts = sorted(models.collect(), key=lambda p: p["part"])
    if not parts:
        return LanguageModel(names, np.zeros((BUCKETS, len(names))), np.zeros((len(names), len(names))))
    weights, moves = (np.mean([np.frombuffer(p[i]) for p in parts], 0).reshape(-1, len(names)) for i in ("weights", "moves"))
    return LanguageModel(names, weights, moves)


class _Labeller:
    """Scores words and labels texts; keeps the scores of words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model, self.step = model, np.exp(model.moves)
        self.rows: dict[str, int] = {}
        self.scores = np.ones((0, len(model.names)))

    def _learn(self, new: list[str]) -> None:
        features = [word_features(w) for w in new]
        widths = np.array([len(f) for f in features])
        sums = np.add.reduceat(self.model.weights[np.concatenate(features)], np.cumsum(widths) - widths)
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, np.exp(np.clip(sums / np.sqrt(widths)[:, None], -30, 30))])

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Each text's mean word probabilities.  No text may be empty."""
        new = {w for words in texts for w in words if w not in self.rows}
        if new:
            if len(self.rows) + len(new) > KEPT_WORDS:
                self.rows, self.scores = {}, self.scores[:0]
                new = {w for words in texts for w in words}
            self._learn(sorted(new))
        sizes = np.array([len(words) for words in texts])
        rows = np.fromiter((self.rows[w] for words in texts for w in words), np.int64, sizes.sum())
        begins = np.cumsum(sizes) - sizes
        starts = np.zeros(len(rows), bool)
        starts[begins] = True
        chance = forward_backward(self.scores[rows], starts, self.step)[0]
        return np.add.reduceat(chance, begins) / sizes[:, None]


def language_shares(model: LanguageModel, text: Column | str) -> Column:
    """A column of structs: ``language`` with the largest share of words, its share as ``score``, and all ``shares``.

    The shares are an array in the order of ``model.names``.  A null text, or one without a letter, is
    ``und`` with a score of 0, and so is every text if the model knows no language.
    """
    labellers: list[_Labeller] = []

    @F.pandas_udf("language string, score double, shares array<double>")
    def label(texts: pd.Series) -> pd.DataFrame:
        if not labellers:
            labellers.append(_Labeller(model))
        out: list[tuple] = [("und", 0.0, None)] * len(texts)
        waiting: list[tuple[int, list[str]]] = []

        def settle() -> None:
            for (i, _), share in zip(waiting, labellers[0].shares([w for _, w in waiting]), strict=True):
                out[i] = model.names[share.argmax()], float(min(share.max(), 1)), share
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            words = [w for w in letter_words(text) if w.isalpha() or any(map(str.isalpha, w))] if model.names else []
            if words:
                waiting.append((i, words))
                size += len(words)
                if size > CHAIN_WORDS:
                    settle()
                    size = 0
        if waiting:
            settle()
        return pd.DataFrame(out, columns=["language", "score", "shares"])

    return label(text)
