"""Token ids of texts, fast for corpora whose words recur."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Texts are encoded together up to this many characters; a longer text is encoded alone.
CHUNK_CHARS = 16_000_000
_MARK = "\x01"
#: Characters that, in a word, leave the splitting to the tokenizer: separators that not all rules see
#: alike, the mark, and those from which on texts may have to be composed or Unicode versions differ.
_UNFAMILIAR = r"[\x01\x1c-\x1f]|[^\x{0}-\x{24f}]"


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _piece_pattern(rules: dict) -> regex.Pattern | None:
    """The pattern whose matches in a lower-cased word a byte-level tokenizer encodes one by one, if it works so."""
    steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
    parts = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [p["type"] for p in parts] != ["Split", "ByteLevel"]:
        return None
    split, byte_level = parts
    if split["behavior"] != "Removed" or not split["invert"] or byte_level["add_prefix_space"] or byte_level["use_regex"]:
        return None
    return regex.compile(split["pattern"]["Regex"])


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, for tokenizers that drop white space.

    Such a tokenizer treats each run of other characters by itself, so each different word is encoded once
    for all texts of a chunk.  Where the tokenizer's rules allow, so is each different piece of the
    words, as many words differ only in case or in the punctuation around them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids[0]
        self.pattern = _piece_pattern(json.loads(self.tokenizer.to_str()))
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_UNFAMILIAR, *special]) if self.pattern else ""

    def _by_tokenizer(self, words: list[str]) -> pa.ListArray:
        """Words encoded together, told apart by a mark that is a token of its own."""
        found = {w: self.tokenizer.encode(w, add_special_tokens=False).ids for w in words if _MARK in w}
        plain = [w for w in words if _MARK not in w]
        for start in range(0, len(plain), 200):
            group = plain[start : start + 200]
            ids = np.array(self.tokenizer.encode(f" {_MARK} ".join(group), add_special_tokens=False).ids)
            ends = np.flatnonzero(ids == self.mark)
            found.update(zip(group, [part[i > 0 :] for i, part in enumerate(np.split(ids, ends))], strict=True))
        return pa.array([found[w] for w in words], pa.list_(pa.uint32()))

    def _by_pieces(self, words: list[str]) -> pa.ListArray:
        pieces = pa.array(self.pattern.findall(f" {_MARK} ".join(words).lower()), pa.string()).dictionary_encode()
        tokenize, ids, bounds = self.tokenizer.model.tokenize, [], [0]
        for piece in pieces.dictionary.to_pylist():
            if piece != _MARK:
                if not (piece.isascii() and piece.isprintable()):
                    piece = self.byte_level.pre_tokenize_str(piece)[0][0]
                ids += [t.id for t in tokenize(piece)]
            bounds.append(len(ids))
        found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.uint32())).take(pieces.indices)
        marks = np.flatnonzero(pieces.indices.to_numpy() == pieces.dictionary.index(_MARK).as_py())
        bounds = np.concatenate([[0], marks, [len(pieces)]])
        return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[bounds], pa.int32()), found.values)

    def _encode_chunk(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        different = words.dictionary
        odd = pc.match_substring_regex(different, self.whole).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays([
            self._by_pieces(different.filter(pa.array(~odd)).to_pylist()) if not odd.all() else pa.array([], pa.list_(pa.uint32())),
            self._by_tokenizer(different.filter(pa.array(odd)).to_pylist())])
        place = np.empty(len(different), np.int64)
        place[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(different))
        found = ids.take(pa.array(place[words.indices.to_numpy()]))
        bounds = found.offsets.to_numpy()[split.offsets.to_numpy()] * 4
        data = found.values.to_numpy().astype("<u4", copy=False).tobytes()
        return [data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for null."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text)
            size += len(text or "")
            if size > CHUNK_CHARS:
                yield from self._encode_chunk(pa.array(chunk, pa.string()))
                chunk, size = [], 0
        if chunk:
            yield from self._encode_chunk(pa.array(chunk, pa.string()))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
