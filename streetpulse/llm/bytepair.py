"""Exact byte-level BPE for many texts at once.

Spaces end words for this kind of tokenizer: a text may be cut wherever a non-space is followed by white
space, and the parts encode independently. So each distinct part of a batch ("unit": white space and the word
after it) is encoded once, and the ids of whole texts are gathered from these. Every batch is decoded again
and compared with its bytes, so that two units with equal hashes cannot go unnoticed.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

from streetpulse.llm.words import span_hashes

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How this family of tokenizers splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Memory for the distinct units that a worker remembers between batches.
CACHE_BYTES = 8 << 20
UNIT_BYTES, ID_BYTES = 24, 4


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _letter_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files of this kind."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of pool[starts[i]:starts[i] + lengths[i]]."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class BytePairs:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _letter_bytes()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.longest_special = max(map(len, special), default=0)
        tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(t) for t in table], dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(table), dtype=np.uint8)
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._n = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; strings of special tokens become their ids."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes of a run of ids."""
        return gather(self._bytes, self._starts[ids], self.lengths[ids])

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               joined: np.ndarray) -> None:
        """Encode new units; those marked `joined` begin and end so that they can be encoded as one text."""
        parts, counts = [], np.zeros(len(keys), dtype=np.int64)
        if joined.any():
            lengths = (ends - starts)[joined]
            ids = self.encode(gather(data, starts[joined], lengths).tobytes().decode())
            token_ends = np.cumsum(self.lengths[ids])
            counts[joined] = np.diff(np.searchsorted(token_ends, np.cumsum(lengths), "right"), prepend=0)
            parts.append(ids)
        rest = np.flatnonzero(~joined)
        for i in rest:
            parts.append(self.encode(data[starts[i]:ends[i]].tobytes().decode()))
            counts[i] = len(parts[-1])
        order = np.concatenate([np.flatnonzero(joined), rest])
        at = np.empty(len(keys), dtype=np.int64)
        at[order] = len(self._pool) + np.cumsum(counts[order]) - counts[order]
        self._pool = np.concatenate([self._pool, *parts])
        keys = np.concatenate([self._keys, keys])
        order = np.argsort(keys, kind="stable")
        self._keys, self._at, self._n = (keys[order], np.concatenate([self._at, at])[order],
                                         np.concatenate([self._n, counts])[order])

    def encode_texts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts data[bounds[i]:bounds[i + 1]], and the bounds of each text's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        # Printable ASCII or the end of a two-byte letter. White space beyond ASCII has lead byte C2 or three
        # bytes, and stays inside its unit.
        solid = (data > 32) & (data < 127)
        solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = space[1:] & solid[:-1]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, at, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        if not known.all():
            if UNIT_BYTES * len(self._keys) + ID_BYTES * len(self._pool) > CACHE_BYTES:
                self._forget()
                known[:] = False
            new = at[~known]
            self._learn(data, keys[~known], starts[new], ends[new], space[starts[new]] & solid[ends[new] - 1])
            place = np.searchsorted(self._keys, keys)
        counts = self._n[place][unit]
        ids = gather(self._pool, self._at[place][unit], counts)
        id_bounds = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)]
        if not np.array_equal(self.decode(ids), data):
            texts = [self.encode(data[a:b].tobytes().decode()) for a, b in zip(bounds[:-1], bounds[1:])]
            return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        return ids, id_bounds


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a file, loaded once in each Python process."""
    return BytePairs(path)
