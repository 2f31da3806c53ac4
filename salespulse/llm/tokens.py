"""Token ids of many texts at once, by a byte-level BPE tokenizer file.

A text is cut before every single white-space character that stands between two others. No token
reaches across such a cut, so each piece has the same ids wherever it occurs, and a worker
tokenizes a piece once, however often it comes again. Pieces are told apart by 64-bit hashes.
"""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer

from .words import blocks, byte_table, mix, powers

_BYTES = byte_table(b"", lower=False)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# UTF-8 of white space beyond ASCII that stands alone, and the lead of the rest.
_WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
_WIDE_GROUP = b"\xe2\x80"
# Pieces that a worker remembers, at about 50 bytes each; beyond this it starts anew. Results don't depend on it.
MAX_PIECES = 2_000_000
# New pieces tokenized as one text; the tokenizer is slower with much shorter or longer ones.
_RUN = 200


def _has_wide_space(text: bytes) -> bool:
    return any(s in text for s in _WIDE_SPACE) or _WIDE_GROUP in text and any(
        c.isspace() for c in text.decode("utf-8", "replace") if c >= " ")


class PieceTable:
    """Ids of pieces by 64-bit key: an open-addressing hash table that looks up whole arrays of keys at once."""

    def __init__(self):
        self.size = self.pooled = 0
        self.first, self.count = np.zeros(1 << 15, np.int32), np.zeros(1 << 15, np.int32)
        self.pool = np.zeros(1 << 17, np.uint32)
        self._make_slots(1 << 16)

    def _make_slots(self, n: int) -> None:
        self.keys, self.rows = np.zeros(n, np.uint64), np.full(n, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's row, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        slot = keys & mask
        out = self.rows[slot]
        left = np.flatnonzero((out >= 0) & (self.keys[slot] != keys))
        while len(left):  # the slot belongs to another key: try the next one
            slot[left] = (slot[left] + np.uint64(1)) & mask
            out[left] = self.rows[slot[left]]
            left = left[(out[left] >= 0) & (self.keys[slot[left]] != keys[left])]
        return out

    def _place(self, keys: np.ndarray, rows: np.ndarray) -> None:
        mask = np.uint64(len(self.keys) - 1)
        slot, left = keys & mask, np.arange(len(keys))
        while len(left):
            free = left[self.rows[slot[left]] < 0]
            self.rows[slot[free]] = rows[free]  # of several keys for one slot, one stays
            self.keys[slot[free]] = keys[free]
            left = left[self.rows[slot[left]] != rows[left]]
            slot[left] = (slot[left] + np.uint64(1)) & mask

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Take in new, distinct keys, with their numbers of ids and all ids in a row."""
        def room(held: np.ndarray, used: int, more: int) -> np.ndarray:
            return held if used + more <= len(held) else np.concatenate([held, np.zeros(max(len(held), more), held.dtype)])

        new = slice(self.size, self.size + len(keys))
        self.first, self.count = room(self.first, self.size, len(keys)), room(self.count, self.size, len(keys))
        self.pool = room(self.pool, self.pooled, len(ids))
        self.first[new], self.count[new] = np.cumsum(counts) - counts + self.pooled, counts
        self.pool[self.pooled:self.pooled + len(ids)] = ids
        self.size, self.pooled = self.size + len(keys), self.pooled + len(ids)
        if 3 * self.size > 2 * len(self.keys):
            held = np.flatnonzero(self.rows >= 0)
            keys, rows = np.concatenate([self.keys[held], keys]), np.concatenate([self.rows[held], np.arange(new.start, new.stop, dtype=np.int32)])
            self._make_slots(1 << (2 * self.size).bit_length())
            self._place(keys, rows)
        else:
            self._place(keys, np.arange(new.start, new.stop, dtype=np.int32))


class PieceTokenizer:
    """Tokenizes UTF-8 texts, remembering the ids of every piece seen."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # Each character of a byte-level token stands for one byte.
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.width[i] = len(token)
        self.known = PieceTable()

    def plain(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Tokenize new pieces: those that begin with a space and end without one in runs, others singly."""
        inner = np.array([bool(_SPACE[p[0]]) and not _SPACE[p[-1]] for p in pieces], bool)
        joined = [p for p, i in zip(pieces, inner) if i]
        runs = [b"".join(joined[i:i + _RUN]) for i in range(0, len(joined), _RUN)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self.plain(runs)])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(p) for p in joined])) + 1
        alone = self.plain([p for p, i in zip(pieces, inner) if not i])
        counts = np.concatenate([np.diff(ends, prepend=0), [len(a) for a in alone]]).astype(np.int64)
        self.known.add(np.concatenate([keys[inner], keys[~inner]]), counts, np.concatenate([ids, *alone]))

    def encode_block(self, texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        raw = np.frombuffer(data, np.uint8)
        first = np.cumsum([0] + [len(t) for t in texts])
        space = _SPACE[raw]
        cut = np.zeros(len(raw), bool)
        cut[1:-1] = space[1:-1] & ~space[:-2] & ~space[2:]
        edge = first[(first > 0) & (first < len(raw))]
        cut[edge - 1] = cut[edge] = False  # a space at a text's end or start has no neighbour there
        cut[first[:-1][np.diff(first) > 0]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(raw))
        up, down = powers(len(raw))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up)])
        keys = mix((total[end] - total[start]) * down[start])
        if self.known.size > MAX_PIECES:
            self.known = PieceTable()
        row = self.known.find(keys)
        unknown = np.flatnonzero(row < 0)
        if len(unknown):
            new, where = np.unique(keys[unknown], return_index=True)
            where = unknown[where]
            self.learn(new, [data[a:b] for a, b in zip(start[where].tolist(), end[where].tolist())])
            row[unknown] = self.known.find(keys[unknown])
        count = self.known.count[row].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.known.pool[np.repeat(self.known.first[row] - before[:-1], count) + np.arange(before[-1])]
        return np.split(ids, before[np.searchsorted(start, first[1:-1])])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, special tokens' names read as plain text."""
        out: list[np.ndarray] = []
        for lo, hi in blocks(texts):
            part = texts[lo:hi]
            plain = [i for i, t in enumerate(part) if _has_wide_space(t)]
            own = dict(zip(plain, self.plain([part[i] for i in plain])))
            rest = self.encode_block([b"" if i in own else t for i, t in enumerate(part)])
            out += [own.get(i, ids) for i, ids in enumerate(rest)]
        return out


@functools.cache
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer for each file and Python worker."""
    return PieceTokenizer(path)
