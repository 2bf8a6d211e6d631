"""Byte-level BPE encoding and decoding in linear time.

A piece of text is encoded by walking it from longest matches, which an
Aho-Corasick trie finds; for it, bytes are mapped to Latin-1 characters. A sequence of tokens equals the result of the
merges exactly if each pair of neighbours does, so the walk only asks whether
two neighbours are compatible (remembered once answered) and steps back where
no token fits. Each position is given up at most once.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from stormlens.llm.texts import map_texts

#: The split pattern published with the rank files; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES_REMEMBERED = 600_000
PAIRS_REMEMBERED = 500_000


class _Pieces(dict):
    """Packed ids per piece of text, emptied when it holds ``PIECES_REMEMBERED`` pieces."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_REMEMBERED:
            self.clear()
        packed = np.array(self.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = packed
        return packed


class ByteBpe:
    """A tokenizer given by the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.find_pieces = regex.compile(pattern).findall
        self.compatible = lru_cache(PAIRS_REMEMBERED)(self._compatible)
        self.longest_in = lru_cache(None)(self._longest_in)
        self.pieces = _Pieces(self.encode_piece)
        # A token that merging never reaches can only stand for a whole piece.
        self.reachable = {t for t in ranks if len(t) == 1 or len(self.merge(t)) == 1}
        self.edges = lru_cache(None)(self._edges)
        self.longest_token = max(map(len, ranks))
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.reachable:
            self.trie.add_word(token.decode("latin-1"))

    def merge(self, piece: bytes, stop: int = 1) -> list[bytes]:
        """Encode by the definition: join the neighbours of lowest rank, leftmost first, down to ``stop`` parts."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > stop:
            found = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            if (lowest := min(found)) == 1 << 60:
                break
            at = found.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Each part that stood at one end of ``token`` while it was merged, with the rank of the merge that ended it."""
        found, until = [], 1 << 60
        while True:
            found.append((token, until))
            if len(token) == 1:
                return found
            until, token = self.ranks[token], self.merge(token, 2)[side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across the border comes before those that built the two tokens."""
        for a, a_until in self.edges(self.token[left], 1):
            for b, b_until in self.edges(self.token[right], 0):
                joined = self.ranks.get(a + b)
                if joined is not None and joined < a_until and joined <= b_until:
                    return False
        return True

    def _longest_in(self, start: bytes) -> int | None:
        """The longest reachable token that ``start``, the beginning of some token, begins with."""
        return next((self.ranks[start[:n]] for n in range(len(start), 0, -1) if start[:n] in self.reachable), None)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        letters = piece.decode("latin-1")

        def longest(at: int) -> int | None:
            return self.longest_in(piece[at : at + self.trie.longest_prefix(letters[at : at + self.longest_token])])

        ids: list[int] = []
        given_up = set()
        at, token = 0, longest(0)
        while token is not None:
            end = at + len(self.token[token])
            if end not in given_up and (not ids or self.compatible(ids[-1], token)):
                ids.append(token)
                at, token = end, longest(end)
                continue
            token = self.longest_in(self.token[token][:-1])
            if token is None:
                given_up.add(at)
                token = ids.pop()
                at -= len(self.token[token])
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.find_pieces(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token.__getitem__, ids.tolist()))


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Ranks from the content of a ``.tiktoken`` file: a base64 token and its rank per line."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, file.splitlines()) if t}


@lru_cache(2)
def _tokenizer(file: bytes, pattern: str) -> ByteBpe:
    """One tokenizer per worker process, kept for later tasks."""
    return ByteBpe(parse_ranks(file), pattern)


def encode_texts(docs: DataFrame, text: str, keep: dict[str, Column], ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the ``keep`` columns, ``ids`` (the ids packed as little-endian
    unsigned 32-bit integers), ``n_tokens`` and ``decoded`` (the bytes read
    back from the ids). A NULL text counts as empty; an empty text has no
    ids. The rank file, whose size is fixed, is read once and broadcast.
    """
    with open(ranks_file, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        bpe = _tokenizer(file.value, pattern)

        def compute(texts):
            ids = [bpe.encode((t or b"").decode(errors="replace")) for t in texts]
            return [i.tobytes() for i in ids], [len(i) for i in ids], [bpe.decode(i) for i in ids]

        return compute

    new = T.StructType().add("ids", "binary").add("n_tokens", "long").add("decoded", "binary")
    return map_texts(docs, text, keep, new, prepare)
