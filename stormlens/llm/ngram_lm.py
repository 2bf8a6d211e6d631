"""Text probabilities from an n-gram trie on disk.

The first level of the trie holds every word of the training texts, each
further level the words that follow a node of the level before. The nodes of a
level are sorted by their parent; Elias-Fano coded pointers tell where the
successors of each parent begin, and a word is searched among those only. With
every node goes its smoothed probability and the weight it gives to shorter
contexts, both rounded to a byte.

Levels are stored in segments that tasks build independently, each for about
as many tokens as the next. They lie in a folder that all executors have
mounted, and grow with the corpus; tasks map what they search into memory and
keep few segments open.
"""

from __future__ import annotations

import os
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormlens.llm import elias_fano
from stormlens.llm.texts import map_texts, slices
from stormlens.workspace import new_version

#: Counts that a task gathers before it passes them on, and tokens that one segment stands for (up to twice as many).
SEGMENT_TOKENS = 4_000_000
#: Segments of a level that a task keeps mapped.
OPEN_SEGMENTS = 512
#: How many observations the next shorter context is worth beside those of a context's own successors.
SMOOTHING = 10.0
#: Step of the rounded negative base-10 logarithms in the trie, and of those that travel to the tasks which build it.
STEP, FINE_STEP = 0.05, 0.001

_COUNTS = "segment int, keys binary, counts binary, shorter binary"


def tokenize(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes of the distinct tokens, which of them each token is, and the number of tokens per text.

    Words end at ASCII white space; A-Z count as lower case. An empty word
    stands for the end of a text; one more precedes each text and is not in its number.
    """
    whole = pc.ascii_lower(pa.array(texts, pa.large_binary()).view(pa.large_string()))
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    spaced = pc.binary_join_element_wise(empty, whole, empty, space, null_handling="replace")  # splits into "", the words, ""
    words = pc.ascii_split_whitespace(spaced)
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return hashes[order], rank[coded.indices.to_numpy()], pc.list_value_length(words).to_numpy().astype(np.int64) - 1


def _rounded(logs: np.ndarray, step: float, kind: type) -> np.ndarray:
    return np.clip(np.rint(-logs / step), 0, np.iinfo(kind).max).astype(kind)


def _to_bytes(values: np.ndarray) -> bytes:
    """Bytes of equal significance side by side, which compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_bytes(parts: pd.Series, kind: type) -> np.ndarray:
    rows = [np.frombuffer(p, np.uint8).reshape(np.dtype(kind).itemsize, -1).T for p in parts]
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel()


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


class WordSegment:
    """Words in the order of their hashes, with their counts."""

    def __init__(self, folder: str):
        self.hashes, self.values = elias_fano.EliasFano(f"{folder}/hashes"), np.asarray(np.load(f"{folder}/values.npy", mmap_mode="r"))

    @staticmethod
    def write(folder: str, keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> None:
        elias_fano.write(f"{folder}/hashes", keys)
        np.save(f"{folder}/values.npy", counts.astype(np.min_scalar_type(int(counts.max())))[:, None])

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self.hashes.find(keys)


class SuccessorSegment:
    """Successors of neighbouring parents, with their rounded probabilities and weights of shorter contexts.

    A key is the parent's place within the segment times the number of distinct
    words, plus the word's place.
    """

    def __init__(self, folder: str, n_words: int):
        self.n_words = np.uint64(n_words)
        self.pointers = elias_fano.EliasFano(f"{folder}/pointers")
        self.words = elias_fano.Packed(f"{folder}/words.npy", n_words.bit_length(), n_words)
        self.values = np.asarray(np.load(f"{folder}/values.npy", mmap_mode="r"))

    @staticmethod
    def write(folder: str, n_words: int, keys: np.ndarray, counts: np.ndarray, shorter: np.ndarray) -> None:
        parents = (keys // np.uint64(n_words)).astype(np.int64)
        elias_fano.write(f"{folder}/pointers", np.searchsorted(parents, np.arange(parents[-1] + 2)).astype(np.uint64))
        elias_fano.pack(f"{folder}/words.npy", keys % np.uint64(n_words), n_words.bit_length())
        weight, probability = (-FINE_STEP * part for part in np.divmod(shorter.astype(np.int64), 1 << 16))
        logs = np.stack([weight + np.log10(counts / SMOOTHING + 10.0**probability), _weight(counts)], 1)
        np.save(f"{folder}/values.npy", _rounded(logs, STEP, np.uint8))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each of the ascending ``keys`` within the segment, or -1."""
        found = np.full(len(keys), -1, np.int64)
        inside = np.searchsorted(keys, np.uint64(self.pointers.size - 1) * self.n_words)
        parent = (keys[:inside] // self.n_words).astype(np.int64)
        word = keys[:inside].view(np.int64) - parent * int(self.n_words)
        new = np.flatnonzero(np.diff(parent, prepend=-1))  # every parent's pointers are read once
        first, end = (np.repeat(self.pointers.at(parent[new] + i).astype(np.int64), np.diff(new, append=inside)) for i in (0, 1))
        found[:inside] = self.words.search(first, end, word)
        return found


def _weight(counts: np.ndarray) -> np.ndarray:
    """Logarithm of the share that a context seen ``counts`` times leaves to the next shorter one."""
    return np.log10(SMOOTHING / (counts + SMOOTHING))


@dataclass
class Level:
    """Segments of one level, and which keys each of them holds.

    Segments begin at a place of the level before (``parents``) and at a word
    among its successors (``words``), so that a frequent context is spread over
    several. On the first level they begin at hashes.
    """

    folder: str
    parents: np.ndarray
    words: np.ndarray
    n_words: int = 0  # distinct words of the model; 0 on the first level
    starts: np.ndarray | None = None  # place of each segment's first node, and the number of nodes
    tokens: np.ndarray | None = None
    marks: list[list[float]] = field(default_factory=list)  # places within each segment after every SEGMENT_TOKENS tokens
    opened: OrderedDict = field(default_factory=OrderedDict, repr=False)

    def __post_init__(self):
        self.cut, rank = np.unique(self.parents, return_inverse=True)
        self.codes = rank * self.n_words + self.words
        self.number = np.min_scalar_type(len(self.parents))  # small numbers are sorted fastest

    def __getstate__(self) -> dict:
        return {**self.__dict__, "opened": OrderedDict()}

    def key(self, parent: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The segment of a word after a parent, and its key there."""
        rank = np.searchsorted(self.cut, parent, "right") - 1
        code = rank * self.n_words + np.where(self.cut[rank] == parent, word, self.n_words - 1)
        segment = np.searchsorted(self.codes, code, "right") - 1
        return segment.astype(self.number), ((parent - self.parents[segment]) * self.n_words + word).astype(np.uint64)

    def hash_key(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The segment of a word on the first level, and its key there."""
        return (np.searchsorted(self.parents, hashes, "right") - 1).astype(self.number), hashes

    def _open(self, i: int) -> WordSegment | SuccessorSegment:
        if i not in self.opened:
            path = f"{self.folder}/{i}"
            self.opened[i] = SuccessorSegment(path, self.n_words) if self.n_words else WordSegment(path)
            if len(self.opened) > OPEN_SEGMENTS:
                self.opened.popitem(last=False)
        self.opened.move_to_end(i)
        return self.opened[i]

    def find(self, segment: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the level (or -1) and values (or 0) of each key; they ascend, segment by segment."""
        place, values = np.full(len(keys), -1, np.int64), np.zeros((len(keys), 2), np.int64)
        present, cuts = np.unique(segment, return_index=True)
        for i, start, end in zip(present.tolist(), cuts, np.append(cuts[1:], len(keys))):
            if self.starts[i] < self.starts[i + 1]:
                stored = self._open(i)
                at = stored.find(keys[start:end])
                known, at = start + np.flatnonzero(at >= 0), at[at >= 0]
                place[known] = self.starts[i] + at
                values[known] = stored.values[at]
        return place, values

    def build(self, docs: DataFrame, text: str, keys_of: Callable[[list], tuple[np.ndarray, ...]]) -> Level:
        """Add up the counts that ``keys_of`` finds in all texts and write every segment in a task of its own."""
        folder, n_words = self.folder, self.n_words
        os.makedirs(folder)

        def write(group: pd.DataFrame) -> pd.DataFrame:
            keys, counts = _from_bytes(group["keys"], np.uint64), _from_bytes(group["counts"], np.uint32)
            order = np.argsort(keys)
            keys, first = np.unique(keys[order], return_index=True)
            counts = np.add.reduceat(counts[order].astype(np.int64), first)
            shorter = _from_bytes(group["shorter"], np.uint32)[order[first]]
            own, segment = f"{folder}/{uuid.uuid4().hex}", int(group["segment"].iloc[0])
            os.makedirs(own)
            SuccessorSegment.write(own, n_words, keys, counts, shorter) if n_words else WordSegment.write(own, keys, counts, shorter)
            try:
                os.rename(own, f"{folder}/{segment}")
            except OSError:  # another attempt of this task has stored the same
                if not os.path.isdir(f"{folder}/{segment}"):
                    raise
            ends = np.cumsum(counts)
            marks = np.arange(0, ends[-1], SEGMENT_TOKENS)
            at = np.searchsorted(ends, marks, "right")
            marks = at + (marks - ends[at] + counts[at]) / counts[at]
            return pd.DataFrame({"segment": [segment], "size": [len(keys)], "tokens": [int(ends[-1])], "marks": [marks]})

        counted = docs.select(F.col(text).cast("string")).mapInArrow(lambda batches: _count(batches, keys_of), _COUNTS)
        rows = counted.groupBy("segment").applyInPandas(write, "segment int, size long, tokens long, marks array<double>").collect()
        sizes, self.tokens = np.zeros((2, len(self.parents)), np.int64)
        self.marks = [[] for _ in self.parents]
        for r in rows:
            sizes[r["segment"]], self.tokens[r["segment"]], self.marks[r["segment"]] = r["size"], r["tokens"], r["marks"]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        return self

    def next(self, folder: str, n_words: int) -> Level:
        """The level after this one, still empty, with segments for equally many tokens."""
        cuts, since = [], SEGMENT_TOKENS
        for start, tokens, marks in zip(self.starts.tolist(), self.tokens.tolist(), self.marks):
            if since + tokens <= SEGMENT_TOKENS:
                marks = marks[1:]  # small segments go together
            else:
                since = 0
            since += tokens
            cuts += [(start + int(m), int(m % 1 * n_words)) for m in marks]
        parents, words = np.array(cuts, np.int64).reshape(-1, 2).T
        return Level(folder, parents, words, n_words)


def _count(batches: Iterator[pa.RecordBatch], keys_of: Callable[[list], tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Counts of the keys of all texts, combined for many texts and packed by segment.

    ``keys_of`` returns segments, keys, counts and what is known of shorter contexts.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def dealt() -> pa.RecordBatch:
        segment, keys, counts, shorter = (np.concatenate(c) for c in zip(*held))
        held.clear()
        order = np.argsort(keys)
        order = order[np.argsort(segment[order], kind="stable")]
        begins = _begins(segment[order], keys[order])
        counts, first = np.add.reduceat(counts[order], begins, dtype=np.uint32), order[begins]
        segment, keys, shorter = segment[first], keys[first], shorter[first]
        present, cuts = np.unique(segment, return_index=True)
        packed = ([_to_bytes(part) for part in np.split(column, cuts[1:])] for column in (keys, counts, shorter))
        return pa.RecordBatch.from_arrays(
            [pa.array(present, pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], ["segment", "keys", "counts", "shorter"]
        )

    for batch in batches:
        for part in slices(batch, 0):
            held.append(keys_of(part.column(0).cast(pa.binary()).to_pylist()))
            if sum(len(h[0]) for h in held) >= SEGMENT_TOKENS or sum(int(h[2].sum()) for h in held) >= 1 << 31:  # sums fit 32 bits
                yield dealt()
    if any(len(h[0]) for h in held):
        yield dealt()


@dataclass
class NgramModel:
    """A trie of words and what follows them, with the number of training tokens and of distinct ones."""

    levels: list[Level]
    n_tokens: int
    n_distinct: int

    def walk(self, texts: list[bytes | None]) -> Walk:
        """Follow all texts through the trie."""
        hashes, word, sizes = tokenize(texts)
        places, value = self.levels[0].find(*self.levels[0].hash_key(hashes))
        single = np.log10((value[:, 0] + 1) / (self.n_tokens + self.n_distinct + 1))[word]
        word = np.where(places >= 0, np.arange(len(places)), -1)[word]
        at = Walk(sizes, np.cumsum(sizes + 1) - sizes - 1, places, word, single, single)
        at.follow(places, _weight(value[:, 0]), word)
        for level in self.levels[1:]:
            at.log = at.log + np.append(at.weight, 0.0)[at.context]
            context, following, tokens, begins = at.pairs()
            place, value = level.find(*level.key(at.nodes[context], places[following]))
            repeats, known = np.diff(begins, append=len(tokens)), place >= 0
            at.log[tokens] = np.repeat(np.where(known, -STEP * value[:, 0], at.log[tokens[begins]]), repeats)
            node = np.full(len(word), -1, np.int64)
            node[tokens] = np.repeat(np.where(known, np.arange(len(place)), -1), repeats)
            at.follow(place, -STEP * value[:, 1], node)
        return at

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and base-10 logarithms of its probability by single words and by the whole trie."""
        at = self.walk(texts)
        columns = (at.word >= 0).astype(np.int64), at.single, at.log
        for c in columns:
            c[at.begins] = 0  # the end before a text is no token of it
        return at.sizes, *(np.add.reduceat(c, at.begins) for c in columns)


@dataclass
class Walk:
    """Where the tokens of some texts stand in the trie.

    Each text begins with the end before it. ``places`` are those of the
    distinct words and ``nodes`` those of the distinct contexts, both ascending
    where they are known; tokens refer to them by number, or by -1.
    """

    sizes: np.ndarray  # tokens per text, without the end before it
    begins: np.ndarray
    places: np.ndarray
    word: np.ndarray
    single: np.ndarray  # logarithm of each token's probability by itself
    log: np.ndarray  # the same after the longest context so far
    nodes: np.ndarray | None = None
    weight: np.ndarray | None = None
    context: np.ndarray | None = None

    def follow(self, nodes: np.ndarray, weight: np.ndarray, node: np.ndarray) -> None:
        """Make the node that each token has reached the context of the next token."""
        self.nodes, self.weight = nodes, weight
        self.context = np.concatenate([[-1], node[:-1]])
        self.context[self.begins] = -1

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Known contexts with the known words that follow them.

        Returns context and word of each distinct pair, ascending; then the
        tokens in the order of their pairs, and where each pair begins there.
        """
        tokens = np.flatnonzero((self.context >= 0) & (self.word >= 0))
        pair = self.context[tokens] * len(self.places) + self.word[tokens]
        order = np.argsort(pair)
        pair = pair[order]
        begins = _begins(pair)
        return *np.divmod(pair[begins], max(len(self.places), 1)), tokens[order], begins


def mounted_folder(docs: DataFrame) -> str:
    """A new folder for a model under the cluster's shared folder, as a path that every machine can open."""
    uri = urlparse(new_version(docs.sparkSession, "ngram_lm"))
    if uri.scheme not in ("", "file"):
        raise ValueError("the model's levels are memory-mapped: pass a folder that is mounted on every machine")
    return uri.path


def fit(docs: DataFrame, text: str, folder: str | None = None, order: int = 3) -> NgramModel:
    """Count all sequences of up to ``order`` tokens of ``docs`` and store them as a trie under ``folder``."""
    folder = folder or mounted_folder(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = Level(f"{folder}/1", np.array([(i << 64) // parts for i in range(parts)], np.uint64), np.zeros(parts, np.int64))

    def single(texts: list) -> tuple[np.ndarray, ...]:
        hashes, word, sizes = tokenize(texts)
        counts = np.bincount(np.delete(word, np.cumsum(sizes + 1) - sizes - 1), minlength=len(hashes))
        return *words.hash_key(hashes), counts.astype(np.uint32), np.zeros(len(hashes), np.uint32)

    words.build(docs, text, single)
    model = NgramModel([words], int(words.tokens.sum()), int(words.starts[-1]))
    while model.n_tokens and len(model.levels) < order:
        level = model.levels[-1].next(f"{folder}/{len(model.levels) + 1}", model.n_distinct)

        def following(texts: list) -> tuple[np.ndarray, ...]:
            at = model.walk(texts)
            context, word, tokens, begins = at.pairs()
            counts, weight = np.diff(begins, append=len(tokens)).astype(np.uint32), at.weight[context]
            shorter = _rounded(at.log[tokens[begins]], FINE_STEP, np.uint16) | _rounded(weight, FINE_STEP, np.uint16).astype(np.uint32) << 16
            return *level.key(at.nodes[context], at.places[word]), counts, shorter

        level.build(docs, text, following)
        model = NgramModel([*model.levels, level], model.n_tokens, model.n_distinct)
    return model


def score(docs: DataFrame, text: str, keep: dict[str, Column], model: NgramModel) -> DataFrame:
    """Return the ``keep`` columns and, for each whole text, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are base-10 logarithms of the text's probability: ``base_score`` by
    single words, ``score`` by each token after those before it. NULL and empty
    texts consist of their end alone.
    """
    new = T.StructType().add("n_tokens", "long").add("n_known", "long").add("base_score", "double").add("score", "double")
    return map_texts(docs, text, keep, new, lambda: model.score)
