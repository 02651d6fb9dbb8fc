"""Encoding and decoding with a BPE vocabulary whose words end in a mark.

Texts are normalized and split into words; each different word is encoded
once. The merges of many words run together: their symbols lie in one flat
array, each round finds the ranks of all neighbouring pairs by binary search
in the sorted pair keys, and every word merges its lowest-ranked pair.

A null text counts as empty and has no ids; special tokens written out in a
text become those tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from segmentary.llm.tokenizer import printable_bytes, tokenizer_json
from segmentary.sources.tables import read_table

WORD_END = "</w>"
WORDS_KEPT = 300_000
# Longer words merge pair by pair: a round over the whole array would serve one merge of one word.
LONG_WORD = 256
NO_RANK = np.int64(2**62)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDS = regex.compile(WORD_PATTERN)
# The same for lower-case ASCII text.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")


_CLEAN = normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()])
_SPLIT = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)


def _split_here(text: str) -> list[str]:
    return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def _split_by_library(text: str) -> list[str]:
    return [word for word, _ in _SPLIT.pre_tokenize_str(_CLEAN.normalize_str(text))]


@lru_cache(maxsize=None)
def _is_settled(character: str) -> bool:
    """Whether both ways to split know the character alike: as letter, digit or mark, its lower case, and its order among accents."""
    probe = f"a{character}!b {character}1 q\u0315{character} q{character}\u0334"
    return _split_here(probe) == _split_by_library(probe)


def split_words(text: str) -> list[str]:
    """The words of a text in composed form, each character lower-cased by itself; white space only separates.

    Unicode versions differ in their newest characters. Texts that hold one of
    those are split by the tokenizers library, several times slower.
    """
    if text.isascii():
        return _ASCII_WORDS.findall(text.lower())
    return _split_here(text) if all(map(_is_settled, set(text))) else _split_by_library(text)


class WordBpe:
    """A vocabulary, its merges, and the words encoded so far."""

    def __init__(self, file: str) -> None:
        parts = json.loads(file)
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in (vocabulary | self.special).items():
            self.tokens[i] = token
        letters = {b: c for c, b in printable_bytes().items()}
        self._inner = np.array([vocabulary[letters[b]] for b in range(256)], dtype=np.int64)
        self._last = np.array([vocabulary[letters[b] + WORD_END] for b in range(256)], dtype=np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._made = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {token: n for n, token in enumerate(self.special)}
        self._ids = np.array(list(self.special.values()), dtype=np.uint32)
        self._starts = np.arange(len(self.special) + 1)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_RANK)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word has a ranked pair; ``word`` numbers the word of each symbol, ascending."""
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1] = np.where(word[:-1] == word[1:], self._pair_ranks(symbols[:-1], symbols[1:]), NO_RANK)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(ranks, first)
            going = np.repeat(lowest < NO_RANK, sizes)
            finished.append((symbols[~going], word[~going]))
            hit = going & (ranks == np.repeat(lowest, sizes))
            # In a run of one symbol every second pair merges, from the left.
            begins = hit & ~np.concatenate([[False], hit[:-1]])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(hit)), 0))
            hit &= (np.arange(len(hit)) - run) % 2 == 0
            symbols = np.where(hit, self._made[np.where(hit, ranks, 0)], symbols)
            keep = going & ~np.concatenate([[False], hit[:-1]])
            symbols, word = symbols[keep], word[keep]
        finished.append((symbols, word))
        symbols, word = (np.concatenate([f[i] for f in finished]) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """One word by a queue of its pairs, lowest rank first, then leftmost."""
        ids, n = symbols.tolist(), len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._pair_ranks(symbols[:-1], symbols[1:])
        queue = [(int(ranks[i]), int(i), ids[i], ids[i + 1]) for i in np.flatnonzero(ranks < NO_RANK)]
        heapq.heapify(queue)
        ranked = dict(zip(self._keys.tolist(), self._ranks.tolist(), strict=True)) if queue else {}
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if j >= n or ids[i] != a or ids[j] != b:
                continue
            ids[i], ids[j] = int(self._made[rank]), -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (new := ranked.get(ids[x] << 32 | ids[y])) is not None:
                    heapq.heappush(queue, (new, x, ids[x], ids[y]))
        return np.array([x for x in ids if x >= 0], dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        long = np.repeat(sizes > LONG_WORD, sizes)
        merged, of = self.merge(symbols[~long], word[~long])
        for w in np.flatnonzero(sizes > LONG_WORD):
            own = self._merge_long(symbols[ends[w] - sizes[w] : ends[w]])
            at = np.searchsorted(of, w)
            merged, of = np.insert(merged, at, own), np.insert(of, at, np.full(len(own), w))
        counts = np.bincount(of, minlength=len(words))
        self._place.update(zip(words, range(len(self._starts) - 1, len(self._starts) - 1 + len(words)), strict=True))
        self._ids = np.concatenate([self._ids, merged.astype(np.uint32)])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts)])

    def _words(self, text: str) -> list[str]:
        if self._split is None or "<|" not in text:
            return split_words(text)
        return [w for part in self._split.split(text) for w in ([part] if part in self.special else split_words(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self._place) > WORDS_KEPT:
            self._forget()
        split = [self._words(t) for t in texts]
        new = list(dict.fromkeys(w for words in split for w in words if w not in self._place))
        if new:
            self._learn(new)
        out = []
        for words in split:
            at = np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))
            first, sizes = self._starts[at], self._starts[at + 1] - self._starts[at]
            ends = np.cumsum(sizes)
            out.append(self._ids[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])] if len(words) else np.zeros(0, np.uint32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, special ones included, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def word_bpe(file: str) -> WordBpe:
    return WordBpe(file)


def encoded_documents(docs: DataFrame, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), and the ids if asked for, of every whole text."""
    tokenizer = tokenizer or tokenizer_json("word_bpe_49k.json")
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                columns = [
                    part.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string()),
                    *[pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))] * keep_ids,
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding and decoding of every document of the folder."""
    return encoded_documents(read_table(spark, folder, "documents"))
