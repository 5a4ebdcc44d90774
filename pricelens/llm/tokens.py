"""Token ids of whole Arrow batches, with every distinct word tokenized once per worker."""

from __future__ import annotations

import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from pricelens.llm import bytetext as B

# Words remembered by a worker, some 60 MB; beyond it those seen only once are forgotten.
CACHED_WORDS = 400_000
# Texts tokenized at a time: words of a slice repeat, and each is looked up once.
SLICE_BYTES = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_SPLIT = np.zeros(256, bool)
_SPLIT[list(b"!#$%&()*,.:;?")] = True  # none is part of a contraction or usual in the names of added tokens
# Stands between new words that are encoded in one string.
_BETWEEN = " ~"
_LOADED: dict[str, WordTokenizer] = {}


def tokenizer(name: str) -> WordTokenizer:
    """The tokenizer stored in a ``tokenizers`` JSON file: a path, or a file name in ``TOKENIZER_DIR``."""
    path = name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def release() -> None:
    """Free the tokenizers of this worker, which Spark may use for other work next."""
    _LOADED.clear()


def _cuts(texts: B.Texts) -> np.ndarray:
    """Places where every pre-tokenizer of the usual kind separates two pieces.

    These are single spaces and line ends between visible characters, and common marks
    after letters.  Only characters known to be visible count as such: ASCII
    marks and the letters of Latin-1.
    """
    d = np.concatenate((np.zeros(2, np.uint8), texts.data, np.zeros(1, np.uint8)))
    here, back, back2, ahead = d[2:-1], d[1:-2], d[:-3], d[3:]
    latin = (back2 == 0xC3) & (back >= 0x80) & (back != 0x97) & (back != 0xB7)
    seen = _MARK[back] | latin
    next_seen = ~B.SPACE[ahead] & (ahead != 0)
    line = (here == 10) & seen & (_MARK[ahead] | (ahead == 0xC3))
    cut = ((here == 32) & seen & next_seen) | line | (_SPLIT[here] & (_LETTER[back] | latin))
    cut[1:] |= line[:-1]
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


def _strings(words: pa.LargeStringArray) -> list[bytes]:
    """The UTF-8 bytes of each word; Arrow's own conversion to Python strings takes many times as long."""
    _, bounds, data = words.buffers()
    bounds, data = np.frombuffer(bounds, np.int64)[words.offset :][: len(words) + 1].tolist(), data.to_pybytes()
    return [data[a:b] for a, b in zip(bounds, bounds[1:])]


class WordTokenizer:
    """Encodes texts exactly as the library does, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.between = self.model.encode(_BETWEEN, add_special_tokens=False).ids
        # Every known word has a number; its ids lie in ``ids`` between two ``bounds``.
        self.known: dict[bytes, int] = {}
        self.ids, self.bounds, self.again = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _forget(self, keep: np.ndarray) -> None:
        """Keep only the words with the given numbers, which are numbered anew in this order."""
        words, size = list(self.known), np.diff(self.bounds)[keep]
        bounds = np.concatenate(([0], np.cumsum(size)))
        self.ids = self.ids[np.arange(bounds[-1]) + np.repeat(self.bounds[keep] - bounds[:-1], size)]
        self.known = {words[k]: n for n, k in enumerate(keep.tolist())}
        self.bounds, self.again = bounds, np.zeros(len(keep), bool)

    def _ids(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in order, and each string's number of ids."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for k in range(0, len(strings), 200):  # the library's results take some hundred bytes for each id
            found = [e.ids for e in self.model.encode_batch_fast(strings[k : k + 200], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(counts[-1].sum())))
        return np.concatenate(ids), np.concatenate(counts)

    def _joined_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The same for words of a space and letters, many in one string; None if their ids cannot be told apart."""
        if len(self.between) != 1:
            return None
        ids, _ = self._ids([_BETWEEN.join([*words[k : k + 200], ""]) for k in range(0, len(words), 200)])
        ends = np.flatnonzero(ids == self.between[0])
        return (np.delete(ids, ends), np.diff(ends, prepend=-1) - 1) if len(ends) == len(words) else None

    def _learn(self, words: list[bytes], plain: list[str], others: list[str]) -> None:
        """Number new words, first those of a space and letters: together they cost half as much as alone."""
        found = self._joined_ids(plain)
        parts = [found, self._ids(others)] if found else [self._ids(plain + others)]
        ends = self.bounds[-1] + np.cumsum(np.concatenate([counts for _, counts in parts]))
        self.ids = np.concatenate((self.ids, *(ids for ids, _ in parts)))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds, self.again = np.concatenate((self.bounds, ends)), np.concatenate((self.again, np.zeros(len(words), bool)))

    def encode(self, texts: B.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's number of ids."""
        n = len(texts.offsets) - 1
        if not len(texts.data):
            return np.zeros(0, np.int32), np.zeros(n, np.int64)
        start = _cuts(texts)
        bounds = np.append(start, len(texts.data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(texts.data)).dictionary_encode()
        words = _strings(pieces.dictionary)
        number = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        old, new = number >= 0, np.flatnonzero(number < 0)
        self.again[number[old]] = True
        if len(new) and len(self.known) + len(new) > CACHED_WORDS:
            keep = np.flatnonzero(self.again)
            self._forget(keep)
            number[old] = np.searchsorted(keep, number[old])
        if len(new):
            text = [words[k].decode() for k in new.tolist()]
            plain = np.fromiter((w[0] == " " and w[1:].isalpha() for w in text), bool, len(new))
            order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
            number[new[order]] = len(self.known) + np.arange(len(new))
            text, first = [text[k] for k in order.tolist()], np.count_nonzero(plain)
            self._learn([words[k] for k in new[order].tolist()], text[:first], text[first:])
        begin, size = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        which = pieces.indices.to_numpy()
        many = size[which]
        before = np.concatenate(([0], np.cumsum(many)))
        at = np.arange(before[-1]) + np.repeat(begin[which] - before[:-1], many)
        return self.ids[at], np.diff(before[np.searchsorted(start, texts.offsets)])


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and where each text begins (and the last ends)."""
    bounds = np.concatenate(([0], np.cumsum(counts)))
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
