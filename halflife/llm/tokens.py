"""Token ids of whole texts, a batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from halflife.llm.worker import kept

Ids = tuple[np.ndarray, np.ndarray]  # all ids in a row, and how many each string has
MARKS = ".,"


class _Remembered(dict):
    """The ids of strings, asked of ``source`` only for strings not met before."""

    def __init__(self, source: Callable[[list[str]], Ids], most: int) -> None:
        self._source, self._most = source, most
        self._new: list[str] = []
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._ids, self._starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def __missing__(self, string: str) -> int:
        code = self[string] = len(self)
        self._new.append(string)
        return code

    def ids(self, strings: Iterable[str]) -> Ids:
        if len(self) > self._most:
            self._forget()
        codes = np.fromiter(map(self.__getitem__, strings), dtype=np.int64)
        if self._new:
            ids, lengths = self._source(self._new)
            self._new.clear()
            self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(lengths)))
            self._ids = np.concatenate((self._ids, ids))
        begin = self._starts[codes]
        lengths = self._starts[codes + 1] - begin
        before = np.cumsum(lengths) - lengths
        return self._ids[np.repeat(begin - before, lengths) + np.arange(lengths.sum())], lengths


class BatchTokenizer:
    """Token ids by a ``tokenizers`` file, without special tokens added.

    Where the tokenizer drops white space, no token depends on what lies beyond a
    space or line end, nor a word's on the full stop or comma behind it. Each distinct
    word is then tokenised once and looked up from there on, for the same ids in a
    fraction of the time. About ``remember`` strings are kept at most. Other
    tokenizers get the texts as they are.

    With ``spell_special``, a text that quotes a special token gets ordinary tokens for
    its characters, never the special id.
    """

    def __init__(self, path: str, remember: int = 500_000, spell_special: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = spell_special
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self._by_word = one("Ab., c\nd") == one("Ab") + one(".,") + one("c") + one("d") and one(" \n ") == []
        self._words = _Remembered(self._encode, remember)
        self._chunks = _Remembered(self._chunk_ids, remember)

    def _encode(self, texts: list[str]) -> Ids:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32), np.fromiter(map(len, ids), dtype=np.int64)

    def _chunk_ids(self, chunks: list[str]) -> Ids:
        parts = []
        for chunk in chunks:
            word = chunk.rstrip(MARKS)
            parts += (word, chunk[len(word) :]) if word[-1:].isalnum() else (chunk, "")
        ids, lengths = self._words.ids(parts)
        return ids, lengths[::2] + lengths[1::2]

    def encode(self, texts: list[str]) -> Ids:
        """All ids in one array, and the number of ids of each text."""
        if not self._by_word:
            return self._encode(texts)
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        ids, lengths = self._chunks.ids(chain.from_iterable(chunks))
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum([0, *map(len, chunks)])]
        return ids, np.diff(ends)


def worker_tokenizer(path: str, remember: int = 500_000) -> BatchTokenizer:
    """This Python worker's tokenizer for a file, with the words it remembers from earlier tasks."""
    return kept(("tokenizer", path, remember), lambda: BatchTokenizer(path, remember))
