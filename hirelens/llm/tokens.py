"""Token ids of text columns, by a file of the ``tokenizers`` library.

A tokenizer that drops white space gives a word the same ids wherever it
stands.  The ids of each word are then worked out once per worker process and
looked up afterwards, several times faster than encoding whole texts.  Any
other tokenizer encodes whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core

#: Words remembered by one worker process; beyond it, it starts anew.
MOST_WORDS = 1_000_000


class _Numbers(dict):
    """Number of each word, in the order in which they first came."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Ids of texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = one(" Ab cd,\n\t ef ") == one("Ab") + one("cd,") + one("ef")
        self._lower = one("ABC") == one("abc")
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._first, self._length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self) -> None:
        """Add the ids of the new words."""
        new, self._numbers.new = [w.decode() for w in self._numbers.new], []
        codes = [c.ids for c in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        length = np.fromiter(map(len, codes), np.int64, len(codes))
        first = len(self._ids) + np.cumsum(length) - length
        self._ids = np.r_[self._ids, np.fromiter(chain.from_iterable(codes), np.int32, length.sum())]
        self._first, self._length = np.r_[self._first, first], np.r_[self._length, length]

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where the ids of each text begin (and the last ones end).  Null texts have none."""
        texts = [t or "" for t in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
        if not self.by_word:
            codes = [np.array(c.ids, np.int64) for c in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.int64), *codes]), np.cumsum([0, *map(len, codes)])
        if len(self._numbers) > MOST_WORDS:
            self._forget()
        number, numbers, words = self._numbers.__getitem__, [], [0]
        for text in texts:
            data = text.encode()
            found = (data.lower() if self._lower else data).split()
            numbers.append(np.fromiter(map(number, found), np.int64, len(found)))
            words.append(len(found))
        if self._numbers.new:
            self._learn()
        at = np.concatenate([np.zeros(0, np.int64), *numbers])
        length = self._length[at]
        ends = np.r_[0, np.cumsum(length)]
        ids = self._ids[np.repeat(self._first[at] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(words)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of ``path``, kept for later tasks of the same worker process."""
    return Encoder(path)
