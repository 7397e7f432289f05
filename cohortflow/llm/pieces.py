"""Texts cut into pieces that a tokenizer treats one by one, and what is known of
each piece, remembered by a worker."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from cohortflow.llm.shared import KeyTable, word_keys

# Slots of a worker's table of known pieces, as a power of two, and the token ids
# after which it starts anew.
TABLE_BITS = 21
REMEMBERED_IDS = 4_000_000
# New words that are encoded as one text.
WORDS_AT_ONCE = 20_000

_WHITE = np.zeros(256, bool)
_WHITE[[*range(9, 14), 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_SIGN &= ~_LETTER
_SIGN[48:58] = False
_LEAD = np.zeros(256, bool)
_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space, that beyond ASCII included:
    U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000."""
    white = _WHITE[data]
    leads = np.flatnonzero(_LEAD[data])
    if len(leads):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        first, second, third = padded[leads], padded[leads + 1], padded[leads + 2]
        two = (first == 0xC2) & ((second == 0x85) | (second == 0xA0))
        general = (second == 0x80) & (((third >= 0x80) & (third <= 0x8A)) | np.isin(third, (0xA8, 0xA9, 0xAF)))
        three = ((first == 0xE1) & (second == 0x9A) & (third == 0x80)
                 | (first == 0xE2) & (general | (second == 0x81) & (third == 0x9F))
                 | (first == 0xE3) & (second == 0x80) & (third == 0x80))
        for shift, found in ((0, two | three), (1, two | three), (2, three)):
            white[leads[found] + shift] = True
    return white


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces of a byte-level tokenizer begin, as marks on the bytes and the end.

    Such a tokenizer never joins characters across these places: a word begins
    at the one space before it, or else after its last white space; white space
    before that is a piece; a sign after a letter begins a piece. ``bounds`` are
    the starts of the texts and the end.
    """
    white = white_space(data)
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[1:-1] = _LETTER[data[:-1]] & _SIGN[data[1:]]
        edge = np.zeros(len(data), bool)
        edge[bounds[bounds < len(data)]] = True
        cut[np.flatnonzero(white[1:] & ~white[:-1]) + 1] = True
        # Words that white space of the same text comes before.
        words = np.flatnonzero(~white[1:] & white[:-1] & ~edge[1:]) + 1
        last = data[words - 1]
        cut[words[last != 32]] = True
        # The white space character before the word may have one to three bytes.
        size = np.where(last < 128, 1, np.where(data[np.maximum(words - 2, 0)] == 0xC2, 2, 3))
        cut[words - size] = True
    cut[bounds] = True
    return cut


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of runs that begin at ``begins``, one run after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths, dtype=np.int64) + lengths, lengths)


def look_up(table: KeyTable, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            find: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The number of each piece of ``data``: from ``table``, or else from ``find``,
    which gets every unknown piece once and whose numbers the table then keeps."""
    keys = word_keys(data, starts, ends)
    numbers, known = table.get(keys)
    unknown = np.flatnonzero(~known)
    if len(unknown):
        new, first, place = np.unique(keys[unknown], return_index=True, return_inverse=True)
        at = unknown[first]
        found = find(data, starts[at], ends[at])
        numbers[unknown] = found[place]
        table.put(new, found)
    return numbers


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, once per worker. It neither cuts off nor pads."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceIds:
    """Token ids of text pieces, encoded once per worker as long as it remembers them.

    The ids of all pieces lie in one array; piece ``i`` has ``lengths[i]`` of them
    from ``begins[i]`` on.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self.tokenizer, self.dtype = tokenizer, dtype
        # A byte-level token is written with one character for each of its bytes.
        self.bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, number in tokenizer.get_vocab().items():
            self.bytes[number] = len(token)
        for number, token in tokenizer.get_added_tokens_decoder().items():
            self.bytes[number] = len(token.content.encode())
        self.forget()

    def forget(self) -> None:
        self.table = KeyTable(TABLE_BITS)
        self.ids = np.zeros(0, self.dtype)
        self.begins, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode_words(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and how many each has, of words that begin with a space: they are
        encoded as one text, whose tokens never reach across a word's end."""
        found = self.tokenizer.encode_batch_fast([words.tobytes().decode()], add_special_tokens=False)
        ids = np.array(found[0].ids, self.dtype)
        reached = np.cumsum(self.bytes[ids])
        last = np.searchsorted(reached, np.cumsum(sizes))
        if not np.array_equal(reached[last], np.cumsum(sizes)):
            raise ValueError("not a byte-level tokenizer")
        return ids, np.diff(last + 1, prepend=0).astype(np.int32)

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode new pieces; returns their numbers."""
        is_word = (data[starts] == 32) & (ends - starts > 1)
        is_word[is_word] = ~white_space(data)[starts[is_word] + 1]
        words, others = np.flatnonzero(is_word), np.flatnonzero(~is_word)
        ids, lengths = [self.ids], [self.lengths]
        for i in range(0, len(words), WORDS_AT_ONCE):
            part = words[i:i + WORDS_AT_ONCE]
            sizes = ends[part] - starts[part]
            for store, new in zip((ids, lengths), self._encode_words(data[ragged(starts[part], sizes)], sizes)):
                store.append(new)
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts[others].tolist(), ends[others].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), self.dtype))
        numbers = np.empty(len(starts), np.int32)
        numbers[np.concatenate([words, others])] = np.arange(len(starts)) + len(self.lengths)
        self.ids, self.lengths = np.concatenate(ids), np.concatenate(lengths)
        self.begins = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        return numbers

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in turn, and how many each has."""
        if len(self.ids) > REMEMBERED_IDS:
            self.forget()
        numbers = look_up(self.table, data, starts, ends, self._add)
        lengths = self.lengths[numbers]
        return self.ids[ragged(self.begins[numbers], lengths)], lengths
