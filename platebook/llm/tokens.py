"""Token ids of whole texts, for tasks that get texts as Arrow arrays.

A byte-level BPE vocabulary never merges across the start of a word, so equal
words have equal ids wherever they stand. An encoder therefore copies a word's
ids to all its places and keeps them for later batches. This way batches can be
small without encoding common words again in each. Texts with unusual white
space, where the word boundaries depend on the context, are encoded whole, and
so are texts with the name of a special token, which stands for that token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BLANK = r"[\t-\r\x{85}\p{Z}]"
"""White space, in the syntax of Arrow's regular expressions."""

WORDS_AT_ONCE = 10_000
TEXTS_AT_ONCE = 100

WORDS_KEPT = 300_000
"""Beyond this number of words, an encoder keeps only those that it met again."""

SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
"""Setting for steps that pass texts or ids to Python. By default a task holds up to 64 MB of them, several times over."""


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker; ``definition`` is the tokenizer's JSON."""
    return WordEncoder(definition)


def read_definition(tokenizer_file: str) -> str:
    return Path(tokenizer_file).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # Each character of a vocabulary entry stands for one byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.token_bytes[number] = len(token)
        self.known = pa.array([], pa.large_string())
        self.met_again = np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, offsets, ids) of some texts at a time, in order.

        Each text's ids end with ``end_id``; a null text has no others.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if len(texts) == 0:
            return
        whole = pc.match_substring_regex(texts, f"{BLANK}{{3}}|{BLANK}{{2}}\\z")
        for name in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, name))
        chunks = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        offsets = chunks.offsets.to_numpy()
        words = chunks.flatten().dictionary_encode()
        ids, starts, lengths = self._words(words.dictionary)
        # A text's first word has no space before it.
        first_ids, first_starts, first_lengths = self._apart(
            pc.if_else(whole, texts, words.dictionary.take(words.indices.take(pa.array(offsets[:-1])))).to_pylist()
        )
        first_starts += len(ids)
        ids = np.concatenate([ids, first_ids, np.array([end_id], np.uint32)])
        at = words.indices.to_numpy()
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            cut = offsets[first : first + TEXTS_AT_ONCE + 1]
            own = at[cut[0] : cut[-1]]
            start, length = starts[own], lengths[own]
            heads = cut[:-1] - cut[0]
            start[heads] = first_starts[first : first + TEXTS_AT_ONCE]
            length[heads] = first_lengths[first : first + TEXTS_AT_ONCE]
            start = np.insert(start, cut[1:] - cut[0], len(ids) - 1)
            length = np.insert(length, cut[1:] - cut[0], 1)
            text_ends = np.cumsum(length)[cut[1:] - cut[0] + np.arange(len(heads))]
            yield first, np.concatenate([[0], text_ends]), ids[_places(start, length)]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and length of each word's own among them; every word follows a space.

        ``words`` are distinct. Only those that are not known yet are encoded.
        """
        if len(self.known) > WORDS_KEPT:
            self._forget_rare_words()
        at = pc.fill_null(pc.index_in(words, self.known), -1).to_numpy().copy()
        self.met_again[at[at >= 0]] = True
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.known) + np.arange(len(new))
            unknown = words.take(pa.array(new))
            ids, starts, lengths = self._new_words(unknown)
            self.known = pa.concat_arrays([self.known, unknown])
            self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
            self.starts = np.concatenate([self.starts, starts + len(self.ids)])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
        return self.ids, self.starts[at], self.lengths[at]

    def _forget_rare_words(self) -> None:
        kept = np.flatnonzero(self.met_again)
        self.known = self.known.take(pa.array(kept))
        self.met_again = np.zeros(len(kept), bool)
        self.ids = self.ids[_places(self.starts[kept], self.lengths[kept])]
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _new_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As _words, for words that are all encoded now."""
        apart = pc.match_substring_regex(words, f"\\A\\z|\\A{BLANK}|{BLANK}\\z").to_numpy(zero_copy_only=False)
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        odd = np.flatnonzero(apart)
        ids, starts[odd], lengths[odd] = self._apart([f" {w}" for w in words.take(pa.array(odd)).to_pylist()])
        pools, total = [ids], len(ids)
        plain = np.flatnonzero(~apart)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at : at + WORDS_AT_ONCE]
            some = words.take(pa.array(part))
            together = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some.cast(pa.string()))
            joined = " " + pc.binary_join(together, " ")[0].as_py()
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            word_ends = np.cumsum(pc.binary_length(some).to_numpy() + 1)
            cuts = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
            begins = np.concatenate([[0], cuts[:-1]])
            starts[part], lengths[part] = begins + total, cuts - begins
            pools.append(ids)
            total += len(ids)
        return np.concatenate(pools), starts, lengths

    def _apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As _words, for texts that are each encoded alone."""
        distinct = list(dict.fromkeys(texts))
        place = {text: i for i, text in enumerate(distinct)}
        found = [
            np.array(e.ids, np.uint32)
            for at in range(0, len(distinct), TEXTS_AT_ONCE)
            for e in self.tokenizer.encode_batch_fast(distinct[at : at + TEXTS_AT_ONCE], add_special_tokens=False)
        ]
        lengths = np.array([len(ids) for ids in found], np.int64)
        at = np.array([place[text] for text in texts], np.int64)
        starts = np.cumsum(lengths) - lengths
        return np.concatenate([*found, np.zeros(0, np.uint32)]), starts[at], lengths[at]


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where the ids of words with these starts and lengths lie, one word after the other."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)
