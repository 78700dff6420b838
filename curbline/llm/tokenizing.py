"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbline.functions.spans import iter_batch_slices
from curbline.llm.batches import (
    from_byte_buffer,
    concat_lists,
    to_byte_buffer,
    value_sizes,
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 2**16
_MOST_REMEMBERED_BYTES = 2**25

# A plain word consists of Latin-1 letters, optionally followed by these punctuation characters.
_PUNCTUATION = ".,;:!?)*%&#$"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TextEncoder:
    """Encodes texts without special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes each word independently. With ``by_word``, each distinct word is
    therefore tokenized once and its ids are stored in a size-bounded cache. If the tokenizer is also case-insensitive
    and splits on punctuation, 'Mill', 'mill' and 'mill,' share one cache entry.
    """

    def __init__(self, path: str, by_word: bool):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        if by_word and not self._reads_as(
            " It's  two,\n3 words ", ["It's", "two,", "3", "words"]
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )
        self._by_word = by_word
        self._by_stem = all(
            self._reads_as(f"CAFé{mark * 2}", ["café", mark * 2])
            for mark in _PUNCTUATION
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text gives an empty list."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return self._in_calls(texts, self._encode_texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = (
            self._recall_stems(words.dictionary)
            if self._by_stem
            else self._recall(words.dictionary)
        )
        return concat_lists(ids.take(words.indices), word_lists.offsets)

    def _reads_as(self, text: str, parts: list[str]) -> bool:
        return self._encode_texts([text]).values.equals(
            self._encode_texts(parts).values
        )

    def _recall_stems(self, words: pa.Array) -> pa.ListArray:
        """Encode words via the cache, splitting only plain words into a lowercase stem and trailing punctuation."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        data, offsets = to_byte_buffer(
            pc.if_else(is_plain, pc.ascii_lower(words), words)
        )
        boundaries = np.repeat(offsets, 2)[:-1]
        boundaries[1::2] += pc.binary_length(
            pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
        ).to_numpy()
        parts = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._recall(parts.dictionary.cast(pa.string())).take(parts.indices)
        return concat_lists(ids, 2 * np.arange(len(offsets)))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MOST_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the earliest words tend to be the most frequent.
            self._words, self._ids = (
                self._words[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Hashing the few requested words and scanning the much larger cache is cheaper than the reverse.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._in_calls(cache_misses, self._encode_words)]
        )
        return self._ids.take(cache_indices)

    @staticmethod
    def _in_calls(
        texts: pa.Array, encode: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encoded = [
            encode(strings[batch_slice])
            for batch_slice in iter_batch_slices(value_sizes(texts), _BYTES_PER_CALL)
        ]
        return pa.chunked_array(encoded, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            _TOKEN_IDS_TYPE,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
