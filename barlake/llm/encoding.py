"""Encode batches of text as token ids with the tokenizers library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

_MAX_REMEMBERED_WORDS = 250_000
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64
_LETTER_WORD_PATTERN = r"^ [A-Za-z]+$"

# The symbol that represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "Ġ"


class TextEncoder:
    """Batch encoder equivalent to untruncated ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level BPE never merges across a space that follows a visible character, or between
    a letter and a following full stop or comma. Texts are split into words at those boundaries and
    each distinct word is encoded at most once per batch, which is several times faster. The first
    words seen, which include the common ones, are cached across batches. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, models.BPE):
            # The BPE cache outlives its tokenizer, so a reused worker would leak memory every task.
            self._tokenizer.model._resize_cache(0)
        self._token_bytes = _token_bytes(self._tokenizer)
        # Letter-only words need no further splitting, so they skip the expensive pre-tokenizer.
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._bare_model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        texts = texts.cast(pa.large_string())
        if self._token_bytes is None:
            return _encode_each(self._tokenizer, texts)
        content, offsets = _to_byte_buffers(texts)
        is_boundary = _word_start_mask(content)
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = _from_byte_buffers(content, starts).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        word_ends = ids.offsets.to_numpy()
        return ids.values.to_numpy(), word_ends[np.searchsorted(starts, offsets[1:])]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding any cache misses. ``words`` must be distinct."""
        self._words = self._words[:_MAX_REMEMBERED_WORDS]
        self._word_ids = self._word_ids[:_MAX_REMEMBERED_WORDS]
        # Use ``words`` as the value set so that Arrow builds its hash table on the smaller side.
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null()] = np.flatnonzero(
            word_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), _LETTER_WORD_PATTERN), bool
        )
        for indices, letters_only in (
            (misses[is_alpha], True),
            (misses[~is_alpha], False),
        ):
            if len(indices):
                cache_indices[indices] = len(self._words) + np.arange(len(indices))
                uncached_words = words.take(indices)
                ids = self._encode_words(uncached_words, letters_only)
                self._words = pa.concat_arrays([self._words, uncached_words])
                self._word_ids = pa.concat_arrays([self._word_ids, ids])
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array, letters_only: bool) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids by each word's byte length."""
        content, offsets = _to_byte_buffers(words)
        is_boundary = ~_word_start_mask(content)[offsets]
        is_boundary[::_WORDS_PER_STRING] = True
        strings = _from_byte_buffers(content, offsets[is_boundary])
        if letters_only:
            strings = pc.replace_substring(strings, " ", " " + _SPACE_SYMBOL)
        ids, _ = _encode_each(
            self._bare_model if letters_only else self._tokenizer, strings
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
        return pa.LargeListArray.from_arrays(ends, ids)


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_chunks, lengths = [np.empty(0, np.uint32)], []
    for start in range(0, len(texts), _STRINGS_PER_CALL):
        strings = texts.slice(start, _STRINGS_PER_CALL).to_pylist()
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_chunks.append(
            np.fromiter(chain.from_iterable(enc.ids for enc in encodings), np.uint32)
        )
        lengths += map(len, encodings)
    return np.concatenate(id_chunks), np.cumsum(lengths, dtype=np.int64)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and set(" .,").isdisjoint(token.content)
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.content.isalpha()
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a ``large_string`` array."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_byte_buffers(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of ``TextEncoder`` word starts, one entry per byte plus one for the end."""
    starts = np.zeros(len(content) + 1, bool)
    previous, current = content[:-1], content[1:]
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    starts[1:-1] = (current == 0x20) & (previous > 0x20) & (previous < 0x7F)
    starts[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return starts
