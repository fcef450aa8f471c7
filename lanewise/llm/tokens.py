"""Text tokenization with a word-level cache, so each distinct word is tokenized only once."""

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from lanewise.llm.arrays import counts_to_offsets, chunk_slices, pack, concat_ranges
from lanewise.llm.text import Spans, Texts

# Exercises every assumption that the word-level cache makes about a tokenizer.
_PROBE_TEXT = "The cat's  Hat, sat.\n\tÉté Über-all... 12,5 A. x, (Y) z.\r\n"
_BYTES_PER_CALL = 2**13


class Encoder:
    """Encodes texts exactly as the tokenizer in ``definition`` does, without special tokens.

    Many tokenizers ignore whitespace and case, and split punctuation from letters. For those, the
    token ids of up to ``max_words`` words are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str, max_words: int = 1_500_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_words
        self._forget()
        probe = Texts.of(pa.array([_PROBE_TEXT]))
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _forget(self) -> None:
        self._known = pd.Index(np.empty(0, np.uint64))
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_whole(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = _decode_spans(texts, texts.bounds[:-1], texts.bounds[1:])
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(token_ids), counts_to_offsets(
            [len(ids) for ids in token_ids]
        )

    def _encode_words(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > self._max_words or len(self._ids) > 8 * self._max_words:
            self._forget()
        texts, words = _normalize_words(texts)
        codes, unique_hashes = pd.factorize(texts.hashes(words.starts, words.ends))
        cache_indices = self._known.get_indexer(unique_hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            word_indices = np.empty(len(unique_hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            cache_indices[cache_misses] = len(self._known) + np.arange(
                len(cache_misses)
            )
            new_word_indices = word_indices[cache_misses]
            self._learn(
                unique_hashes[cache_misses],
                texts,
                words.starts[new_word_indices],
                words.ends[new_word_indices],
            )
        starts = self._bounds[cache_indices]
        token_counts = (self._bounds[cache_indices + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], token_counts)],
            counts_to_offsets(token_counts)[words.bounds],
        )

    def _learn(
        self,
        word_hashes: np.ndarray,
        texts: Texts,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        words = _decode_spans(texts, starts, ends)
        token_ids = [self._ids]
        token_counts = []
        for chunk in chunk_slices(ends - starts, _BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                words[chunk], is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.uint32))
            word_indices = np.array(encoding.word_ids, np.int64)
            token_counts.append(
                np.bincount(word_indices, minlength=chunk.stop - chunk.start)
            )
        new_offsets = len(self._ids) + np.cumsum(np.concatenate(token_counts))
        self._ids, self._bounds = np.concatenate(token_ids), np.concatenate(
            [self._bounds, new_offsets]
        )
        self._known = self._known.append(pd.Index(word_hashes))


def _decode_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    packed = pack(
        texts.data[concat_ranges(starts, ends - starts)],
        counts_to_offsets(ends - starts),
    )
    return [
        value.decode(errors="replace")
        for value in packed.to_numpy(zero_copy_only=False)
    ]


def _normalize_words(texts: Texts) -> tuple[Texts, Spans]:
    """Lowercase each word's initial capital and split off a trailing comma or period."""
    starts, ends, _ = texts.words()
    data = texts.data.copy()
    # A combining mark may compose with only one case of a letter, so the next byte must be ASCII.
    next_is_ascii = data[np.minimum(starts + 1, ends - 1)] < 128
    data[starts[next_is_ascii & (data[starts] - np.uint8(ord("A")) < 26)]] += np.uint8(
        32
    )
    last_byte = data[ends - 1]
    prev_byte = data[np.maximum(ends - 2, starts)]
    follows_letter = (prev_byte | np.uint8(32)) - np.uint8(ord("a")) < 26
    split_indices = np.flatnonzero(
        follows_letter & ((last_byte == ord(",")) | (last_byte == ord(".")))
    )
    punct_positions = ends[split_indices] - 1
    starts = np.insert(starts, split_indices + 1, punct_positions)
    ends = np.insert(ends, split_indices, punct_positions)
    return Texts(data, texts.bounds), Spans(
        starts, ends, np.searchsorted(starts, texts.bounds)
    )
