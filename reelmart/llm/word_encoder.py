"""Encode text batches with a word-level BPE tokenizer, processing each distinct word only once.

The tokenizer must ignore case, drop whitespace, never merge letters with punctuation and use an
end-of-word suffix. The ids match the tokenizer's own output and are computed several times faster.
"""

import json
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmart.llm import batches

ID_TYPE = np.dtype("<u4")

# Words made of these letters, in either case, only need lower-casing and are never pre-split.
_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_MAX_LETTERS = 24
_PLAIN_WORD = rf"\A[{_LETTERS}{_LETTERS.upper()}]{{1,{_MAX_LETTERS}}}\z"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?)*#$%&"))


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode each text directly with the tokenizer and return its token ids as bytes."""
    encoded = (
        np.array(encoding.ids, ID_TYPE).tobytes()
        for row_slice in batches.iter_text_slices(texts, batches.MEGABYTE // 16)
        for encoding in tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
    )
    return pa.array(encoded, pa.binary())


class WordEncoder:
    """Vectorized BPE encoder for plain words, built from a tokenizer's vocabulary and merges."""

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model["vocab"]
        self.pairs = pa.array([vocab[a] << 32 | vocab[b] for a, b in model["merges"]])
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]])
        # Token id of each byte within a word (row 0) and at the end of a word (row 1).
        self.byte_ids = np.zeros((2, 256), np.int64)
        [(symbols, _)] = tokenizer.pre_tokenizer.pre_tokenize_str(_LETTERS)
        for byte, symbol in zip(_LETTERS.encode(), symbols, strict=True):
            self.byte_ids[:, byte] = (
                vocab[symbol],
                vocab[symbol + model["end_of_word_suffix"]],
            )

    def words_of(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return dictionary-encoded token ids per word, and the word offsets delimiting each text."""
        words, offsets = batches.split_words(_separate_punctuation(texts))
        words = words.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD)
        encoded = [
            encode_texts(tokenizer, words.dictionary.filter(pc.invert(is_plain))),
            self._merge(pc.utf8_lower(words.dictionary.filter(is_plain))),
        ]
        ids = pa.concat_arrays(encoded).take(pc.subtract(pc.rank(is_plain), 1))
        return pa.DictionaryArray.from_arrays(words.indices, ids), offsets

    def _merge(self, words: pa.Array) -> pa.Array:
        """Merge each word's best-ranked pair, batching words by length from longest to shortest."""
        data, offsets = batches.get_text_buffers(words)
        symbols = self.byte_ids[0, data]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self.byte_ids[1, data[offsets[1:] - 1]]
        for length in range(lengths.max(initial=0), 1, -1):
            word_indices = np.flatnonzero(lengths == length)
            positions = offsets[word_indices, None] + np.arange(length - 1)
            left = symbols[positions]
            right = symbols[positions + 1]
            ranks = pc.index_in((left << 32 | right).ravel(), self.pairs).fill_null(
                len(self.pairs)
            )
            ranks = ranks.to_numpy().reshape(positions.shape)
            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(best_pos)), best_pos]
            can_merge = best_rank < len(self.pairs)
            before_merge = (
                np.arange(length - 1) < np.where(can_merge, best_pos, length)[:, None]
            )
            symbols[positions] = np.where(before_merge, left, right)
            symbols[(offsets[word_indices] + best_pos)[can_merge]] = self.merged[
                best_rank[can_merge]
            ]
            lengths[word_indices[can_merge]] -= 1
        ids = symbols[batches.concat_ranges(offsets[:-1], lengths)].astype(ID_TYPE)
        return batches.build_binary_array(
            ids, batches.lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and common punctuation to reduce the distinct word count."""
    data, offsets = batches.get_text_buffers(texts)
    positions = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    positions = positions[_IS_LETTER[data[positions - 1]]]
    spaced = np.insert(data, positions, ord(" "))
    return batches.build_binary_array(
        spaced, offsets + np.searchsorted(positions, offsets)
    ).view(pa.string())
