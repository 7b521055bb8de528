"""Batch-encode texts to token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.batches import RaggedArray, lengths_to_offsets, split_words

# Word cache capacity per Python worker. Once full, uncached words are re-encoded in each chunk.
REMEMBERED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 40
WORDS_PER_CALL = 256

_CLOSING_PUNCTUATION = "[.,;:!?]"
# Detects whether a tokenizer is sensitive to whitespace, case or attached punctuation.
_PROBE_TEXT = " One  two,\tit's\n\n3 é\x0b(four)\x0c\r\nFIVE. a; I: été!? No... "


class Encoder:
    """Tokenizer wrapper that encodes without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded only once, which is several times faster and gives the same ids.
    If it also folds case and splits off punctuation, `Word,` and `word` share a cache entry.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._known: dict[str, bytes] = {}
        self._marker = self._word_marker()
        self._simplifies = self._encodes_probe_like(
            _normalize_words(pa.array(_PROBE_TEXT.split()))
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text; a null text gives an empty sequence."""
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._marker is None:
            return self._encode_each(texts.fill_null("").to_pylist())
        words, vocabulary = split_words(texts)
        parts, distinct_parts = split_words(
            _normalize_words(vocabulary) if self._simplifies else vocabulary
        )
        ids = self._word_ids(distinct_parts.to_numpy(zero_copy_only=False).tolist())
        return words.substitute(parts.substitute(ids))

    def _encodes_probe_like(self, words: pa.Array) -> bool:
        per_word_ids = self._encode_each(" ".join(words.to_pylist()).split())
        return np.array_equal(
            self._encode_each([_PROBE_TEXT]).values, per_word_ids.values
        )

    def _word_marker(self) -> tuple[int, str] | None:
        """Return a special token to use as word separator, or None if word encoding is unsafe."""
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        conflict_pattern = re.compile(rf"\s|^(\w|{_CLOSING_PUNCTUATION})+$")
        has_conflict = any(
            conflict_pattern.search(token.content) for token in added_tokens.values()
        )
        if (
            not added_tokens
            or has_conflict
            or not self._encodes_probe_like(pa.array([_PROBE_TEXT]))
        ):
            return None
        return min(added_tokens), added_tokens[min(added_tokens)].content

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return RaggedArray(
            ids, lengths_to_offsets([len(encoding) for encoding in encodings])
        )

    def _word_ids(self, words: list[str]) -> RaggedArray:
        packed_ids = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        has_capacity = len(self._known) < REMEMBERED_WORDS
        for index, word, ids in zip(
            miss_indices, uncached_words, self._encode_words(uncached_words)
        ):
            packed_ids[index] = ids
            if has_capacity and len(word) <= MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        byte_lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
        return RaggedArray(
            np.frombuffer(b"".join(packed_ids), np.uint32),
            lengths_to_offsets(byte_lengths // 4),
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in delimited batches, or individually if any contains the separator."""
        separator_id, separator = self._marker
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words), WORDS_PER_CALL)
        )
        ids = self._encode_each(
            [separator.join(batch) + separator for batch in batches]
        ).values
        boundaries = np.flatnonzero(ids == separator_id)
        if len(boundaries) == len(words):
            encoded = RaggedArray(
                np.delete(ids, boundaries),
                lengths_to_offsets(np.diff(boundaries, prepend=-1) - 1),
            )
        else:
            encoded = self._encode_each(words)
        data = encoded.values.tobytes()
        return [
            data[start:end] for start, end in pairwise((4 * encoded.offsets).tolist())
        ]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split off trailing punctuation, in alphabetic words only."""
    is_alphabetic = pc.match_substring_regex(words, rf"^\pL+{_CLOSING_PUNCTUATION}*$")
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(words), f"{_CLOSING_PUNCTUATION}+$", r" \0"
    )
    return pc.if_else(is_alphabetic, normalized, words)
