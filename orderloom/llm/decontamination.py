"""Detect benchmark contamination in training documents.

Test items are stored in a broadcast BM25 index. Each document passage is a query that retrieves
all items that meet a score threshold or share a long n-gram with it. Each hit is then verified
by measuring the verbatim overlap of the item's question and answer with the surrounding text.
Terms are lowercased alphanumeric tokens, so matching is insensitive to changes in case,
whitespace and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    run_starts,
    broadcast_with_class,
    split_words,
)
from orderloom.llm.bm25 import Bm25Index
from orderloom.llm.rows import ROW_KEY, join_findings, row_key, row_struct
from orderloom.operators.shaping import union_by_name
from orderloom.sources.scratch import Scratch

_LEAK_METRICS = ("score", "question_overlap", "answer_overlap")
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), **dict.fromkeys(_LEAK_METRICS, pa.float64())}
)
_LEAKS_SCHEMA = f"array<struct<item_id: long, {', '.join(f'{name}: double' for name in _LEAK_METRICS)}>>"
_UNKNOWN_TERM_ID = -1
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Items are indexed in entries of at most `entry_terms` terms. Passages are twice as long with
    50% overlap, so a quoted entry always fits in one passage. An entry is retrieved if its
    normalised BM25 score reaches `min_score`. An item has leaked if shared n-grams of length
    `gram_terms` cover `min_overlap` of its question or answer and `min_terms` terms in total.
    Shorter items are too generic to detect. Regardless of score and overlap, an item has also
    leaked if it shares `max(run_terms, min_terms)` consecutive terms with a document. Each index
    shard holds about `index_bytes` of item text.
    """

    entry_terms: int = 32
    min_score: float = 0.5
    gram_terms: int = 5
    min_overlap: float = 0.5
    min_terms: int = 8
    index_bytes: int = 32 << 20
    run_terms: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer`, using the last sentence or line as the answer.

    Single-sentence text becomes the question, with an empty answer.
    """
    # In the reversed text, match from the first word to the nearest sentence end or line break.
    last_sentence = r"^([^\pL\pN]*+[\pL\pN][\s\S]*?)(?:\s[.?!]|\n)"
    answer = F.reverse(F.regexp_extract(F.reverse("text"), last_sentence, 1))
    question = F.left("text", F.length("text") - F.length(answer))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return `doc_id` and `leaks` per row, given `items` with `item_id`, `question` and `answer`.

    Each leak has the `item_id`, the best passage `score`, and the fractions of question and answer
    terms that matched. A null question or answer is treated as empty, with overlap 0. Items are
    deduplicated, but identical items with different IDs are all reported. `leaks` is empty if
    there are no items or the text has no terms.
    """
    return _with_leaks(docs, items, criteria, "doc_id")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows in which `find_leaks` detects a benchmark item."""
    annotated_df = _with_leaks(docs, items, criteria, row_struct())
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria,
    passthrough_col: Column | str,
) -> DataFrame:
    """Compute `leaks` with one scan per index shard. A single shard requires no shuffle."""
    text_cols = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 0) / criteria.index_bytes)

    def broadcast_searcher(shard_df: DataFrame) -> Broadcast[_LeakSearcher]:
        table = shard_df.toArrow().sort_by(
            [(name, "ascending") for name in items.columns]
        )
        return broadcast_with_class(docs.sparkSession, _LeakSearcher(table, criteria))

    def detect_leaks(searcher: Broadcast[_LeakSearcher]) -> Column:
        text = F.make_valid_utf8("text")
        return map_texts(
            text, lambda texts: searcher.value.leaks(texts), _LEAKS_SCHEMA
        ).alias("leaks")

    if num_shards <= 1:
        return docs.select(passthrough_col, detect_leaks(broadcast_searcher(items)))
    scratch = Scratch(docs.sparkSession, "leaks")
    leak_dfs = []
    for shard_id in range(num_shards):
        searcher = broadcast_searcher(
            items.filter(F.pmod(F.xxhash64(*items.columns), num_shards) == shard_id)
        )
        hits_df = docs.select(*row_key(), detect_leaks(searcher))
        leak_dfs.append(
            scratch.save(
                hits_df.select(*ROW_KEY, F.explode("leaks").alias("leak"))
            ).rows
        )
        searcher.destroy()
    merged_df = (
        union_by_name(leak_dfs)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
    )
    annotated_df = join_findings(docs, merged_df, passthrough_col).drop(*ROW_KEY)
    return annotated_df.withColumn("leaks", F.coalesce("leaks", F.array()))


def _terms(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Tokenise `texts` and return each text's term IDs along with the vocabulary."""
    word_ids, word_vocab = split_words(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(word_vocab), r"[^\pL\pM\pN]+", " "
    )
    word_to_terms, term_vocab = split_words(normalised)
    return word_ids.substitute(word_to_terms), term_vocab


class _LeakSearcher:
    """Search index over benchmark items, with their term sequences stored for verifying hits."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._criteria = criteria
        self._item_ids = items["item_id"].to_pylist()
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        separator = pa.scalar(" ", questions.type)
        self._items, self._terms = _terms(
            pc.binary_join_element_wise(questions, answers, separator)
        )
        self._question_lengths = _terms(questions)[0].lengths
        entries = [
            (item, positions)
            for item in range(len(items))
            for positions in self._entries(item)
        ]
        self._item_of_entry = np.array([item for item, _ in entries], np.int64)
        flat_positions = np.concatenate(
            [np.empty(0, np.int64), *(positions for _, positions in entries)]
        )
        entry_term_ids = RaggedArray(
            self._items.values[flat_positions],
            lengths_to_offsets([len(positions) for _, positions in entries]),
        )
        self._index = Bm25Index(entry_term_ids, len(self._terms), criteria.min_score)
        position_to_entry = np.zeros(len(self._items.values), np.int64)
        np.maximum.at(position_to_entry, flat_positions, entry_term_ids.owners)
        ngram_length = max(criteria.run_terms, criteria.min_terms)
        self._run_index = _NgramIndex(self._items, position_to_entry, ngram_length)

    def _entries(self, item: int) -> Iterator[np.ndarray]:
        """Yield an item's index entries as positions in the flattened term array of all items.

        The question and answer can leak independently, so each is indexed separately if long enough.
        """
        positions = np.arange(*self._items.offsets[item : item + 2])
        min_terms = self._criteria.min_terms
        question, answer = np.split(positions, [self._question_lengths[item]])
        for segment in (question if len(question) >= min_terms else positions, answer):
            if len(segment) >= min_terms:
                yield from np.array_split(
                    segment, math.ceil(len(segment) / self._criteria.entry_terms)
                )

    def leaks(self, texts: pa.Array) -> pa.Array:
        batch_term_ids, batch_vocab = _terms(texts)
        index_term_ids = (
            pc.index_in(batch_vocab, self._terms).fill_null(_UNKNOWN_TERM_ID).to_numpy()
        )
        documents = RaggedArray(
            index_term_ids[batch_term_ids.values], batch_term_ids.offsets
        )
        best_metrics: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for document, item, start, end, score in self._retrieve(documents):
            overlaps = self._verify(
                item, documents[document][max(start, 0) : end].tolist()
            )
            if overlaps:
                previous = best_metrics[document].get(item, (0.0, 0.0, 0.0))
                best_metrics[document][item] = tuple(
                    map(max, previous, (min(score, 1.0), *overlaps))
                )
        leaks = [
            [(self._item_ids[item], *row[item]) for item in sorted(row)]
            for row in best_metrics
        ]
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _retrieve(
        self, documents: RaggedArray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Return (document, item, start, end, best score) for each candidate window of terms."""
        stride = self._criteria.entry_terms
        passage_counts = np.maximum(-(-documents.lengths // stride) - 1, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        passages = self._passages(documents, passage_offsets)
        hits = self._index.search(passages), self._quoting(
            documents, passages, passage_offsets
        )
        passage, entry, score = map(np.concatenate, zip(*hits))
        item = self._item_of_entry[entry]
        order = np.lexsort((passage, item))
        passage, item, score = passage[order], item[order], score[order]
        document = np.searchsorted(passage_offsets, passage, side="right") - 1
        passage_start = (passage - passage_offsets[document]) * stride
        padding = self._items.lengths[item]
        start = passage_start - padding
        end = passage_start + 2 * stride + padding
        # Merge overlapping context windows for the same item so they are verified together.
        group_starts = run_starts(document, item, np.cumsum(start > np.roll(end, 1)))
        first_values = (column[group_starts] for column in (document, item, start))
        max_values = (
            np.maximum.reduceat(column, group_starts) for column in (end, score)
        )
        return zip(*(column.tolist() for column in (*first_values, *max_values)))

    def _quoting(
        self, documents: RaggedArray, passages: RaggedArray, passage_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, entry, score) arrays for long n-gram matches, even below `min_score`."""
        document, start, entry = self._run_index.search(documents)
        passage = passage_offsets[document] + start // self._criteria.entry_terms
        pairs = np.unique(
            np.minimum(passage, passage_offsets[document + 1] - 1) << 32 | entry
        )
        passage, entry = pairs >> 32, pairs & 0xFFFFFFFF
        return passage, entry, self._index.scores(passages.take(passage), entry)

    def _passages(
        self, documents: RaggedArray, passage_offsets: np.ndarray
    ) -> RaggedArray:
        """Return each passage's distinct indexed terms. An occurrence is in up to two passages."""
        known_positions = np.flatnonzero(documents.values != _UNKNOWN_TERM_ID)
        document = documents.owners[known_positions]
        term = documents.values[known_positions]
        first_passage = passage_offsets[document]
        passage = (
            first_passage
            + (known_positions - documents.offsets[document])
            // self._criteria.entry_terms
        )
        pairs = passage << 32 | term
        in_current = passage < passage_offsets[document + 1]
        in_previous = passage > first_passage
        pairs = np.sort(
            np.concatenate([pairs[in_current], pairs[in_previous] - (1 << 32)])
        )
        pairs = pairs[run_starts(pairs)]
        offsets = np.searchsorted(pairs, np.arange(passage_offsets[-1] + 1) << 32)
        return RaggedArray(pairs & 0xFFFFFFFF, offsets)

    def _verify(self, item: int, context: list[int]) -> tuple[float, float] | None:
        """Return the question and answer overlap with `context`, or None if it is not a leak."""
        criteria = self._criteria
        terms = self._items[item].tolist()
        question_length = self._question_lengths[item]
        segments = terms[:question_length], terms[question_length:]
        covered_counts = [
            _count_covered_terms(segment, context, criteria.gram_terms)
            for segment in segments
        ]
        question_overlap, answer_overlap = (
            count / max(len(segment), 1)
            for count, segment in zip(covered_counts, segments)
        )
        if (
            sum(covered_counts) >= criteria.min_terms
            and max(question_overlap, answer_overlap) >= criteria.min_overlap
        ):
            return question_overlap, answer_overlap
        length = self._run_index.length
        if not set(_iter_ngrams(terms, length)).isdisjoint(
            _iter_ngrams(context, length)
        ):
            return question_overlap, answer_overlap
        return None


class _NgramIndex:
    """Index from the hash of each item n-gram of `length` terms to the entry at its midpoint.

    An n-gram may cross entry boundaries and the boundary between a question and its answer.
    """

    def __init__(self, items: RaggedArray, position_to_entry: np.ndarray, length: int):
        self.length = length
        starts, hashes = _hash_ngrams(items, length)
        entries = position_to_entry[starts + length // 2]
        order = np.lexsort((entries, hashes))
        distinct = order[run_starts(hashes[order], entries[order])]
        self._hashes, counts = np.unique(hashes[distinct], return_counts=True)
        self._entries = RaggedArray(entries[distinct], lengths_to_offsets(counts))

    def search(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text, offset in text, entry) arrays for all n-grams whose hash is indexed."""
        starts, hashes = _hash_ngrams(texts, self.length)
        slots = np.searchsorted(self._hashes, hashes)
        hits = np.flatnonzero(slots < len(self._hashes))
        hits = hits[self._hashes[slots[hits]] == hashes[hits]]
        entries = self._entries.take(slots[hits])
        start = starts[hits][entries.owners]
        text_idx = np.searchsorted(texts.offsets, start, side="right") - 1
        return text_idx, start - texts.offsets[text_idx], entries.values


def _hash_ngrams(texts: RaggedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start offset and hash of each n-gram of known terms within a single text."""
    unknown_cumsum = lengths_to_offsets(texts.values == _UNKNOWN_TERM_ID)
    owners = texts.owners
    starts = np.flatnonzero(unknown_cumsum[length:] == unknown_cumsum[:-length])
    starts = starts[owners[starts] == owners[starts + length - 1]]
    terms = texts.values.astype(np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(length):
        hashes = hashes * _HASH_FACTOR + terms[shift:][starts]
    return starts, hashes


def _iter_ngrams(terms: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[shift:] for shift in range(length)))


def _count_covered_terms(
    segment: list[int], context: list[int], ngram_length: int
) -> int:
    """Count `segment` terms in n-grams shared with `context`. A short segment is one n-gram."""
    length = min(ngram_length, len(segment))
    shared = set(_iter_ngrams(segment, length)).intersection(
        _iter_ngrams(context, length)
    )
    starts = (
        [i for i, ngram in enumerate(_iter_ngrams(segment, length)) if ngram in shared]
        if shared
        else []
    )
    return len({start + shift for start in starts for shift in range(length)})
