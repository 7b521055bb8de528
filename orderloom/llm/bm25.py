"""BM25 inverted index for batched retrieval of all entries that meet a score threshold.

Search uses block-max WAND (Ding and Suel, 2011). Blocks are aligned by entry ID across posting
lists, so blocks that cannot reach the threshold are pruned before cursors are initialised
(Dimopoulos, Nepomnyachiy and Suel, 2013). Results are identical to exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderloom.llm.batches import RaggedArray, lengths_to_offsets, run_starts

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

# Number of (query, block) upper bounds held in memory per batch.
BOUNDS_AT_A_TIME = 1 << 19
# Prevents false pruning when floating-point error puts an upper bound below the true score.
_ROUNDING_TOLERANCE = 1e-6


class Bm25Index:
    """BM25 index over `entries`, each a non-empty list of term IDs below `term_count`.

    Scores are normalised by the entry's score against itself. They therefore lie between 0 and 1,
    and a single `threshold` works for entries of any length.
    """

    def __init__(self, entries: RaggedArray, term_count: int, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The score threshold has to lie in (0, 1]")
        self.threshold = threshold
        self._block_count = len(entries) // BLOCK_ENTRIES + 1
        self._stride = self._block_count * BLOCK_ENTRIES
        # Posting keys sort by term, then by entry.
        occurrences = entries.values.astype(np.int64) * self._stride + entries.owners
        keys, term_freq = np.unique(occurrences, return_counts=True)
        term, entry = np.divmod(keys, self._stride)
        doc_freq = np.bincount(term)[term]
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            entries.lengths[entry] * len(entries) / max(len(entries.values), 1)
        )
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        self._impacts = weights / np.bincount(entry, weights)[entry]
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        starts, maxima = self._block_maxima(np.arange(len(keys)))
        self._block_max = np.repeat(maxima, np.diff(starts, append=len(keys)))

        # Frequent terms have long posting lists and low impact. To skip those postings, block
        # bounds assume each entry's most frequent terms match, up to half the threshold.
        order = np.lexsort((-doc_freq, entry))
        is_nonessential = (
            _grouped_cumsum(self._impacts[order], entry[order]) < threshold / 2
        )
        nonessential = order[is_nonessential]
        essential = np.sort(order[~is_nonessential])
        base_scores = np.bincount(
            entry[nonessential], self._impacts[nonessential], self._stride
        )
        self._head_starts = base_scores.reshape(-1, BLOCK_ENTRIES).max(axis=1)
        starts, self._telling_max = self._block_maxima(essential)
        self._telling_block = entry[essential[starts]] // BLOCK_ENTRIES
        blocks_per_term = np.bincount(term[essential[starts]], minlength=term_count)
        self._telling = RaggedArray(
            np.arange(len(starts)), lengths_to_offsets(blocks_per_term)
        )

    def search(self, queries: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) arrays of all hits. Each query's terms must be distinct."""
        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        batch_size = max(BOUNDS_AT_A_TIME // self._block_count, 1)
        for batch_start in range(0, len(queries), batch_size):
            batch = np.arange(batch_start, min(batch_start + batch_size, len(queries)))
            query, block = self._live_blocks(queries.take(batch))
            query += batch_start
            for pair_idx, entry, score in self._wand(queries.take(query), block):
                hits.append((query[pair_idx], entry, score))
        return tuple(map(np.concatenate, zip(*hits)))

    def scores(self, queries: RaggedArray, entries: np.ndarray) -> np.ndarray:
        """Score each query against the corresponding entry, ignoring the threshold."""
        query = queries.owners
        keys = queries.values.astype(np.int64) * self._stride + entries[query]
        posting = np.searchsorted(self._keys, keys)
        is_match = self._keys[posting] == keys
        return np.bincount(
            query[is_match], self._impacts[posting[is_match]], len(queries)
        )

    def _block_maxima(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and maximum impact of each (term, block) group in `postings`."""
        starts = run_starts(self._keys[postings] // BLOCK_ENTRIES)
        return starts, np.maximum.reduceat(self._impacts[postings], starts)

    def _live_blocks(self, queries: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, block) pairs whose score upper bound meets the threshold."""
        matches = queries.substitute(self._telling)
        cells = matches.owners * self._block_count + self._telling_block[matches.values]
        sums = np.bincount(
            cells, self._telling_max[matches.values], len(queries) * self._block_count
        )
        bounds = sums.reshape(len(queries), -1) + self._head_starts
        return np.nonzero(bounds >= self.threshold - _ROUNDING_TOLERANCE)

    def _wand(
        self, queries: RaggedArray, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND, vectorised over (query, block) pairs, and yield (pair, entry, score) arrays."""
        pair_idx = queries.owners
        base_key = queries.values.astype(np.int64) * self._stride
        cursor = np.searchsorted(
            self._keys, base_key + blocks[pair_idx] * BLOCK_ENTRIES
        )
        block_ends = (blocks + 1) * BLOCK_ENTRIES
        while True:
            entry = self._keys[cursor] - base_key
            in_block = np.flatnonzero(entry < block_ends[pair_idx])
            if not len(in_block):
                return
            order = in_block[
                np.argsort(pair_idx[in_block] * self._stride + entry[in_block])
            ]
            pair_idx, base_key, cursor, entry = (
                a[order] for a in (pair_idx, base_key, cursor, entry)
            )
            # The pivot is the first entry whose cumulative upper bound meets the threshold.
            meets_threshold = (
                _grouped_cumsum(self._block_max[cursor], pair_idx)
                >= self.threshold - _ROUNDING_TOLERANCE
            )
            pivots = block_ends.copy()
            np.minimum.at(pivots, pair_idx[meets_threshold], entry[meets_threshold])
            is_active = (pivots < block_ends)[pair_idx]
            pair_idx, base_key, cursor = (
                pair_idx[is_active],
                base_key[is_active],
                cursor[is_active],
            )
            pivot_key = base_key + pivots[pair_idx]
            before_pivot = self._keys[cursor] < pivot_key
            cursor[before_pivot] = np.searchsorted(self._keys, pivot_key[before_pivot])
            on_pivot = self._keys[cursor] == pivot_key
            scores = np.bincount(
                pair_idx[on_pivot], self._impacts[cursor[on_pivot]], len(blocks)
            )
            hits = np.flatnonzero(np.round(scores, 9) >= self.threshold)
            yield hits, pivots[hits], scores[hits]
            cursor += on_pivot


def _grouped_cumsum(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return cumulative sums of `values` that reset whenever the value in `groups` changes."""
    sums = np.cumsum(values)
    starts = run_starts(groups)
    return sums - np.repeat(
        sums[starts] - values[starts], np.diff(starts, append=len(values))
    )
