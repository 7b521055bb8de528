"""Exact substring deduplication using a compacted de Bruijn graph.

Edges are word k-mers, nodes are the (k-1)-mers they connect, and each document is a walk through
the graph. A duplicated passage is a path that is traversed more than once.

1. Tasks contract the edges of each walk into arcs between anchor nodes. A window's anchor is its
   minimizer (the node with the smallest hash), so identical windows have the same anchor
   regardless of position, and only about one node in thirteen is shuffled.
2. Joins compact the repeated nodes into maximal nonbranching paths and find where each walk enters
   and exits them. The number of joins is constant regardless of path length.
3. The words at those source positions are verified with SHA-256: the path as a single span, and
   each window that extends past either end separately. The graph's short hashes only generate
   candidates; no word is removed without verification.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.batches import (
    RaggedArray,
    as_bytes,
    iter_chunks,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
)
from orderloom.llm.rows import ROW_KEY, join_findings, row_key, row_struct
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

WINDOW_WORDS = 35
EDGE_WORDS = 11

# Sentinel for the missing arc at either end of a walk and on both sides of a self-looping node.
_NO_ARC = 0
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_KEY_SCHEMA = "key_id long, key_hash long"
_POSITION_SCHEMA = "at int, lead int, windows int"
_VISIT_SCHEMA = f"{_KEY_SCHEMA}, node long, loops boolean, arc_in long, arc_out long, {_POSITION_SCHEMA}"
_SPAN_DIGEST_SCHEMA = (
    f"{_KEY_SCHEMA}, digest_high long, digest_low long, start int, end int"
)
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, edge_words: int = EDGE_WORDS
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    For each row, returns `doc_id`, the remaining `text` with its original whitespace, `n_words`,
    `n_removed` and the `removed` word ranges. All occurrences are removed, including those within
    one document or across duplicate rows. A null text stays null and has zero words. `edge_words`
    is the graph's k-mer size and affects only performance.
    """
    return _with_dedup_result(docs, window, edge_words, "doc_id").select(
        "doc_id", "result.*"
    )


def with_deduplicated_text(
    docs: DataFrame, window: int = WINDOW_WORDS, edge_words: int = EDGE_WORDS
) -> DataFrame:
    """Apply `remove_repeated_spans` to `text`, keeping all columns and rows, even empty texts."""
    other_columns = row_struct().withField("text", F.lit("")).alias("row")
    result_df = _with_dedup_result(docs, window, edge_words, other_columns)
    updated_row = F.col("row").withField("text", F.col("result.text"))
    return result_df.select(updated_row.alias("row")).select("row.*")


def _verify_repeated_paths(docs: DataFrame, window: int, edge_words: int) -> DataFrame:
    """Return the candidate `paths` and their false-positive spans (`refuted`) per `ROW_KEY`."""
    spark = docs.sparkSession
    paths_scratch = Scratch(spark, "paths")
    with Scratch(spark, "graph") as graph_scratch:
        paths_df = paths_scratch.save(
            find_repeated_paths(docs, window, edge_words, graph_scratch)
        ).rows
    digests_df = (
        join_findings(docs, paths_df, "doc_id", "text")
        .filter(F.isnotnull("paths"))
        .mapInArrow(partial(_iter_span_digests, window=window), _SPAN_DIGEST_SCHEMA)
    )
    # A unique span forms a single-row group, so the aggregation preserves its position. This
    # avoids joining back to the digests, however many documents share a passage.
    position_aggs = (F.min(name).alias(name) for name in (*ROW_KEY, "start", "end"))
    false_positives_df = (
        digests_df.groupBy("digest_high", "digest_low")
        .agg(F.count("*").alias("occurrences"), *position_aggs)
        .filter(F.col("occurrences") == 1)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("start", "end")).alias("refuted"))
    )
    return paths_df.join(false_positives_df, list(ROW_KEY), "left")


def _with_dedup_result(
    docs: DataFrame, window: int, edge_words: int, passthrough: Column | str
) -> DataFrame:
    """Return each row's `passthrough` column and `result`, streaming texts in bounded chunks."""
    passthrough_field = docs.select(passthrough).schema[0]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            result = _remove_spans(
                batch["text"], batch["paths"], batch["refuted"], window
            )
            yield pa.record_batch(
                {
                    passthrough_field.name: batch[passthrough_field.name],
                    "result": result,
                }
            )

    joined_df = join_findings(
        docs, _verify_repeated_paths(docs, window, edge_words), passthrough, "text"
    ).drop(*ROW_KEY)
    schema = StructType([passthrough_field]).add(
        "result", StructType.fromDDL(_RESULT_SCHEMA)
    )
    return joined_df.mapInArrow(deduplicate_batches, schema.toNullable())


def find_repeated_paths(
    docs: DataFrame, window: int, edge_words: int, scratch: Scratch
) -> DataFrame:
    """Return the repeated nonbranching `paths` that each document traverses, keyed by `ROW_KEY`.

    A path is identified by its first `node` and covers the words from `start` to `end`. Windows
    from `first_window` to `last_window` are anchored on it. Only these windows can be duplicates.
    """
    if window < 1 or edge_words < 2:
        raise ValueError("A window needs one word and an edge two")
    node_words = min(edge_words - 1, window)
    iter_visits = partial(_iter_node_visits, window=window, node_words=node_words)
    visits_df = scratch.save(
        docs.select(*row_key(), "text").mapInArrow(iter_visits, _VISIT_SCHEMA)
    ).rows
    is_repeated = (F.count("*") > 1) | F.bool_or("loops")
    nodes_df = scratch.save(
        visits_df.groupBy("node")
        .agg(
            is_repeated.alias("is_repeated"),
            _unique_arc_or_null("arc_in"),
            _unique_arc_or_null("arc_out"),
        )
        .filter("is_repeated")
    ).rows
    # An arc is internal to a path if it is the only arc out of its source and into its target.
    outgoing_df = nodes_df.select(
        F.col("node").alias("source"), F.col("arc_out").alias("arc")
    )
    incoming_df = nodes_df.select(
        F.col("node").alias("target"), F.col("arc_in").alias("arc")
    )
    internal_arcs_df = outgoing_df.join(incoming_df, "arc")

    def find_endpoints(side: str, is_end: bool) -> DataFrame:
        unmatched_df = nodes_df.join(
            internal_arcs_df.select(F.col(side).alias("node")), "node", "left_anti"
        )
        return unmatched_df.select("node", F.lit(is_end).alias("closes"))

    endpoints_df = scratch.save(
        find_endpoints("target", False).union(find_endpoints("source", True))
    ).rows
    first_window = F.col("at") - F.col("lead")
    boundary_window = first_window + F.when(
        F.col("closes"), F.col("windows") - 1
    ).otherwise(0)
    marker = F.struct("at", "closes", boundary_window.alias("window"), "node")
    markers_df = (
        lookup_join(visits_df, endpoints_df, "node", "inner")
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(marker)).alias("marks"))
    )

    def build_path(start_marker: Column, index: Column) -> Column:
        end_marker = F.get("marks", index + 1)
        path = F.struct(
            start_marker["node"].alias("node"),
            start_marker["at"].alias("start"),
            (end_marker["at"] + node_words).alias("end"),
            start_marker["window"].alias("first_window"),
            end_marker["window"].alias("last_window"),
        )
        return F.when(~start_marker["closes"] & end_marker["closes"], path)

    return markers_df.select(
        *ROW_KEY, F.array_compact(F.transform("marks", build_path)).alias("paths")
    )


def _unique_arc_or_null(arc_col: str) -> Column:
    """Return the arc shared by all visits to a node, or null if walks branch or end there."""
    return F.when(
        (F.min(arc_col) == F.max(arc_col)) & (F.min(arc_col) != _NO_ARC), F.min(arc_col)
    ).alias(arc_col)


def _iter_node_visits(
    batches: Iterator[pa.RecordBatch], window: int, node_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive `windows` with the same anchor.

    The first window starts `lead` words before the anchor. In periodic text, consecutive visits to
    the same anchor also collapse into one row, with `loops` set.
    """
    for batch in iter_chunks(batches):
        words, vocabulary = split_words(batch["text"])
        window_counts = np.maximum(words.lengths - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        if not len(window_starts):
            continue
        hash_spans = _span_hasher(hash_strings(vocabulary)[words.values])
        node_hashes = hash_spans(np.s_[:-node_words], np.s_[node_words:])
        anchors = _sliding_argmin(node_hashes, window - node_words + 1)[window_starts]
        window_docs = np.repeat(np.arange(len(words)), window_counts)
        run_offsets = run_starts(window_docs, node_hashes[anchors])
        run_lengths = np.diff(run_offsets, append=len(window_starts))
        positions, doc_indices = anchors[run_offsets], window_docs[run_offsets]
        is_loop = anchors[run_offsets + run_lengths - 1] != positions
        is_arc = (doc_indices[:-1] == doc_indices[1:]) & ~is_loop[:-1] & ~is_loop[1:]
        arcs = np.where(
            is_arc,
            hash_spans(positions[:-1], positions[1:] + node_words).view(np.int64),
            _NO_ARC,
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in ROW_KEY},
                "node": node_hashes[positions].view(np.int64),
                "loops": is_loop,
                "arc_in": np.insert(arcs, 0, _NO_ARC),
                "arc_out": np.append(arcs, _NO_ARC),
                "at": (positions - words.offsets[doc_indices]).astype(np.int32),
                "lead": (positions - window_starts[run_offsets]).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
            }
        )


def _span_hasher(word_hashes: np.ndarray) -> Callable[..., np.ndarray]:
    """Build a polynomial hash function for word spans `[starts, ends)`, taking O(1) per span."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes) + 1, base, np.uint64))

    prefix_hashes = np.insert(
        np.cumsum(word_hashes * compute_powers(_HASH_BASE)[:-1]), 0, 0
    )
    inverse_powers = compute_powers(pow(_HASH_BASE, -1, 1 << 64))
    return (
        lambda starts, ends: (prefix_hashes[ends] - prefix_hashes[starts])
        * inverse_powers[starts]
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties."""
    sort_keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        covered += step
    return (sort_keys & _LOW_32_BITS_MASK).view(np.int64)


def _extract_field(structs: pa.Array, name: str) -> RaggedArray:
    return RaggedArray.shaped_like(structs, structs.flatten().field(name))


def _word_byte_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by an end sentinel of `len(text) + 1`."""
    padded = np.frombuffer(b" " + text, np.uint8)
    is_space = (padded == 0x20) | ((padded >= 0x09) & (padded <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text) + 1)


def _iter_span_digests(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield digests of spans that together cover each window of a path exactly once."""
    for batch in iter_chunks(batches):
        path_docs = _extract_field(batch["paths"], "start").owners
        field_names = ("start", "end", "first_window", "last_window")
        start, end, first, last = (
            _extract_field(batch["paths"], name).values for name in field_names
        )
        # Windows in `[inner_start, inner_end)` lie fully within the path; a short path has none.
        is_long = end - start >= window
        inner_start = np.where(is_long, start, first)
        inner_end = np.where(is_long, end - window + 1, first)
        boundary_counts = np.concatenate([inner_start - first, last + 1 - inner_end])
        boundary_starts = concat_ranges(
            np.concatenate([first, inner_end]), boundary_counts
        )
        starts = np.concatenate([start[is_long], boundary_starts]).astype(np.int32)
        ends = np.concatenate([end[is_long], boundary_starts + window]).astype(np.int32)
        doc_indices = np.concatenate(
            [path_docs[is_long], np.repeat(np.tile(path_docs, 2), boundary_counts)]
        )

        texts = [b" ".join(text.split()) for text in as_bytes(batch["text"])]
        word_offsets = lengths_to_offsets([text.count(b" ") + 1 for text in texts])[
            doc_indices
        ]
        joined_text = b" ".join(texts)
        byte_offsets = _word_byte_offsets(joined_text)
        byte_ranges = zip(
            byte_offsets[word_offsets + starts].tolist(),
            (byte_offsets[word_offsets + ends] - 1).tolist(),
        )
        digests = b"".join(
            [
                hashlib.sha256(joined_text[low:high]).digest()
                for low, high in byte_ranges
            ]
        )
        digest_parts = np.frombuffer(digests, "<i8").reshape(-1, 4)
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in ROW_KEY},
                "digest_high": digest_parts[:, 0],
                "digest_low": digest_parts[:, 1],
                "start": starts,
                "end": ends,
            }
        )


def _remove_spans(
    texts: pa.Array, paths: pa.Array, false_positives: pa.Array, window: int
) -> pa.Array:
    first_windows = _extract_field(paths, "first_window")
    last_windows = _extract_field(paths, "last_window")
    unique_starts = _extract_field(false_positives, "start")
    unique_ends = _extract_field(false_positives, "end")
    deduped_texts = []
    word_counts = []
    removed_spans = []
    for row, text in enumerate(as_bytes(texts)):
        byte_offsets = _word_byte_offsets(text)
        spans = []
        if len(first_windows[row]):
            is_repeated = np.zeros(len(byte_offsets), bool)
            is_repeated[
                concat_ranges(
                    first_windows[row], last_windows[row] - first_windows[row] + 1
                )
            ] = True
            unique_window_counts = unique_ends[row] - unique_starts[row] - window + 1
            is_repeated[concat_ranges(unique_starts[row], unique_window_counts)] = False
            spans = _merge_windows(np.flatnonzero(is_repeated), window)
            boundaries = [
                0,
                *(byte_offsets[word] for span in spans for word in span),
                len(text),
            ]
            text = b"".join(
                text[low:high] for low, high in zip(boundaries[::2], boundaries[1::2])
            )
        deduped_texts.append(text)
        word_counts.append(len(byte_offsets) - 1)
        removed_spans.append(spans)
    fields = {
        "text": pa.array(
            deduped_texts, pa.binary(), mask=np.array(texts.is_null())
        ).view("string"),
        "n_words": pa.array(word_counts, pa.int64()),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        "removed": pa.array(removed_spans, pa.list_(_SPAN_ARROW_TYPE)),
    }
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word ranges; `starts` must be ascending."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    range_starts = starts[np.append(0, gaps + 1)]
    range_ends = starts[np.append(gaps, -1)] + window
    return list(zip(range_starts.tolist(), range_ends.tolist()))
