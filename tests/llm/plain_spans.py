"""Reference implementation of span reports using Python's `re` module."""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Callable, Mapping, Sequence

SpanPatterns = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def find_reference_spans(text: str | None, patterns: SpanPatterns) -> list[str]:
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(regex, text or "", re.ASCII)
        if is_valid(match)
    )
    return [span for _, _, span in matches]


def build_reference_report(
    doc_id: int | None, text: str | None, patterns: SpanPatterns
) -> tuple:
    spans = find_reference_spans(text, patterns)
    counts = (sum(span.startswith(f"{kind}:") for span in spans) for kind in patterns)
    return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), *spans


def extract_base_report(row: tuple, patterns: SpanPatterns) -> tuple:
    """Flatten a span query row, dropping method-specific spans whose kind is not in `patterns`."""
    return *row[:-1], *(
        span for span in row[-1].split(",") if span.split(":")[0] in patterns
    )


def generate_fuzz_documents(
    fragments: Sequence[str], count: int
) -> list[tuple[int, str]]:
    """Concatenate random fragments into documents with adjacent and overlapping matches."""
    rng = random.Random(0)
    return [
        (1000 + n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(count)
    ]
