"""Minimal Markdown parsing for link checking: prose, link targets, anchors and paths.

Only line feeds terminate lines. Whitespace is ASCII only and includes carriage returns.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_INLINE_WHITESPACE = r"[ \t\r\f\x0B]"


def _fence_pattern(fence_char: str, group: int) -> str:
    closing_fence = (
        rf"\n{_INLINE_WHITESPACE}{{0,3}}\{group}{fence_char}*+{_INLINE_WHITESPACE}*+$"
    )
    return rf"({fence_char}{{3,}}+)(?s:.*?)(?:{closing_fence}|\z)"


# Matches a code block from its opening fence to a bare fence at least as long, or to end of input.
_FENCED_BLOCK = rf"(?md)^{_INLINE_WHITESPACE}{{0,3}}(?:{_fence_pattern('`', 1)}|{_fence_pattern('~', 2)})"
_INLINE_CODE = r"`[^`]*`"
# Matching from the last opening bracket finds the same targets without rescanning nested text.
_LINK = r"\[[^\[\]]*+\]\(([^)]*+)\)"

# Unicode noncharacter that replaces each character of inline code when offsets must be preserved.
CODE_MASK = "\uffff"
# In a masked line, matches the full links and images that `extract_link_targets` finds, in order.
MASKED_LINK = rf"!?\[[^\[\]]*+\]{CODE_MASK}*+\({CODE_MASK}*+[^)]++\)"

_HEADING = rf"(?md)^#+{_INLINE_WHITESPACE}(.*)"
_EXPLICIT_ID = rf"\{{#([^}}]+)\}}{_INLINE_WHITESPACE}*\z"
_ID_ATTRIBUTE = r'id="([^"\n]*)"'

# Slugs transliterate umlauts to plain vowels and the sharp s to "ss".
_UMLAUTS, _PLAIN_VOWELS = "äöüÄÖÜ", "aouaou"
_SHARP_S = "ßẞ"


def extract_prose_lines(text: Column) -> Column:
    """Split a document into lines, blanking fenced code blocks while preserving line numbers."""
    prose_segments = F.split(text, _FENCED_BLOCK)
    code_blocks = F.regexp_extract_all(text, F.lit(_FENCED_BLOCK), 0)
    segments = F.zip_with(
        prose_segments,
        code_blocks,
        lambda prose, block: F.concat_ws(
            "", prose, F.regexp_replace(block, r"[^\n]+", "")
        ),
    )
    has_fence = text.contains("```") | text.contains("~~~")
    return F.split(F.when(has_fence, F.array_join(segments, "")).otherwise(text), "\n")


def extract_link_targets(line: Column) -> Column:
    """Extract the non-empty link and image targets from a line, ignoring inline code."""
    prose = F.regexp_replace(line, _INLINE_CODE, "")
    return F.array_remove(F.regexp_extract_all(prose, F.lit(_LINK), 1), "")


def mask_inline_code(line: Column) -> Column:
    """Replace inline code with `CODE_MASK`, preserving the line length.

    Any `CODE_MASK` already in the prose becomes `?`, so the mask marks only inline code.
    """

    def mask_segment(prose: Column, code: Column) -> Column:
        mask = F.repeat(F.lit(CODE_MASK), F.length(code))
        return F.concat_ws("", F.translate(prose, CODE_MASK, "?"), mask)

    code_spans = F.regexp_extract_all(line, F.lit(_INLINE_CODE), 0)
    return F.array_join(
        F.zip_with(F.split(line, _INLINE_CODE), code_spans, mask_segment), ""
    )


def extract_heading_titles(text: Column) -> Column:
    """Extract the text of every heading line, including those inside fenced code blocks."""
    return F.regexp_extract_all(text, F.lit(_HEADING), 1)


def extract_heading_anchors(title: Column) -> Column:
    """Return a heading's anchors: its text and its explicit `{#id}`, if any."""
    explicit_id = F.regexp_extract(title, _EXPLICIT_ID, 1)
    title_and_id = F.array(F.substring_index(title, "{#", 1), explicit_id)
    return F.when(title.contains("{#") & (explicit_id != ""), title_and_id).otherwise(
        F.array(title)
    )


def extract_id_attributes(text: Column) -> Column:
    """Extract the value of every HTML `id` attribute."""
    return F.regexp_extract_all(text, F.lit(_ID_ATTRIBUTE), 1)


def slugify(name: Column) -> Column:
    """Convert to lowercase ASCII letters and digits, collapsing other characters into hyphens."""
    for letter in _SHARP_S:
        name = F.replace(name, F.lit(letter), F.lit("ss"))
    lowered = F.translate(
        name, ascii_uppercase + _UMLAUTS, ascii_lowercase + _PLAIN_VOWELS
    )
    return F.btrim(F.regexp_replace(lowered, "[^a-z0-9]+", "-"), F.lit("-"))


def anchor_variants(anchor: Column) -> Column:
    """Return the slugs that resolve to an anchor, with empty strings for inapplicable variants.

    For example, `25-setup` and `setup` both resolve to `2-5-setup`.
    """
    dotless = F.when(
        anchor.rlike(r"\A[0-9]-[0-9]+-"), F.overlay(anchor, F.lit(""), 2, 1)
    )
    unnumbered = F.regexp_extract(anchor, r"\A[0-9]+-[0-9]+-(?![0-9]+-[0-9]+-)(.*)", 1)
    return F.array(anchor, F.coalesce(dotless, F.lit("")), unnumbered)


def normalize_path(path: Column) -> Column:
    """Resolve `.`, `..` and empty segments, returning null if the path escapes the root."""

    def apply_segment(parts: Column, segment: Column) -> Column:
        depth = F.array_size(parts)
        return (
            F.when(segment.isin("", "."), parts)
            .when(segment != "..", F.array_append(parts, segment))
            .when(depth > 0, F.slice(parts, 1, depth - 1))
        )

    root = F.array().cast("array<string>")
    return F.array_join(F.aggregate(F.split(path, "/"), root, apply_segment), "/")
