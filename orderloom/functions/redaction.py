"""Credential redaction for free text.

Covers the secret formats commonly found in logs. It is not exhaustive: key bodies, password files
and keys such as `secret_key=` are not redacted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace within a line. No rule matches across a line feed.
_INLINE_WHITESPACE = r"[ \t\r\f\x0B]"

# Credential patterns and their replacements, applied in order.
CREDENTIAL_RULES = (
    # Java regex alternation takes the first match, not the longest. The single-quoted form is
    # longer only if it contains a delimiter, so it is restricted to that case.
    (
        rf"(?i)(password|passwd|secret|token|api[-_]?key){_INLINE_WHITESPACE}*[:=]{_INLINE_WHITESPACE}*"
        r"""(?:"[^"\n]*"|'[^'\s;,")]*+[^'\n]+'|[^\s;,")]*)""",
        "$1=[REDACTED]",
    ),
    (
        rf"(PGPASSFILE|PGSERVICEFILE|PGSSLKEY){_INLINE_WHITESPACE}*={_INLINE_WHITESPACE}*\S+",
        "$1=[REDACTED-PATH]",
    ),
    # The URL scheme is preserved, so matching from its last letter suffices and takes linear time.
    (r"([A-Za-z][0-9+.-]*://[^:/?#\s@]+):[^@\s]+@", "$1:[REDACTED]@"),
    (rf"(?i)(bearer{_INLINE_WHITESPACE}+)[A-Za-z0-9._~+/=-]{{8,}}", "$1[REDACTED]"),
    (r"eyJ[A-Za-z0-9_-]{6,}\.[A-Za-z0-9._-]{10,}", "[REDACTED-JWT]"),
    (r"AKIA[0-9A-Z]{16}", "[REDACTED-AWS-KEY]"),
    (r"xox[abprs]-[A-Za-z0-9-]{10,}", "[REDACTED-SLACK-TOKEN]"),
    (r"gh[pousr]_[A-Za-z0-9]{20,}", "[REDACTED-GH-TOKEN]"),
    (r"-----BEGIN[^-\n]*PRIVATE KEY-----", "[REDACTED-PRIVATE-KEY-BEGIN]"),
)

# Prefilter: every match of a rule above contains one of these substrings. Add one per new rule.
_CASE_INSENSITIVE_HINTS = ("passw", "secret", "token", "key", "bearer")
_CASE_SENSITIVE_HINTS = (
    "PGPASSFILE",
    "PGSERVICEFILE",
    "://",
    "eyJ",
    "AKIA",
    "xox",
    "gh",
)

# The lookbehind comes after the first digit so that it is not evaluated at every position.
_IPV4 = r"(\d(?<!\w\d)\d{0,2}+\.\d{1,3}+)\.\d{1,3}+\.\d{1,3}+(?!\w)"

# The ampersand comes first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def redact_credentials(text: Column) -> Column:
    """Apply all credential rules. A substring prefilter lets most log lines skip the regexes."""
    lowered = F.lower(text)
    has_hint = reduce(
        or_,
        [
            *map(lowered.contains, _CASE_INSENSITIVE_HINTS),
            *map(text.contains, _CASE_SENSITIVE_HINTS),
        ],
    )
    redacted = text
    for pattern, replacement in CREDENTIAL_RULES:
        redacted = F.regexp_replace(redacted, pattern, replacement)
    return F.when(has_hint, redacted).otherwise(text)


def mask_ip_addresses(text: Column) -> Column:
    """Mask the last two octets of IPv4 addresses: 192.0.2.41 becomes 192.0.x.x."""
    return F.regexp_replace(text, _IPV4, "$1.x.x")


def escape_html_entities(text: Column) -> Column:
    """Escape HTML special characters so that the text renders literally."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def redact_text(
    text: Column, mask_addresses: bool = False, escape_html: bool = True
) -> Column:
    """Sanitize text for inclusion in an alert, preserving its line count."""
    text = redact_credentials(text)
    if mask_addresses:
        text = mask_ip_addresses(text)
    return escape_html_entities(text) if escape_html else text
