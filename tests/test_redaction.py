"""Tests for credential redaction. All secrets in this file are synthetic."""

from __future__ import annotations

from random import Random

import regex
from pyspark.sql import functions as F

from orderloom.functions.redaction import redact_text
from tests.odd_rows import generate_secret_text

# Unoptimized credential patterns. These assume POSIX (leftmost-longest) matching.
REFERENCE_RULES = {
    r"""(?i)(password|passwd|secret|token|api[-_]?key)\s*[:=]\s*("[^"]*"|'[^']*'|[^\s;,")]*)""": (
        r"\1=[REDACTED]"
    ),
    r"(PGPASSFILE|PGSERVICEFILE|PGSSLKEY)\s*=\s*\S+": r"\1=[REDACTED-PATH]",
    r"([A-Za-z][A-Za-z0-9+.-]*://[^:/?#\s@]+):[^@\s]+@": r"\1:[REDACTED]@",
    r"(?i)(bearer\s+)[A-Za-z0-9._~+/=-]{8,}": r"\1[REDACTED]",
    r"eyJ[A-Za-z0-9_-]{6,}\.[A-Za-z0-9._-]{10,}": "[REDACTED-JWT]",
    r"AKIA[0-9A-Z]{16}": "[REDACTED-AWS-KEY]",
    r"xox[abprs]-[A-Za-z0-9-]{10,}": "[REDACTED-SLACK-TOKEN]",
    r"gh[pousr]_[A-Za-z0-9]{20,}": "[REDACTED-GH-TOKEN]",
    r"-----BEGIN[^-]*PRIVATE KEY-----": "[REDACTED-PRIVATE-KEY-BEGIN]",
    r"\b(\d{1,3}\.\d{1,3})\.\d{1,3}\.\d{1,3}\b": r"\1.x.x",
}


def _redact_texts(spark, texts, **options) -> dict[str | None, str | None]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", redact_text(F.col("text"), **options)).collect())


def _redact_line_reference(line: str) -> str:
    for pattern, replacement in REFERENCE_RULES.items():
        line = regex.sub(pattern, replacement, line, flags=regex.POSIX | regex.ASCII)
    return line


def test_redacts_common_credential_formats_without_false_positives(spark):
    expected = {
        "PGPASSWORD=madeup dump": "PGPASSWORD=[REDACTED] dump",
        "passwd: 'made up' next": "passwd=[REDACTED] next",
        "token='made'up next": "token=[REDACTED] next",
        "password:\nnext line": "password=[REDACTED]\nnext line",
        "pg://loader:madeup@db.example/x": "pg://loader:[REDACTED]@db.example/x",
        "Bearer madeupmadeup, bearer short": "Bearer [REDACTED], bearer short",
        "user=clerk secret_key=x 192.0.2.41": "user=clerk secret_key=x 192.0.2.41",
        '<i>"&lt;"': "&lt;i&gt;&quot;&amp;lt;&quot;",
        None: None,
    }
    assert _redact_texts(spark, expected) == expected


def test_optimized_patterns_match_line_by_line_reference(spark):
    rng = Random(1)
    texts = {generate_secret_text(rng) for _ in range(20_000)}
    actual = _redact_texts(spark, texts, mask_addresses=True, escape_html=False)
    assert actual == {
        text: "\n".join(map(_redact_line_reference, text.split("\n"))) for text in texts
    }


def test_redacts_secret_at_end_of_very_long_record(spark):
    padding = "a" * 500_000
    (actual,) = _redact_texts(spark, [f"{padding} token=madeup"]).values()
    assert actual == f"{padding} token=[REDACTED]"
