"""Finding secrets, including credentials that come in several parts, with built-in functions.

Some matches speak for themselves. Others, such as a short password, a user name or a host, are
everywhere in harmless text. These weak candidates are reported only if an interval join finds a
complementary part close by and in the same scope: a secret needs an identifier or an endpoint,
and these need a secret. Scopes end at blank lines and at `[section]` headings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import ROW_KEY, row_key, text_or_empty, row_struct
from orderloom.llm.spans import SpanPattern, find_spans, filter_by_kind, replace_spans
from orderloom.operators.shaping import with_columns_no_pushdown
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

MAX_GAP = 200
MASK = "[SECRET]"

_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_LABEL = rf"^[A-Za-z_-]++(?!://){_ASSIGNMENT}"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{2,253}+"
_PORT = r":[0-9]{2,5}"


def _label_length(match: Column) -> Column:
    """How much of a match like `token = "value` comes before the value."""
    return F.length(F.regexp_extract(match, _LABEL, 0))


STRONG_PATTERNS = (
    SpanPattern(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}[A-Za-z0-9+/_.=-]+",
        lambda match: F.length(match) - _label_length(match) >= 12,
    ),
    SpanPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SpanPattern("hex", r"[0-9a-f]{16,}"),
)
WEAK_PATTERNS = (
    SpanPattern(
        "account",
        r"(?i)(?<![a-z])(?:user(?:[_-]?(?:name|id))?|login|uid"
        rf"|(?:client|account|app|tenant|access[_-]?key)[_-]?s?id){_ASSIGNMENT}[\w.@-]{{2,}}",
    ),
    SpanPattern("role_key", r"A(?:SIA|ROA|IDA)[A-Z0-9]{16}(?![A-Z0-9])"),
    SpanPattern(
        "password",
        r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token"
        rf"""|(?:api|access|account|secret)[_-]?key){_ASSIGNMENT}(?!\[)[^\s"',;]{{4,}}""",
    ),
    SpanPattern("url_login", r"(?<=://)[^\s/:@]{1,128}+:[^\s/@]{1,256}+(?=@)"),
    SpanPattern(
        "opaque",
        r"(?<![\w+/-])[\w+/-]{32,}+={0,2}",
        lambda match: match.rlike("[A-Z]")
        & match.rlike("[a-z]")
        & match.rlike("[0-9]"),
    ),
    SpanPattern(
        "url_host",
        rf"(?<=://){_HOST}(?:{_PORT})?+(?![^\s/]{{0,256}}@)|(?<=@){_HOST}(?:{_PORT}|(?=/))",
    ),
    SpanPattern(
        "host",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_HOST}(?!://)(?:{_PORT})?",
    ),
)
ROLES = {
    "identifier": ("access", "account", "role_key"),
    "secret": ("assign", "hex", "password", "url_login", "opaque"),
    "endpoint": ("url_host", "host"),
}
STRONG_KINDS = tuple(pattern.kind for pattern in STRONG_PATTERNS)

_LABELLED_KINDS = ("assign", "account", "password", "host")
_SCOPE_BREAK = SpanPattern(
    "scope_break", r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,128}+\][\x20\t\r]*+\n)"
)


def find_secrets(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """`doc_id` and the sorted `spans` of every row: all `STRONG` matches, and linked `WEAK` ones.

    Two parts link if they do not overlap and at most `max_gap` code points lie between them. A
    span covers its whole match, a label such as `token = ` included. Spans of different kinds may
    overlap. A null or empty text has none, and rows never link with each other, even if they
    share an id.
    """
    return _with_spans(docs, max_gap, "doc_id")


def mask_secrets(
    docs: DataFrame, max_gap: int = MAX_GAP, mask: str = MASK
) -> DataFrame:
    """All rows, with `mask` in place of what `find_secrets` reports; labels and null texts stay."""

    def value_only(found: Column) -> Column:
        label = F.when(
            found["kind"].isin(*_LABELLED_KINDS), _label_length(found["value"])
        )
        return found.withField("start", found["start"] + label.otherwise(0))

    values = F.sort_array(F.transform("spans", value_only))
    found = with_columns_no_pushdown(
        _with_spans(docs, max_gap, row_struct()), {"spans": values}
    )
    text = replace_spans(F.col("row.text"), F.col("spans"), lambda _: F.lit(mask))
    return found.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, max_gap: int, carried: Column | str) -> DataFrame:
    """Texts are searched once, and only the rows with a weak candidate are ever shuffled."""
    text, spans = F.col("text"), F.col("spans")
    strong = filter_by_kind(spans, STRONG_KINDS)
    searched = with_columns_no_pushdown(
        docs.select(carried, *row_key(), text_or_empty().alias("text")),
        {"spans": find_spans(text, (*STRONG_PATTERNS, *WEAK_PATTERNS))},
    ).withColumn("has_weak", F.size(spans) > F.size(strong))
    breaks = F.when(F.col("has_weak"), find_spans(text, [_SCOPE_BREAK]))
    scratch = Scratch(docs.sparkSession, "credentials")
    rows = scratch.save(searched.withColumn("breaks", breaks).drop("text")).rows
    undecided = rows.filter("has_weak")

    parts = scratch.save(_explode_scoped_candidates(undecided)).rows
    linked = (
        _join_complementary_parts(
            parts.filter(~F.col("span.kind").isin(*STRONG_KINDS)), parts, max_gap
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("span").alias("linked"))
    )
    reported = F.sort_array(F.concat(strong, F.coalesce("linked", F.array())))
    decided = (
        lookup_join(undecided, linked, ROW_KEY)
        .withColumn("spans", reported)
        .drop("linked")
    )
    return (
        rows.filter("NOT has_weak")
        .unionByName(decided)
        .drop(*ROW_KEY, "has_weak", "breaks")
    )


def _explode_scoped_candidates(rows: DataFrame) -> DataFrame:
    """One row per candidate `span`, with the position at which its `scope` begins."""
    marks = rows.select(*ROW_KEY, F.explode(F.concat("spans", "breaks")).alias("span"))
    kind, end = F.col("span.kind"), F.col("span.end")
    is_break = kind == _SCOPE_BREAK.kind
    is_strong = kind.isin(*STRONG_KINDS)
    so_far = Window.partitionBy(*ROW_KEY).orderBy("span.start", "span.rank")
    return (
        marks.distinct()
        .withColumn("scope", F.max(F.when(is_break, end).otherwise(0)).over(so_far))
        .withColumn(
            "reported_to", F.max(F.when(is_strong, end).otherwise(0)).over(so_far)
        )
        .filter(is_strong | (~is_break & (end > F.col("reported_to"))))
        .drop("reported_to")
    )


def _join_complementary_parts(
    weak: DataFrame, parts: DataFrame, max_gap: int
) -> DataFrame:
    """The rows of `weak` that have a complementary part within reach, maybe several times.

    Intervals meet in bins as wide as the reach. So the join has equal keys, and a key holds only
    as many parts as fit into a bin, however many the document has.
    """

    def bins(start: Column, end: Column) -> Column:
        width = max_gap + 1
        return F.explode(F.sequence(F.floor(start / width), F.floor(end / width)))

    start = F.col("span.start")
    end = F.col("span.end")
    seeking = weak.withColumn("bin", bins(start - max_gap, end + max_gap)).alias("own")
    offered = parts.withColumn("bin", bins(start, end)).alias("other")
    own = F.col("own.span")
    other = F.col("other.span")
    gap = F.greatest(own["start"] - other["end"], other["start"] - own["end"])
    conditions = [
        *(
            F.col(f"own.{name}") == F.col(f"other.{name}")
            for name in (*ROW_KEY, "scope", "bin")
        ),
        gap.between(0, max_gap),
        own["kind"].isin(*ROLES["secret"]) != other["kind"].isin(*ROLES["secret"]),
    ]
    return seeking.join(offered, conditions, "left_semi").drop("bin")
