"""Sanitising personal data by how much each term discloses, with built-in functions.

Protected entities are e-mail and IP addresses, card and phone numbers, and any listed terms.
Masking them is not enough if a surname or a street nearly always stands beside one. The corpus
tells how far a term t gives away an entity c (Sánchez and Batet, "C-sanitized", 2016):

    disclosure(t, c) = PMI(t, c) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

It is 0 if the term says nothing about the entity, and 1 if it settles it. A term at or above the
threshold is replaced by its generalisation if that stays below, and is removed otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.rows import (
    ROW_KEY,
    join_findings,
    row_key,
    text_or_empty,
    row_struct,
)
from orderloom.llm.spans import (
    SpanPattern,
    bind,
    find_spans,
    replace_spans,
    prefix_scan,
    make_span,
)
from orderloom.operators.shaping import with_columns_no_pushdown
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

GENERALISED = "generalised"
REMOVED = "removed"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    values = F.transform(F.split(F.reverse(digits), ""), weighted)
    checksum = F.aggregate(values, F.lit(0), lambda total, value: total + value)
    return F.length(digits).between(14, 19) & (checksum % 10 == 0)


# A match may begin only where a run of its characters does, or where the last match ended, and
# repeated groups never give back. Neither changes what is matched, but a long run then takes
# linear time and no stack.
IDENTIFIER_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda part: part.cast("double") <= 255
        ),
    ),
    SpanPattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: bind(_extract_digits(value), _passes_luhn),
    ),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
IDENTIFIER_KINDS = tuple(pattern.kind for pattern in IDENTIFIER_PATTERNS)

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = SpanPattern("term", f"{_TERM_CHARACTER}+")


def initial_only(term: Column) -> Column:
    """Generalise a term to all that begin like it, as in `k*` for a name or `9*` for a postcode."""
    return F.concat(F.left(term, F.lit(1)), F.lit("*"))


@dataclass(frozen=True)
class Policy:
    """What is protected, and how much a term may disclose.

    A term co-occurs with an entity if it is among the `context_terms` on either side. That counts
    once it has happened in `min_contexts` differently worded contexts, so chance and copies prove
    nothing. `generalise` maps a lower-case term to a broader one, or to null if there is none.
    Revealing terms are sanitised in all documents; turning `everywhere` off leaves them in those
    that hold no protected entity.
    """

    max_disclosure: float = 0.8
    context_terms: int = 10
    min_contexts: int = 3
    protected_terms: tuple[str, ...] = ()
    generalise: Callable[[Column], Column] = initial_only
    everywhere: bool = True

    @property
    def patterns(self) -> tuple[SpanPattern, ...]:
        if not self.protected_terms:
            return IDENTIFIER_PATTERNS
        longest_first = sorted(self.protected_terms, key=len, reverse=True)
        terms = "|".join(map(re.escape, longest_first))
        listed = f"(?iu)(?<!{_TERM_CHARACTER})(?:{terms})(?!{_TERM_CHARACTER})"
        return (*IDENTIFIER_PATTERNS, SpanPattern("protected", listed))


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """`doc_id` and the sorted `spans` of every row: protected entities and revealing terms.

    A term's kind is `generalised`, with the broader term as its value, or `removed`. Entities of
    different kinds may overlap. A null or empty text has no spans. Repeated rows get the same
    ones; they count as documents each time, and as one context.
    """
    found = join_findings(docs, _find_sensitive_spans(docs, policy), "doc_id")
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """All rows, with marks like `[EMAIL]` or generalisations in the text; null texts stay."""

    def replacement(found: Column) -> Column:
        mark = F.concat(F.lit("["), F.upper(found["kind"]), F.lit("]"))
        return F.when(found["kind"] == GENERALISED, found["value"]).otherwise(mark)

    text = replace_spans(F.col("row.text"), F.col("spans"), replacement)
    found = join_findings(docs, _find_sensitive_spans(docs, policy), row_struct())
    return found.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def compute_disclosure_scores(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """The `disclosure` of each `entity` by each `term` or generalisation that co-occurs enough."""
    scratch = Scratch(docs.sparkSession, "disclosures")
    return _score_disclosures(
        docs, scratch.save(_tokenize_entity_docs(docs, policy)).rows, policy, scratch
    )


def _find_sensitive_spans(docs: DataFrame, policy: Policy) -> DataFrame:
    scratch = Scratch(docs.sparkSession, "personal-data")
    tokens = scratch.save(_tokenize_entity_docs(docs, policy)).rows
    revealing = scratch.save(
        _score_disclosures(docs, tokens, policy, scratch)
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .select("term")
        .distinct()
    ).rows
    unsafe = revealing.select(
        F.col("term").alias("broader"), F.lit(True).alias("is_unsafe")
    )
    choices = revealing.withColumn("broader", policy.generalise(F.col("term")))
    choices = scratch.save(lookup_join(choices, unsafe, "broader")).rows
    if policy.everywhere:
        tokens = tokens.union(
            _tokenize_remaining_docs(docs, tokens, revealing, scratch)
        )

    token = F.col("token")
    single = tokens.select(*ROW_KEY, F.explode("tokens").alias("token"))
    terms = single.filter(token["kind"] == _TERM.kind).withColumn(
        "term", F.lower(token["value"])
    )
    is_safe = F.isnotnull("broader") & F.isnull("is_unsafe")
    kind = F.when(is_safe, GENERALISED).otherwise(REMOVED)
    value = F.when(is_safe, F.col("broader")).otherwise(token["value"])
    decided = make_span(token["start"], len(policy.patterns), token["end"], kind, value)
    sanitised = lookup_join(terms, choices, "term", "inner").select(
        *ROW_KEY, decided.alias("token")
    )
    return (
        single.filter(token["kind"] != _TERM.kind)
        .union(sanitised)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(token)).alias("spans"))
    )


def _tokenize_entity_docs(docs: DataFrame, policy: Policy) -> DataFrame:
    """For each document with an entity, its entities and the terms outside them, in order."""
    text, entities = F.col("text"), F.col("entities")
    scanned = with_columns_no_pushdown(
        docs.select(*row_key(), text_or_empty().alias("text")),
        {"entities": find_spans(text, policy.patterns)},
    ).filter(F.size(entities) > 0)

    def outside_entities(tokens: Column) -> Column:
        def is_clear(token: Column, index: Column, covered_to: Column) -> Column:
            following = F.coalesce(F.get(tokens, index + 1)["start"], token["end"])
            is_apart = (covered_to[index] <= token["start"]) & (
                token["end"] <= following
            )
            return (token["kind"] != _TERM.kind) | is_apart

        ends = F.transform(
            tokens, lambda t: F.when(t["kind"] == _TERM.kind, 0).otherwise(t["end"])
        )
        return bind(
            prefix_scan(ends, F.greatest),
            lambda covered_to: F.filter(
                tokens, lambda t, index: is_clear(t, index, covered_to)
            ),
        )

    in_order = F.sort_array(F.concat(entities, find_spans(text, [_TERM])))
    return scanned.select(*ROW_KEY, bind(in_order, outside_entities).alias("tokens"))


def _tokenize_remaining_docs(
    docs: DataFrame, tokens: DataFrame, revealing: DataFrame, scratch: Scratch
) -> DataFrame:
    """The terms, in order, of each document that holds a `revealing` one and has no `tokens` yet.

    Locating terms costs far more than listing them, so the lists pick the documents first.
    """
    keyed = docs.select(*row_key(), "text")
    words = keyed.select(
        *ROW_KEY, F.explode(F.array_distinct(_extract_words())).alias("word")
    )
    hits = lookup_join(
        words.select(*ROW_KEY, F.lower("word").alias("term")), revealing, "term", "semi"
    )
    further = scratch.save(hits.select(*ROW_KEY).subtract(tokens.select(*ROW_KEY))).rows
    texts = lookup_join(keyed, further, ROW_KEY, "semi")
    located = texts.select(*ROW_KEY, find_spans(F.col("text"), [_TERM]).alias("tokens"))
    # Saved, or a later filter on the tokens would move below the join and run on every text.
    return scratch.save(located).rows


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_TERM.regex), 0)


def _with_generalisations(words: Column, policy: Policy) -> Column:
    """The distinct terms among some words, in lower case, and their generalisations."""

    def extended(terms: Column) -> Column:
        broader = F.transform(terms, lambda term: policy.generalise(term))
        return F.array_union(terms, F.array_compact(broader))

    return bind(
        F.transform(F.array_distinct(words), lambda word: F.lower(word)), extended
    )


def _score_disclosures(
    docs: DataFrame, tokens: DataFrame, policy: Policy, scratch: Scratch
) -> DataFrame:
    mentions = scratch.save(_extract_mentions(tokens, policy)).rows
    documents = F.count_distinct("document")
    entity_counts = mentions.groupBy("entity").agg(documents.alias("with_entity"))
    pairs = (
        mentions.withColumn("term", F.explode("terms"))
        .groupBy("entity", "term")
        .agg(
            documents.alias("with_both"), F.count_distinct("context").alias("contexts")
        )
        .filter(F.col("contexts") >= policy.min_contexts)
    )
    term_counts = (
        docs.select(
            F.explode(_with_generalisations(_extract_words(), policy)).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    prior = F.col("with_entity") / max(docs.count(), 1)
    posterior = F.col("with_both") / F.col("with_term")
    # An entity that every document holds carries no information that could be disclosed.
    disclosure = F.coalesce(
        F.try_divide(F.ln(posterior / prior), -F.ln(prior)), F.lit(0.0)
    )
    counted = lookup_join(
        lookup_join(pairs, entity_counts, "entity", "inner"),
        term_counts,
        "term",
        "inner",
    )
    return counted.select("entity", "term", disclosure.alias("disclosure"))


def _extract_mentions(tokens: DataFrame, policy: Policy) -> DataFrame:
    """One row per mention of an `entity`, with the `terms` around it and a hash of that context."""

    def mention(token: Column, index: Column) -> Column:
        first = F.greatest(index - policy.context_terms, F.lit(0))
        around = F.slice("tokens", first + 1, index - first + policy.context_terms + 1)
        words = F.filter(around, lambda other: other["kind"] == _TERM.kind)["value"]
        is_number = token["kind"].isin("card", "phone")
        name = F.when(is_number, _extract_digits(token["value"])).otherwise(
            F.lower(token["value"])
        )
        found = F.struct(
            F.concat_ws(":", token["kind"], name).alias("entity"),
            F.xxhash64(words).alias("context"),
            _with_generalisations(words, policy).alias("terms"),
        )
        return F.when(token["kind"] != _TERM.kind, found)

    numbered = tokens.withColumn("document", F.monotonically_increasing_id())
    return numbered.select(
        "document", F.inline(F.array_compact(F.transform("tokens", mention)))
    )
