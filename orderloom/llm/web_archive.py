"""Archive web pages as WARC files with payload deduplication, and restore them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.warc_source import read_warc, write_warc
from orderloom.operators.skew import lookup_join
from orderloom.sources.scratch import Scratch

MIN_REVISIT_BYTES = 100
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_PAGE_HEADERS = "record_type string, page_id long, target_uri string"


def archive_pages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row from `page_id`, `url` and `html`, ignoring other columns.

    When pages share a payload of at least `min_revisit_bytes`, the page with the smallest ID is
    written as a response and the rest as revisit records that refer to it. Null IDs sort last,
    and ties are broken by URL. Rows that match on all three columns produce identical records.
    A null `html` is written as an empty payload, and a null `url` as `NO_URL`. Empty input
    produces an empty directory.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit(NO_URL))
    hashed_pages = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    page_key = F.struct(F.isnull("page_id").alias("has_no_id"), "page_id", "url")
    # Materialize the lookup table so its size is known and pages are shuffled only if it is large.
    with Scratch(pages.sparkSession, "payloads") as scratch:
        originals = scratch.save(
            hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min(page_key).alias("original"), F.count("*").alias("pages"))
            .filter(F.col("pages") > 1)
        )
        is_revisit = F.col("original") != page_key
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        records = lookup_join(hashed_pages, originals.rows, "digest").select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(page_key).alias("record_id"),
            F.lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
            F.col("url").alias("target_uri"),
            F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
            F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
            F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
            "page_id",
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.format_string(HTTP_HEADERS, F.length("payload")).alias("http_headers"),
            F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
        )
        write_warc(records, location)


def restore_pages(spark: SparkSession, location: str, **contents: Column) -> DataFrame:
    """Return `page_id`, `url`, `record_type`, `refers_to` and `contents` for each archived page.

    `contents` are named expressions over the `payload` column and default to a single `html`
    column. They are evaluated once per response, and each revisit inherits the values of the page
    identified by `refers_to`.
    """
    contents = contents or {"html": F.col("payload").cast("string")}
    record_type = F.col("record_type")
    page_cols = (
        "page_id",
        F.nullif("target_uri", F.lit(NO_URL)).alias("url"),
        record_type,
    )
    raw_responses = read_warc(
        spark,
        location,
        record_type == "response",
        f"{_PAGE_HEADERS}, record_id string, payload binary",
    )
    extracted = raw_responses.select(
        *page_cols, "record_id", *(c.alias(name) for name, c in contents.items())
    )
    responses = Scratch(spark, "responses").save(extracted).rows
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *contents
    )
    revisits = read_warc(
        spark, location, record_type == "revisit", f"{_PAGE_HEADERS}, refers_to string"
    )
    revisits = revisits.select(*page_cols, F.col("refers_to").alias("record_id"))
    resolved_revisits = lookup_join(revisits, originals.distinct(), "record_id")
    pages = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", *contents)


def _record_id(page_key: Column) -> Column:
    """Build a name-based UUID from the page key and payload digest.

    The ID is deterministic, so a revisit can derive the ID of the response it refers to.
    """
    hex_digest = F.sha2(F.concat(F.to_json(page_key), "digest"), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
