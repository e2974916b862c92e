"""Derive WARC metadata and plain-text conversion records from archived responses.

For every response record two new records are built. The metadata record describes the
response: its HTTP headers, title, language, and payload digest. The conversion record holds
the page's plain text. Both name the response in ``WARC-Refers-To``, and the metadata record
names its conversion, so either can be traced back after the files are split up.
"""

from __future__ import annotations

import html
import re
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.llm.texts import load

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
# A tag ends at the first > outside of quotes. Without one it may not reach past the next <, so that
# the time for a page stays in proportion to its length.
_REST = r"""(?:(?:[^<>"']|"[^"]*"|'[^']*')*+>|[^<>]*+>)"""
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav"
                    rf"|ol|p|pre|section|table|td|th|title|tr|ul)\b{_REST}", re.IGNORECASE)
_TAG = re.compile(rf"</?[a-zA-Z!?]{_REST}")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, entities resolved."""
    text = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def _plain_texts(pages: pa.Array) -> pa.Array:
    return pa.array((plain_text(page.as_py() or "") for page in pages), pa.string(), size=len(pages))


def _record_id(*parts: Column | str) -> Column:
    """A URN that follows from the parts, so that a repeated run names records alike."""
    digest = F.sha2(F.concat_ws("\n", *parts), 256)
    pieces = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def _digest(text: Column | str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(text, 256))


def _fields(**values: Column) -> Column:
    """``Name: value`` lines; null values are left out and line breaks in values become spaces."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
             for name, value in values.items()]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n"))


def derive_records(responses: DataFrame, created: datetime) -> DataFrame:
    """Two records for each response: ``record_type`` ``metadata`` and ``conversion``.

    ``created`` is the time that they are dated with; the response's own ``date`` stands in the
    metadata.

    ``responses`` needs ``record_id``, ``target_uri``, ``date``, ``http_headers`` and ``body``
    (text of the page). Each derived record has its ``record_id``, ``refers_to``, ``header``
    (the WARC header lines) and ``block``; ``header``, an empty line and ``block`` make up the
    record as it stands in a WARC file. Null values leave out their header line, a null or
    empty body gives an empty conversion. Repeated responses give repeated records, other
    columns are ignored, and an empty table gives an empty result.
    """
    dated = created.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    texts = responses.select("record_id", "target_uri", "date", "http_headers",
                             F.coalesce("body", F.lit("")).alias("body")).withColumn(
        "text", F.arrow_udf(_plain_texts, "string")("body"))
    conversion_id = _record_id(F.lit("conversion"), "record_id", "target_uri")
    title = F.nullif(F.trim(F.regexp_extract("body", r"(?i)<title[^<>]*>([^<]*)", 1)), F.lit(""))
    language = F.nullif(F.regexp_extract("body", r"(?i)<html[^<>]*\blang=[\"']?([a-zA-Z-]+)", 1), F.lit(""))
    about = F.concat(
        _fields(title=title, language=language, source_date=F.col("date"), payload_digest=_digest("body"),
                payload_length=F.octet_length("body"), conversion=conversion_id),
        F.coalesce(F.regexp_replace(F.rtrim("http_headers"), r"(?m)^(?=.)", "http-header: "), F.lit("")))

    def record(kind: str, own_id: Column, content_type: str, block: Column) -> Column:
        header = F.concat(F.lit("WARC/1.1\r\n"), _fields(
            WARC_Type=F.lit(kind), WARC_Record_ID=own_id, WARC_Refers_To=F.col("record_id"),
            WARC_Target_URI=F.col("target_uri"), WARC_Date=F.lit(dated), WARC_Block_Digest=_digest(block),
            Content_Type=F.lit(content_type), Content_Length=F.octet_length(block)))
        return F.struct(own_id.alias("record_id"), F.lit(kind).alias("record_type"),
                        F.col("record_id").alias("refers_to"), F.col("target_uri"), header.alias("header"),
                        _digest("body").alias("source_digest"), block.alias("block"))

    return texts.select(F.inline(F.array(
        record("metadata", _record_id(F.lit("metadata"), "record_id", "target_uri"), "application/warc-fields", about),
        record("conversion", conversion_id, "text/plain; charset=UTF-8", F.col("text")))))


def responses_of_pages(pages: DataFrame) -> DataFrame:
    """Response records for crawled ``pages`` (``page_id``, ``url``, ``html``) kept without headers."""
    return pages.select(_record_id(F.lit("response"), F.col("page_id").cast("string"), "url").alias("record_id"),
                        F.col("url").alias("target_uri"), F.lit(None).cast("string").alias("date"),
                        F.lit(None).cast("string").alias("http_headers"), F.col("html").alias("body"))


def run_derive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and conversion records for all ``pages``, dated with the time of the run."""
    return derive_records(responses_of_pages(load(spark, tables_dir, "pages")), datetime.now(UTC))
