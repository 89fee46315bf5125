"""WARC derivatives: metadata and plain-text conversion records for archived responses.

Both records refer to the response by its id and carry its URI, date and payload
digest. The metadata record lists the response's headers, title and links; the
conversion record holds the page's visible text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanread.llm.tables import table

#: What follows a tag's name: quotes matter only after an equals sign, and there hide the tag's end.
REST = r"""(?=[\s/>]|\Z)(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+(?:>|\Z)"""
#: Comments, elements without visible text, and tags; what is never closed reaches to the end.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript){REST}.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*){REST}|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")
TITLE_END = re.compile(r"</title|\Z", re.I)
#: Tags that do not end a line of text.
INLINE = frozenset("a abbr b bdi bdo cite code em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())

FIELDS = ("target_uri", "payload", "response_id", "response_date", "response_headers")

DERIVED = (
    T.StructType()
    .add("warc_type", "string")
    .add("record_id", "string")
    .add("refers_to", "string")
    .add("target_uri", "string")
    .add("date", "string")
    .add("refers_to_date", "string")
    .add("content_type", "string")
    .add("block_digest", "string")
    .add("source_digest", "string")
    .add("content", "string")
)


def visible_text(html: str) -> str:
    """The text of a page, one line for each block, without repeated blanks."""
    plain = MARKUP.sub(lambda m: "" if m[3] and m[3].lower() in INLINE else "\n", html)
    lines = (" ".join(line.split()) for line in unescape(plain).split("\n"))
    return "\n".join(line for line in lines if line)


def one_line(value: str) -> str:
    return " ".join(unescape(value).split())


def described(html: str, headers: list[tuple[str, str]]) -> str:
    """Fields of the metadata record: the response's headers, its title and its links."""
    fields = [(f"header-{name}", one_line(value or "")) for name, value in headers]
    title, links = None, []
    for tag in MARKUP.finditer(html):
        name = "" if tag[2] else (tag[3] or "").lower()
        if name == "title" and title is None:
            title = html[tag.end() : TITLE_END.search(html, tag.end()).start()]
        elif name == "a":
            # Of several attributes with one name, the first counts.
            found = (a or b or c for key, a, b, c in ATTRIBUTE.findall(html, tag.end(3), tag.end()) if key.lower() == "href")
            links += [("outlink", one_line(link)) for link in islice(found, 1)]
    fields += [("title", one_line(title))] if title is not None else []
    fields += links
    return "".join(f"{name}: {value}\r\n" for name, value in fields)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def urn(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def deriver(created: str):
    """A function for mapInArrow that replaces each response by its two derived records."""

    def records(uri: str, payload: str, response: str | None, date: str | None, headers: list) -> Iterator[tuple]:
        source = digest(payload.encode("utf-8", "replace"))
        response = response or urn("response", uri, source, date or "")
        for kind, mime, content in (
            ("metadata", "application/warc-fields", described(payload, headers)),
            ("conversion", "text/plain; charset=utf-8", visible_text(payload)),
        ):
            own = digest(content.encode("utf-8", "replace"))
            yield kind, urn(kind, response), response, uri, created, date, mime, own, source, content

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_row, out = [], []
            for i, (uri, payload, *rest, headers) in enumerate(zip(*(batch.column(f).to_pylist() for f in FIELDS))):
                for record in records(uri or "", payload or "", *rest, headers or []):
                    from_row.append(i)
                    out.append(record)
            columns = [pa.array(c, pa.string()) for c in zip(*out)] or [pa.array([], pa.string())] * len(DERIVED)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(from_row, pa.int64())), *columns], ["row", *DERIVED.names])

    return run


def derive_records(responses: DataFrame, created: datetime | None = None) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``target_uri`` and ``payload`` (the page's HTML) and may
    have ``response_id``, ``response_date`` (ISO 8601) and ``response_headers``
    (a map). A response without an id gets one derived from its URI,
    payload and date, so only repeated rows get equal ids. Null URIs and payloads count as
    empty. Returns ``row``, a struct of all other columns whatever their names,
    and the fields of DERIVED; ``created`` dates the new records (default: now).
    """
    kinds = {"response_headers": "map<string,string>"}
    own = [(F.col(f) if f in responses.columns else F.lit(None)).cast(kinds.get(f, "string")).alias(f) for f in FIELDS]
    rest = [F.col(f"`{c}`") for c in responses.columns if c not in FIELDS]
    rows = responses.select(F.struct(*rest).alias("row"), *own)
    stamp = (created or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return rows.mapInArrow(deriver(stamp), T.StructType([rows.schema["row"], *DERIVED.fields]))


def serialised() -> Column:
    """A derived record in WARC/1.1 form, but for the last line feed.

    Write the column with ``df.write.option("compression", "gzip").text(path)``,
    which adds it.
    """
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Refers-To-Date": "refers_to_date",
        "WARC-Refers-To-Payload-Digest": "source_digest",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    lines = [F.concat(F.lit(f"{name}: "), F.col(c), F.lit("\r\n")) for name, c in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), length, "content", F.lit("\r\n\r"))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and conversion records of every crawled page."""
    # Pages have no capture date, so their ids tell captures apart.
    name = F.md5(F.concat(F.lit("page "), F.col("page_id").cast("string")).cast("binary"))
    response_id = F.regexp_replace(name, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>")
    pages = table(spark, sf_dir, "pages").select(
        "page_id", F.col("url").alias("target_uri"), F.col("html").alias("payload"), response_id.alias("response_id")
    )
    return derive_records(pages).select("row.page_id", *DERIVED.names)
