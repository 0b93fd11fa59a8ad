"""Derived records of web archives.

Each archived response gives two records that refer to it: `metadata`, with the
source's HTTP headers and digest as fields, and `conversion`, its text as plain
text. Record ids follow from the response's id and the record's type, so a rerun
gives the same archive.

A response without an id can't be referred to and gives no records. A response
that isn't text, is empty or is compressed in a way unknown here gives a conversion
with an empty block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.pages import Page

BREAK = "\r\n"


def unchunked(body: bytes) -> bytes:
    """The body without its chunk sizes; as it is if it has none, as archives may keep the header of a body already joined."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        size = body[at : end if end >= 0 else len(body)].partition(b";")[0].strip()
        if not size or size.strip(b"0123456789abcdefABCDEF"):
            return b"".join(parts) if parts else body
        n = int(size, 16)
        if not n or end < 0:
            break
        parts.append(body[end + 2 : end + 2 + n])
        at = end + 2 + n + 2
    return b"".join(parts)


def inflated(body: bytes, kinds: tuple[int, ...]) -> bytes:
    """The body decompressed by the first of zlib's window sizes that fits, as far as it goes; as it is if none fits."""
    for kind in kinds:
        parts, rest, whole = [], body, False
        try:
            while rest:  # a body may hold several compressed members
                d = zlib.decompressobj(kind)
                parts.append(d.decompress(rest))
                rest, whole = d.unused_data, whole or d.eof
        except zlib.error:
            pass
        if whole or any(parts):
            return b"".join(parts)
    return body


def decoded(body: bytes, fields: dict[str, str]) -> bytes | None:
    """The body without the transfer and content encodings that the headers name, last one first; None if one is unknown."""
    codings = ",".join(fields.get(k, "") for k in ("content-encoding", "transfer-encoding")).lower().split(",")
    for coding in reversed([c.strip() for c in codings]):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = inflated(body, (31,))
        elif coding == "deflate":
            body = inflated(body, (15, -15))
        elif coding not in ("", "identity"):
            return None
    return body


def plain_text(block: bytes | None) -> str:
    """The text of an HTTP response; of HTML, the page's main text."""
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("latin-1").split(BREAK)[1:])}
    kind, _, rest = fields.get("content-type", "text/html").partition(";")
    if not kind.strip().lower().startswith(("text/", "application/xhtml")):
        return ""
    body = decoded(body, fields)
    if body is None:
        return ""
    charset = rest.lower().partition("charset=")[2].strip(" \"'") or "utf-8"
    try:
        text = body.decode(charset, "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if kind.strip().lower() == "text/plain":
        return text
    page = Page(text)
    return page.text(*page.main())


def record_id(*parts: Column | str) -> Column:
    """A stable `<urn:uuid:...>` made from the parts."""
    h = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def derive_records(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two records per response: the columns below, and `record`, the record as it stands in an archive.

    `responses` has record_id, target_uri, date (as in the archive), block (the
    HTTP response with its headers, binary) and payload_digest, which may be null.
    Columns named in `keep` are passed on.
    """
    known = responses.where("record_id is not null")
    passed = [known.schema[c] for c in keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(text=[plain_text(x) for x in b["block"]])[names]

    names = ["record_id", "target_uri", "date", "source_digest", "http", "text", *keep]
    split = F.locate("\r\n\r\n", F.decode("block", "ISO-8859-1"))
    http = F.when(F.col("split") > 0, F.decode(F.expr("substring(block, 1, split - 1)"), "ISO-8859-1")).otherwise("")
    body = F.when(F.col("split") > 0, F.expr("substring(block, split + 4)")).otherwise(F.col("block"))
    digest = F.coalesce("payload_digest", F.concat(F.lit("sha256:"), F.sha2(F.coalesce("body", F.lit(b"")), 256)))
    source = known.withColumn("split", split.cast("int")).withColumn("body", body).withColumn("http", F.coalesce(http, F.lit(""))).withColumn("source_digest", digest)
    fields = ", ".join(["record_id string", "target_uri string", "date string", "source_digest string", "http string", "text string", *(f"`{f.name}` {f.dataType.simpleString()}" for f in passed)])
    texts = source.select("record_id", "target_uri", "date", "source_digest", "http", "block", *keep).mapInPandas(run, fields)

    lines = F.split("http", BREAK)
    headers = F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.concat(F.lit("http-header: "), line, F.lit(BREAK)))
    metadata = F.concat(F.lit("source-digest: "), "source_digest", F.lit(BREAK), F.array_join(headers, ""))
    kind = lambda name, mime, block: F.struct(F.lit(name).alias("type"), F.lit(mime).alias("content_type"), block.alias("block"))
    both = F.array(kind("metadata", "application/warc-fields", metadata), kind("conversion", "text/plain; charset=utf-8", F.col("text")))
    rows = texts.withColumn("r", F.explode(both)).select(
        record_id("record_id", "r.type").alias("record_id"),
        F.col("r.type").alias("type"),
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        "source_digest",
        F.col("r.content_type").alias("content_type"),
        F.concat(F.lit("sha256:"), F.sha2("r.block", 256)).alias("block_digest"),
        F.octet_length("r.block").cast("long").alias("content_length"),
        F.col("r.block").alias("block"),
        *keep,
    )
    named = (("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"), ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type"), ("Content-Length", "content_length"))
    head = F.concat(*(F.coalesce(F.concat(F.lit(f"{k}: "), F.col(c).cast("string"), F.lit(BREAK)), F.lit("")) for k, c in named))
    return rows.withColumn("record", F.concat(F.lit("WARC/1.1" + BREAK), head, F.lit(BREAK), "block", F.lit(BREAK + BREAK)))


def write_archive(records: DataFrame, path: str) -> None:
    """Write the records as compressed archive files, one per partition."""
    # The writer ends each row with a line feed, so the record's own last one is left out.
    records.select(F.expr("substring(record, 1, length(record) - 1)")).write.text(path, compression="gzip", lineSep="\n")
