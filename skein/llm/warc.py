"""Metadata and plain-text conversion records from web-archive responses.

For every response record two records are made: a ``metadata`` record that names its source's
address, headers, digests and links, and a ``conversion`` record with the page's text. Both carry
``WARC-Refers-To`` with the response's record id and repeat its target address and date.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
HIDDEN = re.compile(r"<(script|style|noscript|template|head)\b|<!--", re.I)
BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|aside|main|blockquote|pre|hr|dd|dt|td|th)\b[^>]*>", re.I)
TAG = re.compile(r"<[!/?a-z][^>]*>", re.I)
TITLE = re.compile(r"<title\b", re.I)
ANCHOR = re.compile(r"<a\b", re.I)
HREF = re.compile(r"\bhref\s*=\s*", re.I)
HREF_VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
LONG_NUMBER = re.compile(r"&#[0-9]{1000,};?")  # names no character, and is more than int() takes
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-f]+)[ \t]*(?:;[^\n]*)?\r?\n", re.I)
LINE_SPACE = re.compile(r"[^\S\n]+")
LINES = re.compile(r" *\n[ \n]*")
RECORD = "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, block_digest string, source_payload_digest string, headers map<string,string>, content string, record binary"


def digest(data: bytes) -> str:
    """SHA-1 as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(block: bytes) -> dict[str, str]:
    """Header fields below a block's first line; a repeated field keeps all its values."""
    fields: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", block).splitlines()[1:]:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            name, value = name.strip(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _closing(name: str) -> re.Pattern:
    return re.compile(rf"</{name}\s*>" if name else "-->", re.I)


def _without_hidden(page: str) -> str:
    """A page with a space for each script, style, comment and the like. One without an end stays. The
    page is read once: what was found not to end after one place is not looked for after a later one."""
    parts, start, at, endless = [], 0, 0, set()
    while opening := HIDDEN.search(page, at):
        name, at = (opening[1] or "").lower(), opening.end()
        closing = None if name in endless else _closing(name).search(page, at)
        if closing:
            parts += [page[start : opening.start()], " "]
            start = at = closing.end()
        else:
            endless.add(name)
    return "".join([*parts, page[start:]])


def _replace_tags(tags: re.Pattern, by: str, page: str) -> str:
    """``page`` with ``by`` for all ``tags``. None begins after the last ``>``, so nothing is sought there."""
    inside, end, rest = page.rpartition(">")
    return tags.sub(by, inside + end) + rest


def _plain(text: str) -> str:
    return html.unescape(LONG_NUMBER.sub("\ufffd", text))


def page_text(page: str) -> str:
    """Text of an HTML page, one line per block; scripts, styles and comments left out."""
    text = _replace_tags(TAG, "", _replace_tags(BLOCK, "\n", _without_hidden(page)))
    return LINES.sub("\n", LINE_SPACE.sub(" ", _plain(text))).strip()


def page_title(page: str) -> str | None:
    """What the first title element holds; None without a whole one."""
    opening = TITLE.search(page)
    start = page.find(">", opening.end()) + 1 if opening else 0
    closing = _closing("title").search(page, start) if start else None
    return " ".join(_plain(page[start : closing.start()]).split()) if closing else None


def page_links(page: str) -> list[str]:
    """Addresses that the anchors of a page name, each once, in order."""
    found, at = {}, 0
    while anchor := ANCHOR.search(page, at):
        end = page.find(">", anchor.end())
        at = end if end >= 0 else len(page)  # further anchors before it have no address that this one lacks
        for name in HREF.finditer(page, anchor.end(), at):
            if value := HREF_VALUE.match(page, name.end()):
                found[" ".join(_plain(value[value.lastindex]).split())] = None
                at = value.end()
                break
    return [link for link in found if link]


def _join_chunks(body: bytes) -> bytes:
    """A chunked body without its chunk sizes; what is not a chunk stays as it stands."""
    parts, at = [], 0
    while at < len(body):
        size = CHUNK.match(body, at)
        if not size:
            parts.append(body[at:])
            break
        at = size.end() + int(size[1], 16)
        if at == size.end():
            break
        parts.append(body[size.end() : at])
    return b"".join(parts)


def _inflate(data: bytes, wbits: int) -> bytes:
    """All members of a compressed body, the last as far as it goes."""
    parts = []
    while data:
        member = zlib.decompressobj(wbits)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break  # padding after the last member
        data = member.unused_data
    return b"".join(parts)


def plain_body(payload: bytes, fields: dict[str, str]) -> bytes:
    """An HTTP body without the transfer and content codings that its header fields name. A body
    that is not coded as they say, or in a way unknown here, stays as it stands."""
    named = {k.lower(): v.lower() for k, v in fields.items()}
    codings = f"{named.get('content-encoding', '')},{named.get('transfer-encoding', '')}".split(",")
    for coding in filter(None, (c.strip() for c in reversed(codings))):
        try:
            if coding == "chunked":
                payload = _join_chunks(payload)
            elif coding in ("gzip", "x-gzip"):
                payload = _inflate(payload, 31)
            elif coding == "deflate":
                payload = _inflate(payload, 15 if payload[:1] and payload[0] & 15 == 8 and int.from_bytes(payload[:2]) % 31 == 0 else -15)
            elif coding in ("br", "zstd"):
                payload = pa.input_stream(pa.BufferReader(payload), compression={"br": "brotli"}.get(coding, coding)).read()
            elif coding != "identity":
                break
        except (zlib.error, OSError, pa.ArrowException):
            continue
    return payload


def _decode(payload: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], payload_digest: str, content_type: str, content: str, more: dict[str, str]) -> tuple:
    block, refers_to = content.encode(), source.get("WARC-Record-ID")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to} {digest(block)}')}>"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Block-Digest": digest(block),
        **more,
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    headers = {k: v for k, v in headers.items() if v is not None}
    written = "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in headers.items())]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return kind, name, refers_to, headers.get("WARC-Target-URI"), headers.get("WARC-Date"), digest(block), payload_digest, headers, content, written


def derive(response: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response record."""
    head, _, block = response.partition(b"\r\n\r\n")
    source = parse_headers(head)
    if source.get("WARC-Type") != "response":
        return []
    length = source.get("Content-Length", "")
    block = block[: int(length)] if length.isdigit() else block
    http, _, payload = block.partition(b"\r\n\r\n")
    fields = parse_headers(http)
    payload_digest = source.get("WARC-Payload-Digest") or digest(payload)
    page = _decode(plain_body(payload, fields), next((v for k, v in fields.items() if k.lower() == "content-type"), ""))
    title = page_title(page)
    facts = [("title", title) if title is not None else None, ("source-payload-digest", payload_digest)]
    facts += [("source-block-digest", source["WARC-Block-Digest"]) if "WARC-Block-Digest" in source else None]
    facts += [(f"http-{k.lower()}", v) for k, v in fields.items()] + [("outlink", link) for link in page_links(page)]
    metadata = "".join(f"{k}: {v}\r\n" for k, v in filter(None, facts))
    return [
        _record("metadata", source, payload_digest, "application/warc-fields", metadata, {}),
        _record("conversion", source, payload_digest, "text/plain", page_text(page), {"WARC-Source-Payload-Digest": payload_digest}),
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two rows, ``metadata`` and ``conversion``, for every row of ``responses`` whose ``record``
    (binary) is a whole response record: its type, ids, address, date, digests, header fields,
    text content, and the new record as it stands in a file.

    Records of other types, null and empty ones give no rows. Missing header fields are left out
    of the new records and null in their columns. A response that occurs twice gives its records
    twice, under the same ids. Text and links are read from the body without its HTTP codings, the
    digests of the source hold for the body as stored. Bytes that its charset does not have become U+FFFD. Other columns
    are ignored; an empty table gives an empty result.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for a in range(0, len(rows), 500):
                made = [r for record in rows["record"].iloc[a : a + 500] for r in derive(bytes(record))]
                yield pd.DataFrame(made, columns=names)

    return responses.where(F.octet_length("record") > 0).select("record").mapInPandas(convert, RECORD)
