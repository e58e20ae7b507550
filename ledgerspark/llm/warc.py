"""Metadata and plain-text records derived from WARC responses.

Each HTTP response gives a ``metadata`` record with the page's title, language,
links and source headers, and a ``conversion`` record with its text.  Both name
the response in WARC-Refers-To, carry its address, date and payload digest, and
point at each other with WARC-Concurrent-To, so that any record leads to the others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is left open, a tag, comment or script, reaches to the end of the page, so every pattern reads a page once.
_DROPPED = re.compile(r"<!--(?:.*?-->|.*)|<(script|style|template|noscript)\b(?:.*?</\1\s*>|.*)", re.S | re.I)
_HEAD = re.compile(r"<head\b.*?</head\s*>", re.S | re.I)
_BREAK = re.compile(r"<(?:br|/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|aside|main|blockquote|pre|form))\b[^>]*+(?:>|\Z)", re.I)
_TAG = re.compile(r"<[/!?a-z][^>]*+(?:>|\Z)", re.I)
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_TITLE = re.compile(r"<title\b[^>]*+>(.*?)(?:</title|\Z)", re.S | re.I)
_PAGE = re.compile(r"<html\b([^>]*+)", re.I)
_LANG = re.compile(r"\blang\s*+=\s*+[\"']?([\w-]+)", re.I)
_ANCHOR = re.compile(r"<a\b([^>]*+)(?:>|\Z)", re.I)
_LINK = re.compile(r"\bhref\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"'][^\s>]*+))", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_FOLD = re.compile(r"\r\n[ \t]+")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

RECORD = "struct<type: string, record_id: string, refers_to: string, target_uri: string, headers: map<string,string>, block: string>"
_RECORD = pa.struct([("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
                     ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string())])


def digest(content: bytes) -> str:
    """A labelled SHA-1 digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _body(markup: str) -> str:
    """The page without comments, scripts and its head; a head that isn't closed can't be told from the text."""
    seen = _DROPPED.sub(" ", markup)
    return _HEAD.sub(" ", seen, count=1) if "</head" in seen.lower() else seen


def page_text(markup: str) -> str:
    """The visible text of a page, one line per block, without empty lines."""
    text = _TAG.sub("", _BREAK.sub("\n", _BLANKS.sub(" ", _body(markup).replace("\n", " "))))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; one that some crawler has joined already stays as it is."""
    parts, at = [], 0
    while True:
        size = _CHUNK.match(body, at)
        if not size:
            if parts:
                raise EOFError("a chunk is missing")
            return body
        at, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(parts)
        if at + length > len(body):
            raise EOFError("a chunk is cut off")
        parts.append(body[at:at + length])
        at += length + 2


def _inflated(body: bytes) -> bytes:
    """Unpacked ``deflate`` content, which some servers send without the zlib header."""
    for bits in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        unpack = zlib.decompressobj(bits)
        try:
            content = unpack.decompress(body)
        except zlib.error:
            if bits < 0:
                raise
            continue
        if not unpack.eof:
            raise EOFError("the content is cut off")
        return content


_UNPACK = {"chunked": _joined_chunks, "deflate": _inflated, "gzip": gzip.decompress, "x-gzip": gzip.decompress, "identity": bytes, "": bytes}


def _response(block: bytes) -> tuple[list[tuple[str, str]], bytes, str | None]:
    """Headers (lower-case names) and content of an HTTP response, and why the content can't be unpacked."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in _FOLD.sub(" ", head.decode("latin-1")).split("\r\n")[1:])
    headers = [(name.strip().lower(), value.strip()) for name, colon, value in lines if colon]
    for field in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for name, value in headers if name == field).lower().split(",")
        for coding in map(str.strip, reversed(codings)):
            if coding not in _UNPACK:
                return headers, b"", f"{field} {coding}"
            try:
                body = body and _UNPACK[coding](body)
            except (OSError, EOFError, zlib.error) as broken:
                return headers, b"", type(broken).__name__
    return headers, body, None


def _decoded(headers: dict[str, str], body: bytes) -> str:
    named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derive(source: dict[str, str], block: bytes | None) -> list[dict]:
    """The records derived from one response."""
    refers, uri = source.get("WARC-Record-ID"), source.get("WARC-Target-URI")
    sent, body, error = _response(block or b"")
    headers = dict(sent)
    kind = headers.get("content-type", "text/html").lower()
    markup = _decoded(headers, body) if kind.startswith(("text/", "application/xhtml")) else None
    ids = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers} {uri} {k}')}>" for k in ("metadata", "conversion")}
    shared = {k: source[k] for k in ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest") if source.get(k)}
    shared.setdefault("WARC-Payload-Digest", digest((block or b"").partition(b"\r\n\r\n")[2]))
    shared |= {"WARC-Refers-To": refers} if refers else {}

    def record(kind: str, media: str, text: str) -> dict:
        raw = text.encode()
        own = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], **shared, "Content-Type": media, "WARC-Block-Digest": digest(raw),
               "Content-Length": str(len(raw))}
        if markup is not None:
            own["WARC-Concurrent-To"] = ids["conversion" if kind == "metadata" else "metadata"]
        return {"type": kind, "record_id": ids[kind], "refers_to": refers, "target_uri": uri, "headers": list(own.items()), "block": text}

    html_page = markup is not None and "html" in kind
    fields = [(f"http-{name}", value) for name, value in sent] + ([("error", error)] if error else [])
    if html_page:
        title, page = _TITLE.search(markup), _PAGE.search(markup)
        lang = page and _LANG.search(page[1])
        fields += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
        fields += [("lang", lang[1])] if lang else []
        for link in filter(None, (_LINK.search(anchor[1]) for anchor in _ANCHOR.finditer(_body(markup)))):
            target = html.unescape(link[1] or link[2] or link[3] or "").strip()
            try:
                target = urljoin(uri or "", target)
            except ValueError:  # an address that is no address stays as the page has it
                pass
            fields.append(("outlink", "".join(target.split())))
    records = [record("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if markup is not None:
        records.append(record("conversion", "text/plain; charset=utf-8", page_text(markup) if html_page else markup))
    return records


def derived_records(responses: DataFrame) -> DataFrame:
    """``type, record_id, refers_to, target_uri, headers, block`` of all records derived from WARC responses.

    ``responses`` has the WARC headers of each response as a map, ``headers``, and its HTTP
    response as bytes, ``block``.  Every row gives a metadata record, and a conversion record
    if its content is text.  A null block is an empty page, null headers leave their values
    out, and content that can't be unpacked is named in the metadata.  Derived ids depend only
    on the response, so a repeated row gives the same records again.
    """
    def derive(headers: pa.Array, blocks: pa.Array) -> pa.Array:
        return pa.array([_derive(dict(h or ()), b) for h, b in zip(headers.to_pylist(), blocks.to_pylist())], type=pa.list_(_RECORD))

    records = F.arrow_udf(derive, f"array<{RECORD}>")(F.col("headers"), F.col("block"))
    return responses.select(F.explode(records).alias("record")).select("record.*")


def serialised(headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"])))
    return F.concat(lines, F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n")).cast("binary")
