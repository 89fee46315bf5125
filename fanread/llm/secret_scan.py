"""Secret scan that also looks inside encoded text.

Every text is searched for credentials. Then a worklist unwraps what is encoded
in it (URL and Unicode escapes, base64, gzip or zlib inside base64), searches
each layer in turn and unwraps that again, until nothing new appears. Spans
found in a layer are mapped back to the original text.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanread.llm.tables import table

#: Kinds of secrets in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "oversize")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: A per cent sign that was escaped again and again is read in one step.
AGAIN = re.compile("%(?:25)+(?=[0-9A-Fa-f]{2})")
ESCAPED = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: The next line of wrapped base64; the second group is there if other text follows on that line.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]++={0,2}+)(?=([ \t]*[\w.:!?,])?)")

#: A compressed layer that unpacks to more bytes than this is reported as a span of kind ``oversize`` instead.
LAYER_BYTES = 64 << 20

Span = tuple[int, int]


def search(text: str) -> list[tuple[str, int, int]]:
    """Credentials that stand in ``text`` as they are: (kind, start, end)."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def unescape(run: str) -> str:
    """The characters behind one run of escapes of the same form."""
    if run[0] == "%":
        return binascii.unhexlify(AGAIN.sub("%", run).replace("%", "")).decode("utf-8", "replace")
    if run[0] == "&":
        code = int(run[3:-1], 16) if run[2] in "xX" else int(run[2:-1])
        return chr(code) if 0 < code < 0x110000 and not 0xD800 <= code < 0xE000 else "�"
    if run[1] == "u":
        return binascii.unhexlify(run.replace("\\u", "")).decode("utf-16-be", "replace")
    return binascii.unhexlify(run.replace("\\x", "")).decode("utf-8", "replace")


def unescaped(text: str) -> tuple[str, Callable[[int, int], Span]] | None:
    """``text`` without escapes, with a function from its spans to those of ``text``."""
    pieces, starts, sources, done, length = [], [], [], 0, 0
    for m in ESCAPED.finditer(text):
        for piece, start, end, plain in ((text[done : m.start()], done, m.start(), True), (unescape(m[0]), *m.span(), False)):
            if piece:
                pieces.append(piece)
                starts.append(length)
                sources.append((start, end, plain))
                length += len(piece)
        done = m.end()
    if not done:
        return None
    pieces.append(text[done:])
    starts.append(length)
    sources.append((done, len(text), True))

    def source(start: int, end: int) -> Span:
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (a, _, plain), (b, last, whole) = sources[i], sources[j]
        return a + (start - starts[i]) * plain, b + end - starts[j] if whole else last

    return "".join(pieces), source


def base64_runs(text: str) -> Iterator[tuple[str, Span]]:
    """Base64 in ``text`` with its spans: every line for itself, and wrapped lines also as one run.

    Wrapped lines have the same width, except a shorter last one. That one ends
    in padding or has its line to itself, which the next line of a text seldom does.
    """
    done = 0
    for m in BASE64.finditer(text):
        yield m[0], m.span()
        if m.start() < done:
            continue
        lines, done, width = [m[0]], m.end(), len(m[0])
        while len(lines[-1]) == width and lines[-1][-1] != "=" and (following := NEXT_LINE.match(text, done)):
            line, more = following.groups()
            if len(line) > width or len(line) < width and more and line[-1] != "=":
                break
            lines.append(line)
            done = following.end()
        if len(lines) > 1:
            yield "".join(lines), (m.start(), done)


def opened(data: bytes) -> bytes:
    """``data`` decompressed, with all members of a gzip file; as it is if it is not compressed after all."""
    out, size = [], 0
    while data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        member = zlib.decompressobj(47)
        try:
            out.append(member.decompress(data, LAYER_BYTES - size))
        except zlib.error:
            break
        size += len(out[-1])
        if member.unconsumed_tail or size >= LAYER_BYTES:
            raise OverflowError
        data = member.unused_data
    return b"".join(out) + data


def unpacked(run: str) -> list[str]:
    """What the base64 ``run`` may hide, decompressed if need be.

    Other characters of base64, such as those of a path, may stand before it, so
    the run is read from each of its first four characters and from where a
    gzip file starts. Bytes that are not UTF-8 are read as Latin-1, which leaves
    every ASCII character in place. Zero bytes hint at UTF-16, so both byte
    orders are read then. Raises OverflowError when the run unpacks to more than
    LAYER_BYTES.
    """
    digits, texts = run.rstrip("=").replace("-", "+").replace("_", "/"), []
    for start in sorted({0, 1, 2, 3, max(0, digits.find("H4sI"))}):
        part = digits[start:]
        if len(part) % 4 == 1:
            part = part[:-1]
        data = opened(base64.b64decode(part + "=" * (-len(part) % 4)))
        try:
            texts.append(data.decode("utf-8"))
        except UnicodeDecodeError:
            texts.append(data.decode("latin-1"))
        if b"\0" in data:
            texts += [data.decode(order, "replace") for order in ("utf-16-le", "utf-16-be")]
    return texts


def search_layers(text: str) -> list[tuple[str, int, int]]:
    """Credentials inside the encoded parts of ``text``, at every depth, as spans of ``text``.

    Each distinct layer is decoded and searched once. Its findings then go to
    every place that holds it, so a layer that stands in several places is
    reported in all of them, and one that holds itself comes to an end.
    """
    holders: dict[str, list[tuple[str, Callable[[int, int], Span]]]] = {text: []}
    found: dict[str, set[tuple[str, int, int]]] = {text: set()}
    new: list[tuple[str, tuple[str, int, int]]] = []
    work = [text]
    while work:
        layer = work.pop()
        inner: list[tuple[str, Callable[[int, int], Span]]] = []
        if plain := unescaped(layer):
            inner.append(plain)
        for run, place in base64_runs(layer):
            try:
                inner += [(hidden, lambda start, end, place=place: place) for hidden in unpacked(run)]
            except OverflowError:
                new.append((layer, ("oversize", *place)))
        for other, back in inner:
            if other not in holders:
                holders[other], found[other] = [], set()
                new += [(other, hit) for hit in search(other)]
                work.append(other)
            holders[other].append((layer, back))
    while new:
        layer, hit = new.pop()
        if hit not in found[layer]:
            found[layer].add(hit)
            new += [(outer, (hit[0], *back(*hit[1:]))) for outer, back in holders[layer]]
    return list(found[text])


def ordered(spans: set[tuple[str, int, int]]) -> list[dict]:
    by_place = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in by_place]


def redact(text: str, spans: list[dict], mark: str) -> str:
    """``text`` with ``mark`` in place of each group of touching or overlapping spans."""
    out, done = [], 0
    for span in spans:
        if span["start"] > done or not out:
            out += [text[done : span["start"]], mark]
        done = max(done, span["end"])
    return "".join(out) + text[done:]


def scanner(mark: str):
    """A function for mapInArrow that replaces ``text`` by its spans and its redacted form."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, every, clean = [], [], []
            for text in batch.column("text").to_pylist():
                base = set(search(text or ""))
                spans = base | set(search_layers(text or ""))
                plain.append(ordered(base))
                every.append(ordered(spans))
                clean.append(redact(text, every[-1], mark) if spans else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(plain, span), pa.array(every, span), pa.array(clean, pa.string())],
                ["row", "plain", "spans", "redacted"],
            )

    return run


def scan_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Finds the secrets in the column ``text`` of every row.

    Returns ``row`` (a struct of the other columns, whatever their names),
    ``plain`` (spans that stand in the text as they are), ``spans`` (these and
    the ones found in encoded layers) and ``redacted``, the text with ``mark``
    in place of the secrets. Spans count characters and exclude their end.
    Null texts have no spans and stay null; repeated rows are scanned alike.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*rest).alias("row"), "text")
    span = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long"))
    out = T.StructType().add(rows.schema["row"]).add("plain", span).add("spans", span).add("redacted", "string")
    return rows.mapInArrow(scanner(mark), out)


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain spans, and all spans."""
    found = scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
