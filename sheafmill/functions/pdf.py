"""Per-page text extraction from PDF files.

A reader is any function that takes a file's bytes and returns the text of each page, or raises
`UnreadablePdfError`. The built-in reader handles plain text exports with no extra dependencies.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PdfReader = Callable[[bytes], list[str | None]]

# Escape sequences in PDF literal strings; a backslash before a newline is a line continuation.
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b""}
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.DOTALL)
_STRING_DELIMITER = re.compile(rb"\\.|[()]", re.DOTALL)
_TOKEN = re.compile(
    rb"""
      \( (?P<line> (?:[^()\\]++ | \\.)*+ ) \) \s* Tj \s* T\*  # the usual line, in one step
    | \(                                                      # the start of any other string
    | %[^\n]* | /[^\s()<>\[\]/%]*                             # a comment or a name
    | T[jJ*] | ' | "                                          # a text operator
    """,
    re.DOTALL | re.VERBOSE,
)
_OBJECT = re.compile(rb"\s*\d+\s+\d+\s+obj(.*?)(?:endobj|stream\r?\n)", re.DOTALL)
_OBJECT_REFS = re.compile(rb"/(Root|Pages|Kids|Contents)\s*(\[[^\]]*\]|\d+\s+\d+\s+R)")
_LENGTH = re.compile(rb"/Length\s+(\d+)\s*[/>]")
_ENCODING = re.compile(rb"/(\w+)Decode\b")
_UNSUPPORTED_FEATURES = re.compile(
    rb"/(?:Encrypt|Prev|ToUnicode|Differences|Type0|Form)\b"
)


class UnreadablePdfError(ValueError):
    """Raised when the data is not a complete PDF or is not supported by the reader."""


def extract_page_texts(content: Column | str, reader: PdfReader) -> Column:
    """Return an array of page texts in page order, or null if the file is unreadable."""

    def read_or_none(data: bytes | None) -> list[str | None] | None:
        try:
            return reader(data or b"")
        except UnreadablePdfError:
            return None

    @arrow_udf("array<string>")
    def read_pages(files: pa.Array) -> pa.Array:
        return pa.array(
            [read_or_none(file.as_py()) for file in files], pa.list_(pa.string())
        )

    return read_pages(content)


def read_with_pypdf(data: bytes) -> list[str | None]:
    """Read an arbitrary PDF. Requires the optional `pypdf` package on the executors."""
    try:
        import pypdf
    except ImportError as error:
        raise RuntimeError(
            "This reader needs the pypdf package on every executor"
        ) from error
    try:
        return [page.extract_text() for page in pypdf.PdfReader(io.BytesIO(data)).pages]
    except Exception as error:
        raise UnreadablePdfError(str(error)) from error


def read_plain_pdf(data: bytes) -> list[str | None]:
    """Read a PDF with a single classic xref table and Windows-1252 text drawn with `Tj`.

    Files that need other features, such as font maps or decryption, are rejected to avoid
    returning garbled text.
    """
    if not (data.startswith(b"%PDF-") and data.endswith(b"%%EOF\n")):
        raise UnreadablePdfError("not a whole PDF")
    try:
        return [_extract_stream_text(stream) for stream in _iter_page_streams(data)]
    except (LookupError, ValueError, TypeError, zlib.error) as error:
        raise UnreadablePdfError(f"damaged or unsupported PDF: {error}") from error


def _iter_page_streams(data: bytes) -> Iterator[bytes]:
    xref_start = int(data.rpartition(b"startxref")[2].split()[0])
    xref, _, trailer = data[xref_start:].partition(b"trailer")
    objects = {
        obj_id: _OBJECT.match(data, offset)
        for obj_id, offset in _parse_xref_offsets(xref)
    }
    if _UNSUPPORTED_FEATURES.search(
        b" ".join([trailer, *(match[1] for match in objects.values())])
    ):
        raise ValueError("needs a full PDF reader")
    [root_id] = _get_object_refs(trailer, b"Root")
    stack = _get_object_refs(objects[root_id][1], b"Pages")
    while stack:
        node = objects.pop(stack.pop())[1]
        if b"/Kids" in node:
            stack += reversed(_get_object_refs(node, b"Kids"))
        else:
            yield b"\n".join(
                _decode_stream(objects[obj_id])
                for obj_id in _get_object_refs(node, b"Contents")
            )


def _parse_xref_offsets(xref: bytes) -> Iterator[tuple[int, int]]:
    fields = xref.split()[1:]
    while fields:
        first_id, count = int(fields[0]), int(fields[1])
        entries = fields[2 : 2 + 3 * count]
        fields = fields[2 + 3 * max(count, 0) :]
        for obj_id, (offset, state) in enumerate(
            zip(entries[::3], entries[2::3]), first_id
        ):
            if state == b"n":
                yield obj_id, int(offset)


def _get_object_refs(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers of the indirect references (`number 0 R`) under `key`."""
    refs = dict(_OBJECT_REFS.findall(dictionary)).get(key, b"")
    return list(map(int, refs.strip(b"[]").split()[::3]))


def _decode_stream(obj_match: re.Match) -> bytes:
    length = int(_LENGTH.search(obj_match[1])[1])
    stream = obj_match.string[obj_match.end() : obj_match.end() + length]
    encodings = _ENCODING.findall(obj_match[1])
    if encodings not in ([], [b"Flate"]):
        raise ValueError("only plain and Flate streams are supported")
    return zlib.decompress(stream) if encodings else stream


def _extract_stream_text(stream: bytes) -> str:
    stream = stream.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    text_parts, literal, position = [], None, 0
    while token_match := _TOKEN.search(stream, position):
        token = token_match[0]
        position = token_match.end()
        if token_match["line"] is not None:
            text_parts += _ESCAPE.sub(_unescape, token_match["line"]), b"\n"
        elif token == b"T*":
            text_parts.append(b"\n")
        elif token == b"Tj" and literal is not None:
            text_parts.append(_ESCAPE.sub(_unescape, literal))
            literal = None
        elif token == b"(":
            position = _find_string_end(stream, position)
            literal = stream[token_match.end() : position - 1]
        elif not token.startswith((b"%", b"/")):
            raise ValueError(f"text shown by {token.decode()} needs a full PDF reader")
    return b"".join(text_parts).decode("cp1252", errors="replace")


def _find_string_end(stream: bytes, start: int) -> int:
    depth = 1
    for delimiter in _STRING_DELIMITER.finditer(stream, start):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if depth == 0:
            return delimiter.end()
    raise ValueError("unclosed string")


def _unescape(escape: re.Match) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) % 256]) if octal else _ESCAPES.get(char, char)
