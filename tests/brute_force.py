"""Naive reference implementations of logic SQL cannot express, independent of the library code."""

import codecs
import json
import re
import zlib
from collections.abc import Iterator


def chunks(text: str | None, size: int = 500, overlap: int = 80) -> list[str]:
    """Split text recursively and merge the pieces, one at a time, into overlapping chunks."""

    def split(part: str, separators: list[str]) -> Iterator[str]:
        while separators and separators[0] not in part:
            separators = separators[1:]
        if separators:
            first, *rest = part.split(separators[0])
            pieces = [first] + [separators[0] + segment for segment in rest]
        else:
            pieces = list(part)
        buffer = []
        for piece in pieces:
            if len(piece) > size:
                yield "".join(buffer)
                yield from split(piece, separators[1:])
                buffer = []
                continue
            if len("".join(buffer) + piece) > size:
                yield "".join(buffer)
                while (
                    len("".join(buffer)) > overlap
                    or len("".join(buffer) + piece) > size
                ):
                    buffer.pop(0)
            buffer.append(piece)
        yield "".join(buffer)

    stripped = (
        chunk.strip() for chunk in split((text or "").strip(), ["\n\n", "\n", " "])
    )
    return [chunk for chunk in stripped if chunk]


def chunk_rows(documents: list[dict]) -> list[tuple[str, int, str]]:
    return [
        (document["source"], chunk_id, chunk)
        for document in documents
        for chunk_id, chunk in enumerate(chunks(document["text"]))
    ]


def pdf_pages(data: bytes) -> list[str] | None:
    """Extract each page's text by scanning for objects instead of using the xref table."""
    if not (data.startswith(b"%PDF-") and data.endswith(b"%%EOF\n")):
        return None

    def read_from_object(object_id: bytes) -> bytes:
        return data.partition(b"\n%b 0 obj\n" % object_id)[2]

    pages = []
    for page_id in re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", data)[1]):
        stream = b""
        if contents := re.search(
            rb"/Contents (\d+)", read_from_object(page_id).partition(b"endobj")[0]
        ):
            header, _, rest = read_from_object(contents[1]).partition(b"\nstream\n")
            stream = rest[: int(re.search(rb"/Length (\d+)", header)[1])]
            stream = zlib.decompress(stream) if b"Flate" in header else stream
        text_ops = re.findall(rb"\(((?:\\.|[^\\)])*)\) Tj|(T\*)", stream)
        parts = (
            b"\n" if line_break else _unescape(literal)
            for literal, line_break in text_ops
        )
        pages.append(b"".join(parts).decode("cp1252"))
    return pages


def is_top_level_pdf(path: str) -> bool:
    return "/" not in path and path.endswith(".pdf")


def extract_pdf_documents(files: list[dict]) -> list[dict]:
    """Return the source, text and load number of each readable top-level PDF."""
    return [
        {
            "source": file["file_path"],
            "text": "\n".join(pages),
            "load_no": file["load_no"],
        }
        for file in files
        if is_top_level_pdf(file["file_path"])
        and (pages := pdf_pages(file["content"])) is not None
    ]


def extract_json_fields(line: str) -> list[tuple[str, str]]:
    """Return the (path, type) of every value in a line containing a single JSON object."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
    }

    def walk(path: str, value: object) -> Iterator[tuple[str, str]]:
        yield path, "null" if value is None else type_names.get(type(value), "fraction")
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(f"{path}.{name}", child)
        if isinstance(value, list):
            for child in value:
                yield from walk(f"{path}[]", child)

    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return []
    if not isinstance(record, dict):
        return []
    return [field for name, value in record.items() for field in walk(name, value)]


def get_rejection_reason(line: str) -> str | None:
    """Return the reason a non-blank log line is rejected, or None if it is a valid event."""

    def is_nullable_string(value: object) -> bool:
        return value is None or isinstance(value, str)

    def is_integer(value: object, bits: int = 64) -> bool:
        return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)

    validators = {
        "event_id": is_integer,
        "user": lambda v: isinstance(v, dict)
        and is_nullable_string(v.get("id"))
        and is_nullable_string(v.get("department")),
        "action": is_nullable_string,
        "tags": lambda v: isinstance(v, list) and all(map(is_nullable_string, v)),
        "duration_seconds": is_integer,
    }
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "not_json"
    if not isinstance(record, dict):
        return "not_object"
    for name, is_valid in validators.items():
        if record.get(name) is not None and not is_valid(record[name]):
            return f"wrong_type:{name}"
    return (
        None
        if is_integer(record.get("duration_seconds") or 0, 32)
        else "duration_overflow"
    )


def components(edges: list[tuple]) -> dict:
    """Label each node with the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _unescape(literal: bytes) -> bytes:
    return codecs.escape_decode(re.sub(rb"(\\\\)|\\([()])", rb"\1\2", literal))[0]
