"""Builds small synthetic PDF files for the tests."""

import re
import zlib
from collections.abc import Sequence


def show(text: str) -> bytes:
    """Return a content stream that renders `text`, with a next-line operator for each newline."""
    lines = (
        b"(%b) Tj" % _escape_pdf_string(line) if line else b""
        for line in text.split("\n")
    )
    return b"BT /F1 10 Tf 12 TL 56 780 Td\n" + b" T*\n".join(lines) + b"\nET"


def build_text_pdf(*pages: str | None, compress: bool = False) -> bytes:
    """Return a PDF with the given page texts; None produces a page without a content stream."""
    return build_pdf([None if text is None else show(text) for text in pages], compress)


def build_pdf(
    streams: Sequence[bytes | None], compress: bool = False, font: bytes = b""
) -> bytes:
    """Return a PDF with one page per content stream and objects stored in reverse page order."""
    objects, page_refs = {}, []
    for index, stream in reversed(list(enumerate(streams))):
        page_obj_no = 4 + 2 * (len(streams) - 1 - index)
        stream_obj_no = 5 + 2 * (len(streams) - 1 - index)
        page_refs.insert(0, b"%d 0 R" % page_obj_no)
        contents = b"" if stream is None else b"/Contents %d 0 R" % stream_obj_no
        objects[page_obj_no] = b"<< /Type /Page /Parent 2 0 R %b >>" % contents
        body = zlib.compress(stream or b"") if compress else stream or b""
        entries = b"/Length %d %b" % (
            len(body),
            b"/Filter /FlateDecode" if compress else b"",
        )
        objects[stream_obj_no] = b"<< %b >>\nstream\n%b\nendstream" % (entries, body)
    objects[3] = (
        b"<< /Type /Font /Subtype /Type1 /Encoding /WinAnsiEncoding %b >>" % font
    )
    objects[2] = b"<< /Type /Pages /Count %d /Kids [%b] >>" % (
        len(page_refs),
        b" ".join(page_refs),
    )
    objects[1] = b"<< /Type /Catalog /Pages 2 0 R >>"

    data, offsets = b"%PDF-1.4\n", {}
    for obj_no, body in objects.items():
        offsets[obj_no] = len(data)
        data += b"%d 0 obj\n%b\nendobj\n" % (obj_no, body)
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[obj_no] for obj_no in sorted(offsets)
    )
    xref_size = len(objects) + 1
    return (
        data
        + b"xref\n0 %d\n0000000000 65535 f \n%b" % (xref_size, xref_entries)
        + b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, len(data))
    )


def _escape_pdf_string(line: str) -> bytes:
    escaped = re.sub(rb"[()\\]", rb"\\\g<0>", line.encode("cp1252"))
    return re.sub(rb"[^ -~]", lambda match: b"\\%03o" % ord(match[0]), escaped)
