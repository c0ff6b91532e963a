import random
import sys
from types import SimpleNamespace

import pytest

from sheafmill.functions.pdf import UnreadablePdfError, read_plain_pdf, read_with_pypdf
from tests.pdf_builder import build_pdf, show, build_text_pdf


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_characters_and_page_order(compress):
    characters = bytes(range(256)).decode("cp1252", errors="ignore")
    pages = [characters, "", "\n\nendstream endobj ) Tj T* (\n", "last"]
    assert read_plain_pdf(build_text_pdf(*pages, None, compress=compress)) == [
        *pages,
        "",
    ]


@pytest.mark.parametrize(
    "stream, text",
    [
        (rb"(a (nested (twice)) b) Tj", "a (nested (twice)) b"),
        (rb"(\n\r\t\b\f\(\)\\\q) Tj", "\n\r\t\b\f()\\q"),
        (rb"(\1) Tj (01\1011\53) Tj", "\x0101A1+"),
        (b"(one \\\nline\\\r\n) Tj", "one line"),
        (b"(raw\r\nbreak) Tj", "raw\nbreak"),
        (b"% (comment) Tj T*\n(50% off)Tj", "50% off"),
        (b"/Tj 10 Tf /Span <</Alt (unseen)>> BDC (seen) Tj EMC T*", "seen\n"),
        (b"0.8 g 56 56 480 720 re f", ""),
    ],
)
def test_literal_string_parsing_follows_pdf_spec(stream, text):
    assert read_plain_pdf(build_pdf([stream])) == [text]


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"<html>",
        b"%PDF-1.4\n%%EOF\n",
        build_text_pdf("cut")[:-1],
        build_pdf([b"(never closed Tj"]),
        build_pdf([b"[(ker) -20 (ned)] TJ"]),
        build_pdf([b"<0041> Tj"]),
        build_pdf([show("mapped")], font=b"/ToUnicode 9 0 R"),
    ],
    ids=[
        "empty",
        "html",
        "hollow",
        "cut",
        "unclosed",
        "kerned",
        "hexadecimal",
        "font map",
    ],
)
def test_rejects_malformed_and_unsupported_files(data):
    with pytest.raises(UnreadablePdfError):
        read_plain_pdf(data)


def test_corrupted_files_raise_only_unreadable_pdf_error():
    # Fuzz the reader with corrupted copies of a synthetic PDF.
    rng = random.Random(0)
    original = build_text_pdf("one", None, "two", compress=True)
    for _ in range(5000):
        corrupted = bytearray(original)
        for _ in range(rng.randint(1, 4)):
            corrupted[rng.randrange(len(original))] = rng.choice(
                b"0123456789 -/()[]\nR\xff"
            )
        try:
            assert all(
                isinstance(page, str) for page in read_plain_pdf(bytes(corrupted))
            )
        except UnreadablePdfError:
            continue


def test_missing_pypdf_raises_runtime_error(monkeypatch):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(RuntimeError, match="pypdf"):
        read_with_pypdf(build_text_pdf("a"))


def test_pypdf_errors_are_wrapped_in_unreadable_pdf_error(monkeypatch):
    # Stub pypdf, which is not a test dependency.
    def open_pdf(stream):
        return SimpleNamespace(
            pages=[SimpleNamespace(extract_text=stream.read().decode)]
        )

    monkeypatch.setitem(sys.modules, "pypdf", SimpleNamespace(PdfReader=open_pdf))
    assert read_with_pypdf(b"text") == ["text"]
    with pytest.raises(UnreadablePdfError):
        read_with_pypdf(b"\xff")
