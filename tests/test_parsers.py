"""Tests for the default parsers. All corrupt files are synthetic."""

import sys
import zipfile
from types import SimpleNamespace

import pytest

from citeloom.parsers.markup import docx_paragraphs, html_sections, text_lines
from citeloom.parsers.pdf import UnsupportedPdfError, pdf_sections, pdf_text_objects
from tests.support.files import make_docx, make_pdf_paragraph, make_pdf, make_text_pdf


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_pages_are_read_in_page_tree_order(compress):
    content = make_pdf(
        make_pdf_paragraph("one") + make_pdf_paragraph("two"),
        make_pdf_paragraph("three"),
        compress=compress,
    )
    assert pdf_text_objects(content) == ["one", "two", "three"]


@pytest.mark.parametrize(
    ("instructions", "text"),
    [
        (rb"(a \(b\) \\ c) Tj", "a (b) \\ c"),
        (rb"(a (nested ET) b) Tj", "a (nested ET) b"),
        (rb"(caf\351 \2005\tx) Tj", "café €5\tx"),
        (b"(one \\\nline) Tj", "one line"),
        (b"<48 69 2> Tj", "Hi "),
        (b"[(Ke) -150 <72> 20 (n)] TJ", "Kern"),
        (b"(a) Tj T* (b) Tj 0 -13 Td (c) Tj", "a\nb\nc"),
        (b"(a) Tj T* T* (b) Tj (c) '", "a\n\nb\nc"),
        (b"(50% endstream endobj) Tj % (a comment) Tj\n", "50% endstream endobj"),
    ],
)
def test_pdf_strings_are_decoded(instructions, text):
    assert pdf_text_objects(
        make_pdf(b"BT /F1 9 Tf 50 700 Td " + instructions + b" ET")
    ) == [text]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (make_text_pdf("a")[:-7], "cut short"),
        (make_pdf(make_pdf_paragraph("a"), trailer=b"/Encrypt 9 0 R"), "encrypted"),
        (make_text_pdf("a").replace(b"3 0 obj", b"8 0 obj"), "missing"),
        (make_text_pdf("a").replace(b"[4 0 R]", b"[2 0 R]"), "cycle"),
        (make_pdf(b"BT (open Tj ET"), "never ends"),
        (
            make_text_pdf("a", "b").replace(b"/Length 66", b"/Length 33"),
            "another length",
        ),
        (make_pdf(make_pdf_paragraph("a") + b"BT (b) Tj"), "unbalanced"),
        (make_pdf(b"BT (a) Tj " + make_pdf_paragraph("b")), "unbalanced"),
        (make_pdf(make_pdf_paragraph("a") + b"(b) Tj ET"), "unbalanced"),
        (make_pdf(make_pdf_paragraph("a") + bytes(33)), "zeros"),
        (make_pdf(b"x", compress=True).replace(b"Flate", b"Other"), "encoding"),
    ],
    ids=lambda value: value if isinstance(value, str) else "pdf",
)
def test_corrupt_pdf_raises_error_with_reason(content, reason):
    with pytest.raises(ValueError, match=reason):
        pdf_text_objects(content)


def test_only_unsupported_pdf_falls_back_to_pypdf(monkeypatch):
    unsupported_pdf = make_text_pdf("a").replace(b"\nxref\n", b"\n9 0 \n")
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(UnsupportedPdfError):
        pdf_sections(unsupported_pdf)

    fake_reader = SimpleNamespace(
        pages=[SimpleNamespace(extract_text=lambda: "one\ntwo")]
    )
    monkeypatch.setitem(
        sys.modules, "pypdf", SimpleNamespace(PdfReader=lambda file: fake_reader)
    )
    assert pdf_sections(unsupported_pdf) == ["one", "two"]
    with pytest.raises(ValueError, match="cut short"):
        pdf_sections(unsupported_pdf[:-7])


@pytest.mark.parametrize(
    "declared",
    [
        b"<< /Type /Font /Subtype /Type0 /Encoding /Identity-H >>",
        b"<< /Type /Font /Subtype /Type1 /Encoding /MacRomanEncoding >>",
        b"<< /Subtype /Type1 /Encoding << /BaseEncoding /WinAnsiEncoding /Differences [] >> >>",
        b"<< /Type /XObject /Subtype /Form /Length 0 >>\nstream\n\nendstream",
    ],
)
def test_pdf_is_unsupported_if_text_would_be_garbled_or_incomplete(declared):
    with pytest.raises(UnsupportedPdfError):
        pdf_text_objects(make_pdf(make_pdf_paragraph("a"), extra=declared))


def test_pdf_allows_unsupported_subtype_names_in_string_literals():
    font = b"<< /Subtype /Type1 /Encoding /WinAnsiEncoding /Note (/Subtype /Form) >>"
    content = make_pdf(make_pdf_paragraph("/Subtype /Type0"), extra=font)
    assert pdf_text_objects(content) == ["/Subtype /Type0"]


def test_docx_paragraphs_preserve_breaks_tabs_and_tables():
    content = make_docx(
        "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr>"
        "<w:r><w:t>a</w:t><w:tab/><w:t>b &amp; c</w:t><w:br/></w:r><w:r><w:t>d</w:t></w:r></w:p>"
        "<w:tbl><w:tr><w:tc><w:p><w:r><w:t>cell</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    )
    assert docx_paragraphs(content) == ["a\tb & c\nd", "cell"]
    with pytest.raises(zipfile.BadZipFile):
        docx_paragraphs(content[:-10])


@pytest.mark.parametrize(
    ("page", "sections"),
    [
        ("<P>a <EM>b</em><br/>c<li>d", ["a b\nc", "d"]),
        ("a<!-- <p> -->b", ["ab"]),
        ("a<script>'</p>'</script >b<title><p>c</title>", ["a", "b"]),
        ("&lt;p&gt; &amp;amp; 1 < 2", ["<p> &amp; 1 < 2"]),
        ('<p title="x > y">a', ["a"]),
        ("a<style>never closed", ["a"]),
    ],
)
def test_html_is_split_on_block_tags(page, sections):
    assert [section for section in html_sections(page) if section] == sections


def test_text_is_split_on_line_feeds_only():
    assert text_lines("a\rb\fc\u2028d\ne".encode()) == ["a\rb\fc\u2028d", "e"]
