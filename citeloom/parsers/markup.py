"""Extract text sections from plain text, HTML and DOCX files."""

from __future__ import annotations

import html
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

# Replacement text for inline HTML tags, which don't end a section.
_INLINE_TAGS = {
    "a": "",
    "b": "",
    "i": "",
    "u": "",
    "em": "",
    "strong": "",
    "span": "",
    "br": "\n",
}

_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?:>|\Z)"""
_HTML_MARKUP = re.compile(
    rf"""
      <!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<hidden>title|script|style)(?=[\s/>]){_TAG_REST}.*?(?:</(?P=hidden)(?=[\s/>])[^>]*>|\Z)
    | </?(?P<tag>[a-z][^\s/>]*+){_TAG_REST}
    | <[!?][^>]*+(?:>|\Z)
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Replacement text for the whitespace elements in a DOCX text run.
_DOCX_SPACING = {"br": "\n", "cr": "\n", "tab": "\t"}


def text_lines(content: bytes) -> list[str]:
    """Split a UTF-8 file into one section per line."""
    return content.decode().split("\n")


def html_sections(page: str) -> Iterator[str]:
    """Yield the text sections between HTML tags, tolerating unbalanced tags.

    Inline tags don't end a section. Comments, titles, scripts and styles are dropped.
    """
    fragments, position = [], 0
    for match in _HTML_MARKUP.finditer(page):
        fragments.append(html.unescape(page[position : match.start()]))
        position = match.end()
        tag = (match["tag"] or match["hidden"] or "").lower()
        if tag in _INLINE_TAGS:
            fragments.append(_INLINE_TAGS[tag])
        elif tag:
            yield "".join(fragments)
            fragments = []
    yield "".join([*fragments, html.unescape(page[position:])])


def html_file_sections(content: bytes) -> Iterator[str]:
    """Extract the text sections of a UTF-8 HTML file."""
    return html_sections(content.decode())


def _iter_paragraph_text(element: ElementTree.Element) -> Iterator[str]:
    for child in element:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            yield child.text or ""
        elif tag in _DOCX_SPACING:
            yield _DOCX_SPACING[tag]
        elif tag not in ("p", "pPr"):
            yield from _iter_paragraph_text(child)


def docx_paragraphs(content: bytes) -> list[str]:
    """Extract one section per DOCX paragraph, including paragraphs in tables and text boxes."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        document = ElementTree.fromstring(archive.read("word/document.xml"))
    return [
        "".join(_iter_paragraph_text(paragraph))
        for paragraph in document.iterfind(".//{*}p")
    ]
