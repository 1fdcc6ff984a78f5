"""Extract text from simple PDFs: classic xref tables, WinAnsi fonts and raw or Flate streams.

Unsupported features raise, so the file is reported as unreadable instead of indexed as garbage.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

_OBJECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_OBJECT = re.compile(rb"\s*(\d+)\s+\d+\s+obj(.*?)(?:endobj|stream\r?\n)", re.DOTALL)
_XREF_LINE = re.compile(rb"(\d+) +(\d+)(?: +([nf]))?")
_TOKEN = re.compile(
    rb"""
    [\s\[\]]*+ (?:
        \( (?P<flat>(?:[^()\\]++|\\.)*+) \) | (?P<nested>\()
      | (?P<operator>[A-Za-z'"*]++) | (?P<numbers>[-+\d.][-+\d.\s]*+)
      | (?P<blanked>\0{4}) | << | <(?P<hex>[0-9A-Fa-f\s]*+)> | %[^\r\n]*+ | /[^\s/\[\]()<>]*+ | .
    )""",
    re.DOTALL | re.VERBOSE,
)
_STRING_DELIMITER = re.compile(rb"[()]|\\.", re.DOTALL)
_ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|\r\n?|\n|(.))", re.DOTALL)

# Escape sequences for control characters in PDF literal strings.
_CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}

_LITERAL = re.compile(rb"\((?:[^()\\]++|\\.)*+\)", re.DOTALL)
_FONT = re.compile(rb"/Subtype\s*/(?:Type[013]|MMType1|TrueType)\b")
_WIN_ANSI = re.compile(rb"/Encoding\s*/WinAnsiEncoding\b")
_FORM = re.compile(rb"/Subtype\s*/Form\b")
_STREAM_END = re.compile(rb"\s*endstream")


class UnsupportedPdfError(ValueError):
    """The PDF may be valid, but uses features that require a full PDF library."""


def _reject_unsupported_text(dictionary: bytes) -> None:
    """Raise if a PDF dictionary declares a feature that would cause garbled or missing text."""
    if len(_FONT.findall(dictionary)) > len(_WIN_ANSI.findall(dictionary)):
        raise UnsupportedPdfError("the PDF has a font in another encoding than WinAnsi")
    if _FORM.search(dictionary):
        raise UnsupportedPdfError("the PDF has a form XObject")


class PdfFile:
    """Minimal reader for the pages and streams of a PDF file."""

    def __init__(self, content: bytes):
        startxref = re.search(rb"startxref\s+(\d+)\s+%%EOF[\s\0]*\Z", content[-1024:])
        if startxref is None:
            raise ValueError("the PDF is cut short")
        self._content = content
        self._offsets: dict[int, int] = {}
        self._trailer = self._read_xref(int(startxref[1]))
        if b"/Encrypt" in self._trailer:
            raise ValueError("the PDF is encrypted")
        for offset in self._offsets.values():
            if (match := _OBJECT.match(content, offset)) and b"/Subtype" in match[2]:
                _reject_unsupported_text(_LITERAL.sub(b"", match[2]))

    def _read_xref(self, start: int) -> bytes:
        if not self._content.startswith(b"xref", start):
            raise UnsupportedPdfError("the PDF has no classic xref table")
        end = self._content.index(b"startxref", start)
        table, _, trailer = self._content[start:end].partition(b"trailer")
        obj_num = 0
        for first_field, _, entry_type in _XREF_LINE.findall(table):
            if entry_type == b"n":
                self._offsets.setdefault(obj_num, int(first_field))
            obj_num = obj_num + 1 if entry_type else int(first_field)
        if prev_xref := re.search(rb"/Prev\s+(\d+)", trailer):
            self._read_xref(int(prev_xref[1]))
        return trailer

    def _locate(self, obj_num: int) -> re.Match:
        match = _OBJECT.match(self._content, self._offsets.get(obj_num, 0))
        if match is None or int(match[1]) != obj_num:
            raise ValueError(f"object {obj_num} of the PDF is missing")
        return match

    def entries(self, obj_num: int) -> bytes:
        """Return the unparsed dictionary of an object."""
        return self._locate(obj_num)[2]

    def stream(self, obj_num: int) -> bytes:
        """Return the decompressed data of a stream object."""
        match = self._locate(obj_num)
        dictionary = match[2]
        if length_refs := _get_references(dictionary, b"Length"):
            length = int(self.entries(length_refs[0]))
        else:
            length = int(re.search(rb"/Length\s+(\d+)", dictionary)[1])
        data = self._content[match.end() : match.end() + length]
        if not _STREAM_END.match(self._content, match.end() + length):
            raise ValueError(
                f"stream {obj_num} of the PDF has another length than it states"
            )
        for encoding in re.findall(rb"/(\w+)Decode\b", dictionary):
            if encoding != b"Flate":
                raise UnsupportedPdfError(
                    f"the PDF has a stream in {encoding.decode()} encoding"
                )
            data = zlib.decompress(data)
        return data

    def pages(self) -> Iterator[bytes]:
        """Yield the dictionary of each page, in page tree order."""
        catalog = self.entries(_get_references(self._trailer, b"Root")[0])
        stack = _get_references(catalog, b"Pages")
        visited = set()
        while stack:
            obj_num = stack.pop()
            if obj_num in visited:
                raise ValueError("the page tree of the PDF has a cycle")
            visited.add(obj_num)
            node = self.entries(obj_num)
            if b"/Kids" in node:
                stack.extend(reversed(_get_references(node, b"Kids")))
            else:
                yield node

    def drawing(self, page: bytes) -> bytes:
        """Return the concatenated content streams of a page."""
        return b"\n".join(
            self.stream(obj_num) for obj_num in _get_references(page, b"Contents")
        )


def _get_references(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by ``key`` in a PDF dictionary."""
    match = re.search(rb"/%s\s*(\[[^\]]*\]|<<[^>]*>>|\d+\s+\d+\s+R)" % key, dictionary)
    return (
        [int(obj_num) for obj_num in _OBJECT_REFERENCE.findall(match[1])]
        if match
        else []
    )


def _unescape(match: re.Match) -> bytes:
    octal, character = match.groups(b"")
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _CONTROL_ESCAPES.get(character, character)
    )


def _find_literal_end(content_stream: bytes, start: int) -> int:
    depth = 1
    for delimiter in _STRING_DELIMITER.finditer(content_stream, start):
        depth += (delimiter[0] == b"(") - (delimiter[0] == b")")
        if depth == 0:
            return delimiter.start()
    raise ValueError("a string in the PDF never ends")


def _iter_instructions(
    content_stream: bytes,
) -> Iterator[tuple[bytes, list[bytes], list[bytes]]]:
    """Yield each operator with its numeric and string operands."""
    numbers, strings, position = [], [], 0
    while token := _TOKEN.match(content_stream, position):
        token_type = token.lastgroup
        position = token.end()
        if token_type == "operator":
            yield token[token_type], numbers, strings
            numbers, strings = [], []
        elif token_type == "numbers":
            numbers += token[token_type].split()
        elif token_type == "flat":
            strings.append(_ESCAPE.sub(_unescape, token[token_type]))
        elif token_type == "nested":
            end = _find_literal_end(content_stream, position)
            strings.append(_ESCAPE.sub(_unescape, content_stream[position:end]))
            position = end + 1
        elif token_type == "hex":
            digits = b"".join(token[token_type].split()).decode()
            strings.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token_type == "blanked":
            raise ValueError("a page of the PDF is partly overwritten with zeros")


def _iter_text_objects(content_stream: bytes) -> Iterator[str]:
    """Yield the text of each BT ... ET block, inserting a newline at each line break."""
    fragments, y, in_text_object = [], 0.0, False
    for operator, numbers, strings in _iter_instructions(content_stream):
        starts_line = operator in (b"T*", b"'", b'"')
        shows_text = operator in (b"Tj", b"TJ", b"'", b'"')
        if (operator == b"BT") if in_text_object else (shows_text or operator == b"ET"):
            raise ValueError("the text objects of the PDF are unbalanced")
        if operator in (b"BT", b"ET"):
            if fragments:
                yield b"".join(fragments).decode("cp1252", "replace")
            fragments = []
            y = 0.0
            in_text_object = not in_text_object
        elif operator in (b"Td", b"TD", b"Tm"):
            new_y = float(numbers[-1]) + (0 if operator == b"Tm" else y)
            starts_line, y = new_y != y, new_y
        elif operator == b"BI":
            raise UnsupportedPdfError("the PDF has an inline image")
        if fragments and starts_line:
            fragments.append(b"\n")
        if shows_text:
            fragments.extend(strings)
    if in_text_object:
        raise ValueError("the text objects of the PDF are unbalanced")


def pdf_text_objects(content: bytes) -> list[str]:
    """Extract one section per text object, page by page in content stream order."""
    pdf = PdfFile(content)
    return [
        text for page in pdf.pages() for text in _iter_text_objects(pdf.drawing(page))
    ]


def pdf_sections(content: bytes) -> list[str]:
    """Extract a PDF's text objects as sections.

    Unsupported PDFs fall back to ``pypdf``, if it is installed, with one section per line.
    """
    try:
        return pdf_text_objects(content)
    except UnsupportedPdfError as unsupported_error:
        try:
            from pypdf import PdfReader
        except ImportError:
            raise unsupported_error from None
    pages = PdfReader(io.BytesIO(content)).pages
    return [line for page in pages for line in page.extract_text().split("\n")]
