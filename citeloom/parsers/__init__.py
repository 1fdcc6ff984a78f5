"""Lightweight default parsers that split a file's bytes into text sections, in reading order.

A parser raises if it can't read the whole file. Pass ``parsers={"pdf": ...}`` to any extraction
job to use a full-featured document library instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from citeloom.parsers.markup import docx_paragraphs, html_file_sections, text_lines
from citeloom.parsers.pdf import pdf_sections

Parser = Callable[[bytes], Iterable[str]]
Parsers = Mapping[str, Parser]

DEFAULT_PARSERS: Parsers = {
    "pdf": pdf_sections,
    "docx": docx_paragraphs,
    "html": html_file_sections,
    "text": text_lines,
}
