"""Detect a file's format from its content, since file extensions are unreliable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    is_valid_utf8,
    lit,
    startswith,
    substring,
    when,
)


def detect_file_format(content_col: str = "content") -> Column:
    """Classify a binary column as "pdf", "docx", "html", "text" (valid UTF-8) or "unknown"."""
    is_zip = startswith(content_col, lit(b"PK\x03\x04"))
    prefix = substring(content_col, 1, len("<!doctype html")).cast("string")
    return (
        when(startswith(content_col, lit(b"%PDF-")), "pdf")
        .when(is_zip & contains(content_col, lit(b"word/document.xml")), "docx")
        .when(prefix.rlike("(?i)^(<!doctype html|<html)"), "html")
        .when(is_valid_utf8(col(content_col).cast("string")), "text")
        .otherwise("unknown")
    )
