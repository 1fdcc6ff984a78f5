"""Extract ordered, cleaned text from binary files, recording parse failures as error rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    floor,
    isnotnull,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from citeloom.functions.arrow import apply_to_values
from citeloom.functions.formats import detect_file_format
from citeloom.functions.text import (
    WHITE_SPACE,
    clean_section,
    join_in_order,
    top_folder,
)
from citeloom.models.calls import format_row_error
from citeloom.parsers import DEFAULT_PARSERS, Parsers
from citeloom.parsers.markup import html_sections

SECTIONS_PER_RUN = 1024


def trim_sections(sections: Iterable[str]) -> list[bytes]:
    """Trim a parser's sections and drop the empty ones.

    Sections are encoded here so that invalid Unicode fails only its own file, not the whole batch.
    """
    return [
        text.encode() for section in sections if (text := section.strip(WHITE_SPACE))
    ]


def parse_files(files: DataFrame, parsers: Parsers | None = None) -> DataFrame:
    """Replace ``content`` with its ``format`` and either its ``sections`` or an ``error``.

    ``parsers`` overrides or extends the default parsers, keyed by format.
    """
    parsers_by_format = {**DEFAULT_PARSERS, **(parsers or {})}

    def parse_file(
        format_name: str, content: bytes
    ) -> tuple[list[bytes] | None, str | None]:
        if format_name not in parsers_by_format:
            return None, "the file's format is unknown"
        try:
            sections = trim_sections(parsers_by_format[format_name](content))
        except Exception as error:
            return None, format_row_error(error)
        return (sections, None) if sections else (None, "the file holds no text")

    result_schema = "struct<sections: array<string>, error: string>"
    passthrough_cols = [name for name in files.columns if name != "content"]
    return (
        files.withColumn("format", detect_file_format())
        .withColumn(
            "parsed", apply_to_values(parse_file, result_schema, "format", "content")
        )
        .select(*passthrough_cols, "format", "parsed.sections", "parsed.error")
    )


def document_text(sections: Column | str = "sections") -> Column:
    """Clean an array of sections and join them with newlines."""
    return array_join(transform(sections, clean_section), "\n")


def extract_sections(files: DataFrame, parsers: Parsers | None = None) -> DataFrame:
    """Return one row per section of each file, or a single ``failed`` row with the ``error``."""
    sections = parse_files(files.select("path", "content"), parsers).select(
        "path", "error", posexplode_outer("sections").alias("section_no", "text")
    )
    return sections.select(
        col("path").alias("url"),
        coalesce("section_no", lit(0)).alias("section_no"),
        "text",
        col("error").isNotNull().alias("failed"),
        "error",
    )


def extract_text(files: DataFrame, parsers: Parsers | None = None) -> DataFrame:
    """Return each file's ``url`` and cleaned ``text``, which is null if the file is unreadable."""
    parsed = parse_files(files.select("path", "content"), parsers)
    return parsed.select(col("path").alias("url"), document_text().alias("text"))


def extract_html_sections(pages: DataFrame) -> DataFrame:
    """Explode each page's ``html`` into one row per section, with ``section_no`` and ``text``."""

    def parse_page(html: str | None) -> list[bytes]:
        return trim_sections(html_sections(html or ""))

    sections = posexplode(apply_to_values(parse_page, "array<string>", "html"))
    return pages.select(
        *pages.drop("html").columns, sections.alias("section_no", "text")
    )


def ingest_report(files: DataFrame, parsers: Parsers | None = None) -> DataFrame:
    """Summarize input size, parse failures and extracted text per top-level folder and format."""
    parsed = parse_files(files.select("path", "length", "content"), parsers)
    return parsed.groupBy(top_folder("path").alias("folder"), "format").agg(
        count("*").alias("n_files"),
        F.sum("length").alias("n_bytes"),
        count("error").alias("n_unreadable"),
        zeroifnull(F.sum(array_size("sections"))).alias("n_sections"),
        zeroifnull(F.sum(length(document_text()))).alias("n_chars"),
    )


def clean_sections(sections: DataFrame) -> DataFrame:
    """Clean each section's ``text`` and deduplicate on (``url``, ``section_no``, ``text``)."""
    return sections.select(
        "url", "section_no", clean_section("text").alias("text")
    ).distinct()


def collect_cleaned_sections() -> Column:
    """Collect a bounded group's cleaned section texts in order, without nulls or duplicate rows."""
    section = struct("section_no", clean_section("text").alias("text"))
    return sort_array(collect_set(when(isnotnull("text"), section)))["text"]


def assemble_documents(sections: DataFrame) -> DataFrame:
    """Clean each document's sections and concatenate them in order, skipping nulls and duplicates.

    Sections are pre-aggregated in buckets of 1,024, so a long document is spread across many tasks
    and the final aggregation only concatenates. The result is still one value per document. To
    chunk arbitrarily long documents, use ``chunk_sections``, which never builds that value.
    """
    bucket_id = floor(col("section_no") / SECTIONS_PER_RUN).alias("run_no")
    buckets = sections.groupBy("url", bucket_id).agg(
        collect_cleaned_sections().alias("texts")
    )
    bucket_text = when(size("texts") > 0, array_join("texts", "\n"))
    n_sections = F.sum(size("texts"))
    return buckets.groupBy("url").agg(
        when(n_sections > 0, join_in_order(bucket_text, "run_no", "\n")).alias("text"),
        n_sections.alias("n_sections"),
    )
