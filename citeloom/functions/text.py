"""Text column expressions. Whitespace means the six ASCII characters matched by Java's ``\\s``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    struct,
    substring_index,
)

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_PATTERN = r"[^.!?]*+[.!?]++\s*+|[^.!?]++"

_TERM_PATTERN = r"[\p{L}\p{N}]+"
_CITATION_PATTERN = r"\[([\p{L}\p{N}_]++-[0-9]++)\]"


def clean_section(text: Column | str) -> Column:
    """Remove all line feeds, then remove one space before each period."""
    return replace(replace(text, lit("\n"), lit("")), lit(" ."), lit("."))


def sentences(text: Column | str) -> Column:
    """Split after each run of ".", "!" or "?" and trailing whitespace, keeping all characters."""
    return regexp_extract_all(text, lit(SENTENCE_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(r"\S+"))


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric terms, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def has_terms(text: Column | str) -> Column:
    """Return whether the text contains an alphanumeric character."""
    return rlike(text, lit(_TERM_PATTERN))


def top_folder(path: Column | str) -> Column:
    """Return the path segment before the first "/", or an empty string if there is none."""
    return coalesce(regexp_extract(path, "^([^/]*)/", 1), lit(""))


def source_label(
    url: Column | str = "url", chunk_no: Column | str = "chunk_no"
) -> Column:
    """Build a citation label, e.g. "Leave_rules_pdf-10" for chunk 10 of "x/Leave rules.pdf"."""
    file_name = substring_index(coalesce(url, lit("unknown")), "/", -1)
    sanitized_name = regexp_replace(file_name, r"[^\p{L}\p{N}]+", "_")
    return concat(sanitized_name, lit("-"), coalesce(chunk_no, lit(0)).cast("string"))


def cited_labels(answer: Column | str) -> Column:
    """Extract the distinct source labels that an answer cites in square brackets."""
    return array_distinct(regexp_extract_all(answer, lit(_CITATION_PATTERN), 1))


def strip_citations(answer: Column | str) -> Column:
    """Replace each citation with a space."""
    return regexp_replace(answer, _CITATION_PATTERN, " ")


def join_in_order(text: Column | str, order_col: str, separator: str) -> Column:
    """Concatenate the texts in a group in ascending ``order_col`` order."""
    text = col(text) if isinstance(text, str) else text
    ordered = sort_array(collect_list(struct(order_col, text.alias("piece"))))
    return array_join(ordered["piece"], separator)
