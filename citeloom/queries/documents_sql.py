"""DuckDB reference SQL for the document queries."""

FILE_DIGESTS = (
    "SELECT path, modification_time, length, md5(content) AS content_md5 FROM raw_files"
)

FILE_FORMATS = """
SELECT path, CASE
    WHEN starts_with(hex(content), hex('%PDF-')) THEN 'pdf'
    WHEN regexp_matches(hex(content), '^504B0304(..)*' || hex('word/document.xml')) THEN 'docx'
    WHEN regexp_matches(content[:14]::VARCHAR, '^(<!doctype html|<html)', 'i') THEN 'html'
    WHEN try(decode(content)) IS NOT NULL THEN 'text'
    ELSE 'unknown' END AS format
FROM raw_files
"""

CLEANED_SECTIONS = """
SELECT DISTINCT url, section_no, replace(replace(text, chr(10), ''), ' .', '.') AS text
FROM doc_sections
"""

ASSEMBLED_DOCUMENTS = f"""
SELECT url, string_agg(text, chr(10) ORDER BY section_no) AS text, count(text) AS n_sections
FROM ({CLEANED_SECTIONS}) GROUP BY url
"""
