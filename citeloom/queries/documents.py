"""Queries that extract and clean text from files, web pages and parsed sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from citeloom.functions.formats import detect_file_format
from citeloom.operators import extraction
from citeloom.queries.inputs import Dataset


def spread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the raw files as for parsing and replace their content with its MD5 digest."""
    files = Dataset(spark, data_dir).spread("raw_files")
    return files.withColumn("content_md5", md5("content")).drop("content")


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each raw file's format from its binary content."""
    return (
        Dataset(spark, data_dir)
        .table("raw_files")
        .select("path", detect_file_format().alias("format"))
    )


def extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ordered text sections from each raw file, reporting an error for unreadable files."""
    return extraction.extract_sections(Dataset(spark, data_dir).spread("raw_files"))


def extract_html_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ordered text sections from each web page."""
    return extraction.extract_html_sections(
        Dataset(spark, data_dir).spread("pages").drop("url")
    )


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned text of each raw file, or null if the file is unreadable."""
    return extraction.extract_text(Dataset(spark, data_dir).spread("raw_files"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loaded files, bytes, unreadable files and extracted text by folder and format."""
    return extraction.ingest_report(Dataset(spark, data_dir).spread("raw_files"))


def clean_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line feeds and the space before each period from an external parser's sections."""
    return extraction.clean_sections(Dataset(spark, data_dir).table("doc_sections"))


def assemble_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each parsed document's cleaned sections in reading order."""
    return extraction.assemble_documents(Dataset(spark, data_dir).table("doc_sections"))
