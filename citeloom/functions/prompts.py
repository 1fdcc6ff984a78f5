"""Render a prompt template from question and context columns."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit

DEFAULT_TEMPLATE = """\
You help staff with policies and roles.
Cite each fact's source in square brackets.
Use line breaks to keep the answer readable.
Rely on this context alone:
{context}

Question: {question}"""

PLACEHOLDERS = ("context", "question")


def fill_template(template: str = DEFAULT_TEMPLATE) -> Column:
    """Build the prompt from the ``context`` and ``question`` columns, treating null as empty.

    Values are inserted verbatim and are never scanned for placeholders. To escape a literal brace
    in the template, double it.
    """
    parts = []
    for literal, name, format_spec, conversion in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in PLACEHOLDERS or format_spec or conversion:
            raise ValueError(
                f"a template may use only {{context}} and {{question}}, not {name!r}"
            )
        parts.append(coalesce(name, lit("")))
    return concat(*parts)
