"""Run chat model inference on a DataFrame of prompts and parse logged responses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode_outer,
    expr,
    isnull,
    lit,
    sha2,
    size,
    when,
)

from citeloom.functions.arrow import apply_to_slices
from citeloom.functions.text import cited_labels, source_label
from citeloom.models.calls import RetryPolicy, format_row_error
from citeloom.models.chat import MAX_REPLY_TOKENS, ChatModel
from citeloom.operators.relational import first_per_group
from citeloom.session import unless_set

_REPLY_COLUMNS = ("content", "finish_reason", "error")


def request_digest(model: ChatModel, max_tokens: int) -> Column:
    """Build a cache key from the model name, ``max_tokens`` and the ``prompt`` column."""
    return sha2(concat_ws("\n", lit(repr((model.name, max_tokens))), "prompt"), 256)


def generate(
    prompts: DataFrame,
    model: ChatModel,
    max_tokens: int = MAX_REPLY_TOKENS,
    retries: RetryPolicy = RetryPolicy(),
    skip: Column | None = None,
) -> DataFrame:
    """Replace each ``prompt`` with the reply's ``content`` and ``finish_reason``, or an ``error``.

    Rows where ``skip`` is true get nulls and are not sent to the model. Every Spark action on the
    result calls the model again, so materialize it before use.
    """

    def generate_row(
        prompt: str | None, skipped: bool
    ) -> tuple[str | None, str | None, str | None]:
        if skipped:
            return None, None, None
        try:
            return (*retries.call(model.reply, prompt, max_tokens), None)
        except Exception as error:
            return None, None, format_row_error(error)

    def generate_batch(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        with ThreadPoolExecutor(model.concurrency) as pool:
            replies = list(
                (pool.map if model.concurrency > 1 else map)(generate_row, *values)
            )
        return pa.array(
            replies, pa.struct([(name, pa.string()) for name in _REPLY_COLUMNS])
        )

    reply_schema = ", ".join(f"{name} string" for name in _REPLY_COLUMNS)
    skip = lit(False) if skip is None else skip
    with_replies = prompts.withColumn(
        "_reply", apply_to_slices(generate_batch, reply_schema, "prompt", skip)
    )
    return with_replies.select(*prompts.drop("prompt").columns, "_reply.*")


def _parse_json_body() -> Column:
    """Parse ``body`` into a one-element array if it is exactly one JSON object, else return null.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array with its own hash as a sentinel, which is parsed only if nothing trails the object.
    """
    wrapped_json = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    sentinel_matches = "try_variant_get(parsed, '$[1]', 'bigint') = xxhash64(body)"
    parsed = expr(f"filter(array({wrapped_json}), parsed -> {sentinel_matches})")
    return when(col("body").rlike(r"^\s*\{"), parsed)


def _get_typed_field(path: str, data_type: str = "STRING") -> Column:
    """Extract the value at ``path`` from the parsed body, or null if it is not a ``data_type``."""
    value = f"try_variant_get(_sound, '$[0].{path}')"
    return expr(
        f"if(schema_of_variant({value}) = '{data_type}', try_cast({value} AS {data_type}), NULL)"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with parsed fields, in a batch or streaming DataFrame.

    ``outcome`` is "no_response", "http_error", "bad_body", "no_content" or "ok", and only "ok" has
    an ``answer``. ``finish_reason``, ``error_code``, ``model``, ``prompt_tokens`` and
    ``completion_tokens`` are extracted from any body that is a single valid JSON object.
    """
    content = _get_typed_field("choices[0].message.content")
    outcome = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(isnull("_sound"), "bad_body")
        .when(content.isNull(), "no_content")
        .otherwise("ok")
    )
    fields = {
        "outcome": outcome,
        "answer": when(col("http_status") == 200, content),
        "finish_reason": _get_typed_field("choices[0].finish_reason"),
        "error_code": _get_typed_field("error.code"),
        "model": _get_typed_field("model"),
        "prompt_tokens": _get_typed_field("usage.prompt_tokens", "BIGINT"),
        "completion_tokens": _get_typed_field("usage.completion_tokens", "BIGINT"),
    }
    # explode_outer ensures each body is parsed once, however many fields and filters reference it.
    with unless_set(
        responses.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = responses.withColumn("_sound", explode_outer(_parse_json_body()))
    return parsed.withColumns(fields).drop("http_status", "body", "_sound")


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that contain an answer."""
    return parse_responses(responses.filter(col("http_status") == 200)).dropna(
        subset="answer"
    )


def get_logged_answers(responses: DataFrame) -> DataFrame:
    """Return the ``answer`` from each question's latest successful ``attempt``."""
    answers = get_successful_responses(responses).select("qid", "attempt", "answer")
    return first_per_group(answers, ["qid"], [desc("attempt")])


def check_citations(answers: DataFrame, hits: DataFrame) -> DataFrame:
    """Replace each ``answer`` with ``n_cited``, ``n_unknown`` and a ``verdict``.

    The verdict is "uncited" if the answer has no citations, "unsupported" if it cites a label
    missing from the question's top ``hits``, and "supported" otherwise.
    """
    retrieved_labels = hits.groupBy("qid").agg(
        collect_set(source_label()).alias("offered")
    )
    citations = answers.withColumn("cited", cited_labels("answer")).join(
        retrieved_labels, "qid", "left"
    )
    unknown_labels = array_except("cited", coalesce("offered", array()))
    verdict = (
        when(col("n_cited") == 0, "uncited")
        .when(col("n_unknown") > 0, "unsupported")
        .otherwise("supported")
    )
    return citations.select(
        *answers.drop("answer").columns,
        size("cited").alias("n_cited"),
        size(unknown_labels).alias("n_unknown"),
    ).withColumn("verdict", verdict)
