"""Detect license notices in documents using only built-in Spark functions.

Texts are split into overlapping windows of word shingles. MinHash LSH finds candidate templates for
each window. Candidates are verified by containment: the fraction of the template's shingles that
occur around that window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from citeloom.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from citeloom.llm.selection import select_text_variants

MAX_TEMPLATE_CHARACTERS = 500_000

_WORD = r"[\p{L}\p{N}]+"
_TEMPLATE_LIST_SCHEMA = (
    "array<struct<template int, license string, family string, text string>>"
)


@dataclass(frozen=True)
class LshSettings:
    """Shingling and windowing parameters, and the acceptable false negative rate.

    Each window contains ``window`` shingles. Windows start every ``stride`` shingles in a document
    and at every shingle in a template.
    """

    shingle_words: int = 3
    window: int = 6
    stride: int = 4
    rows_per_band: int = 1
    miss_probability: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap: choose 0 < stride < window")

    @property
    def least_similarity(self) -> float:
        """Lower bound on the best Jaccard similarity between a notice and a template window.

        Any run of ``window - stride + 1`` shingles fits within one document window. The bound holds
        if an edited notice retains such a run, or if a shorter template (even a single shingle)
        appears intact. An intact template of at least ``window + stride - 1`` shingles shares a
        full window with the document and is never missed.
        """
        run_length = self.window - self.stride + 1
        return min(1 / self.window, run_length / (2 * self.window - run_length))

    @property
    def n_bands(self) -> int:
        """Minimum number of bands that satisfies ``miss_probability`` at ``least_similarity``."""
        band_probability = self.least_similarity**self.rows_per_band
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-band_probability)
        )

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that windows with this Jaccard similarity collide in any band."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.n_bands


def _shingle_texts(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, the hashes of its lowercased word n-grams."""
    tokenized = df.withColumn("words", regexp_extract_all(lower("text"), lit(_WORD), 0))

    def hash_shingle(word: Column, index: Column) -> Column:
        return xxhash64(
            word, *(get("words", index + i) for i in range(1, shingle_words))
        )

    n_shingles = greatest(array_size("words") - shingle_words + 1, lit(0))
    shingles = transform(F.slice("words", 1, n_shingles), hash_shingle)
    return tokenized.withColumn("shingles", shingles).drop("text", "words")


def _explode_bands(
    shingled: DataFrame, stride: int, settings: LshSettings
) -> DataFrame:
    """Return one row per window and band, with the window offset (``place``) and band ``key``.

    Bands are rows rather than columns to keep the generated code small enough to compile.
    The exploded rows feed directly into a join and are never materialized.
    """
    last_index = array_size("shingles") - 1
    last_start = greatest(last_index - settings.window + stride, lit(0))
    starts = when(last_index >= 0, sequence(lit(0), last_start, lit(stride)))
    members = {
        f"member_{i}": get("shingles", least(col("place") + i, last_index))
        for i in range(settings.window)
    }
    windows = shingled.withColumn("place", explode(starts))
    windows = windows.select(
        "*", inline(array(struct(*members.values()))).alias(*members)
    )
    bands = windows.withColumn("band", explode(sequence(lit(1), lit(settings.n_bands))))
    seeds = (
        col("band") + row * settings.n_bands for row in range(settings.rows_per_band)
    )
    minhashes = (
        least(*(xxhash64(seed, member) for member in members)) for seed in seeds
    )
    return bands.select(*shingled.columns, "place", xxhash64(*minhashes).alias("key"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"pass 1 to {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    records = [
        {"template": index, **row._asdict()} for index, row in enumerate(templates)
    ]
    template_array = from_json(lit(json.dumps(records)), _TEMPLATE_LIST_SCHEMA)
    return spark.range(1, numPartitions=1).select(inline(template_array))


def _locate_notices(
    matches: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Return one row per notice in each span, with ``word_offset``, ``last_word`` and ``standing``.

    Adjacent notices from the same family share most of their shingles, so the span (``stretch``) is
    split into runs wherever the template position stops increasing. If no run reaches
    ``min_containment`` on its own, the span is kept whole and its ranking key (``standing``) sorts
    below that of any in-order notice.
    """

    def locate_shingle(shingle: Column, index: Column) -> Column:
        first = array_position("forwards", shingle)
        last = size("backwards") + 1 - array_position("backwards", shingle)
        return struct(index.alias("place"), first.alias("first"), last.alias("last"))

    def is_boundary(i: Column) -> Column:
        return coalesce(
            get("hits", i)["last"] <= get("hits", i - 1)["first"], lit(True)
        )

    def slice_run(boundary: Column, index: Column) -> Column:
        return F.slice("hits", boundary + 1, get("borders", index + 1) - boundary)

    def get_containment(run: Column) -> Column:
        return array_size(array_distinct(run["first"])) / size("shingles")

    run, in_order = col("run"), size("runs") > 0
    runs = (
        matches.withColumn(
            "hits",
            F.filter(transform("stretch", locate_shingle), lambda h: h["first"] > 0),
        )
        .withColumn("borders", F.filter(sequence(lit(0), size("hits")), is_boundary))
        .withColumn("runs", transform("borders", slice_run))
        .withColumn(
            "runs",
            F.filter("runs", lambda run: get_containment(run) >= min_containment),
        )
        .withColumn(
            "run", explode(when(in_order, col("runs")).otherwise(array("hits")))
        )
    )
    return runs.withColumns(
        {
            "word_offset": (col("start") + array_min(run["place"])).cast("bigint"),
            "last_word": col("start") + array_max(run["place"]) + shingle_words - 1,
            "standing": struct(in_order, get_containment(run)),
        }
    )


def _suppress_overlapping_notices(notices: DataFrame) -> DataFrame:
    """Drop notices that overlap a higher-ranked notice of the same family in the same text."""
    span_cols = ["word_offset", "last_word"]
    notice_cols = [
        "doc_id",
        "variant",
        "license",
        "family",
        "containment",
        "standing",
        *span_cols,
    ]
    words = notices.select(*notice_cols, explode(sequence(*span_cols)).alias("word"))
    best = F.max("standing").over(
        Window.partitionBy("doc_id", "variant", "family", "word")
    )
    with_best = (
        words.withColumn("best", best)
        .groupBy(*notice_cols)
        .agg(F.max("best").alias("best"))
    )
    return with_best.filter("standing = best")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_containment: float = 0.8,
    settings: LshSettings = LshSettings(),
) -> DataFrame:
    """Detect license notices anywhere in each ``text``, ignoring case and punctuation.

    Returns one row per ``doc_id`` and ``license``, with ``family``, ``containment`` and
    ``word_offset``. Containment is the exact fraction of a template's shingles found in a span
    about three times the template's length; the offset is the number of words before the notice.
    When notices of the same family overlap, only the most complete are kept (including ties), so
    that a notice for one version is not also reported as another. A license that appears several
    times is reported with its best match, with ties broken by the lowest offset.

    The templates are size-checked and broadcast. Only the spans around LSH collisions are shuffled,
    keyed by document, so a notice shared by most documents does not become a hot key.

    Documents with no match, a null text or a text shorter than one shingle produce no rows. Rows
    with the same ``doc_id``, including null, are treated as one document. Other columns are
    ignored.
    """
    template_shingles = _shingle_texts(
        _build_template_table(docs.sparkSession, templates), settings.shingle_words
    )
    band_keys = _explode_bands(template_shingles, 1, settings).select(
        "key", "template", size("shingles").alias("reach")
    )
    doc_shingles = _shingle_texts(select_text_variants(docs), settings.shingle_words)
    windows = _explode_bands(doc_shingles, settings.stride, settings)
    collisions = windows.join(broadcast(band_keys.distinct()), "key")

    offset = col("place")
    template_length = col("reach")
    start = greatest(offset - offset % template_length - template_length, lit(0))
    span = F.slice("shingles", start + 1, 3 * template_length + settings.window)
    candidate_spans = collisions.select(
        "doc_id", "variant", "template", start.alias("start"), span.alias("stretch")
    ).distinct()

    lookup = template_shingles.withColumns(
        {"forwards": col("shingles"), "backwards": reverse("shingles")}
    )
    lookup = lookup.withColumn("shingles", array_distinct("shingles"))
    containment = size(array_intersect("stretch", "shingles")) / size("shingles")
    matches = candidate_spans.join(broadcast(lookup), "template").withColumn(
        "containment", containment
    )
    verified = matches.filter(col("containment") >= min_containment)
    notices = _suppress_overlapping_notices(
        _locate_notices(verified, min_containment, settings.shingle_words)
    )
    return notices.groupBy("doc_id", "license", "family").agg(
        F.max("containment").alias("containment"),
        min_by("word_offset", struct(-col("containment"), "word_offset")).alias(
            "word_offset"
        ),
    )
