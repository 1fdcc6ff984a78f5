"""Benchmark contamination detection, including items with changed numbers, names and units.

Items and documents are normalized to templates and split into token windows (n-grams), which are
joined on their hashes. Windows that match at the same offset form a passage. A passage counts only
if its placeholder slots are consistent: each name or number in the item must map to a single value
in the passage. The literal text is matched in the same way, because case changes affect which
tokens are detected as names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    arrays_zip,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    exists,
    expr,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.functions.arrow import to_lists
from citeloom.llm.kernels.arrays import window_hashes
from citeloom.llm.kernels.templates import Tokens, tokenize_with_placeholders
from citeloom.llm.selection import drop_ids, select_texts, select_text_variants
from citeloom.llm.tasks import Columns, map_text_blocks, to_signed_int64
from citeloom.operators.relational import first_per_group, lookup_join
from citeloom.sources.scratch import materialize, observe_metrics

_WINDOW_SCHEMA = (
    "doc_id bigint, variant int, templated boolean, key bigint, place int, n_tokens int, "
    "slots array<bigint>"
)
# Identifies one text variant of an item, in either literal or templated form.
_ITEM_VARIANT_KEY = ["item_id", "item_variant", "templated", "n_tokens"]
_MAX_BLOOM_FILTER_WORDS = 1 << 21
_MAX_ITEMS_PER_RARE_WINDOW = 8


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that determine whether a document contains a benchmark item.

    The matching passages must cover a ``min_coverage`` fraction of the item's tokens, or
    ``min_covered`` tokens, or ``min_run`` consecutive tokens that are not boilerplate shared by
    many items, such as an instruction. Within a passage, a ``min_consistency`` fraction of the
    item's slot values must each have a single replacement. Items shorter than ``window`` must match
    in full. Items shorter than ``min_item_tokens`` are inconclusive and are ignored.

    Placeholders alone would match any table of names and numbers, so the covered tokens must
    include at least ``window / 2`` literal words, or at least one if the whole item is covered.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_coverage: float = 0.5
    min_covered: int = 20
    min_consistency: float = 1.0
    min_run: int = 13

    def is_enough(self, n_covered: Column) -> Column:
        """Return whether covering ``n_covered`` of an item's ``n_tokens`` counts as a match."""
        return n_covered >= least(
            lit(self.min_covered), self.min_coverage * col("n_tokens")
        )


def _build_window_table(
    block: pa.RecordBatch,
    tokens: Tokens,
    width: int,
    full_text_only: bool,
    sift: Callable | None,
) -> pa.Table:
    keys = to_signed_int64(window_hashes(tokens.symbols, width))
    starts = np.arange(len(keys)) if sift is None else sift(keys)
    row_indices = np.searchsorted(tokens.offsets, starts, "right") - 1
    positions = starts - tokens.offsets[row_indices]
    lengths = np.diff(tokens.offsets)[row_indices]
    slots = to_signed_int64(tokens.slots)[starts[:, None] + np.arange(width)]
    in_bounds = positions + width <= lengths
    windows = {
        "doc_id": block["doc_id"].take(row_indices),
        "variant": block["variant"].take(row_indices),
        "key": keys[starts],
        "place": positions,
        "n_tokens": lengths,
        "slots": to_lists(slots),
    }
    return pa.table(windows).filter(
        in_bounds & (lengths == width) if full_text_only else in_bounds
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    min_sliding_width: int = 0,
    sift: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract the token windows whose keys pass the ``sift`` filter.

    Windows narrower than ``min_sliding_width`` are kept only if they span an entire text.
    """

    def extract_block_windows(block: pa.RecordBatch) -> Columns:
        tables = []
        for templated, tokens in zip(
            (False, True), tokenize_with_placeholders(block["text"])
        ):
            for width in widths:
                table = _build_window_table(
                    block, tokens, width, width < min_sliding_width, sift
                )
                tables.append(
                    table.append_column("templated", pa.repeat(templated, len(table)))
                )
        combined = pa.concat_tables(tables)
        return {name: combined[name].combine_chunks() for name in combined.column_names}

    return map_text_blocks(texts, extract_block_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(
    keys: DataFrame, n_keys: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of at most 16 MB that prunes nearly all corpus windows before the join.

    It has no false negatives. A very large benchmark only increases the false positive rate.
    """
    n_words = min(4 << n_keys.bit_length(), _MAX_BLOOM_FILTER_WORDS)
    shifts = (40, 46, 52, 58)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in shifts
    )
    word_masks = keys.groupBy(col("key").bitwiseAND(n_words - 1)).agg(
        bit_or(expr(mask_expr))
    )
    word_indices, masks = word_masks.toArrow().columns
    bitset = np.zeros(n_words, np.int64)
    bitset[word_indices.to_numpy()] = masks.to_numpy()
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(bitset)

    def probe_filter(keys: np.ndarray) -> np.ndarray:
        words = broadcast_bitset.value[keys & (n_words - 1)]
        candidates = np.flatnonzero(words != 0)
        for shift in shifts:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return probe_filter


def _collect_union(array_col: Column | str) -> Column:
    return array_distinct(flatten(collect_set(array_col)))


def _covered_tokens(start: Column, slots: Column) -> Column:
    """Aggregate an item's windows into the distinct token positions they cover."""
    return _collect_union(sequence(start, start + size(slots) - 1))


def _covered_literal_tokens(start: Column, slots: Column) -> Column:
    """Aggregate windows like ``_covered_tokens``, excluding placeholder positions."""
    positions = sequence(start, start + size(slots) - 1)
    return _collect_union(F.filter(positions, lambda pos: get(slots, pos - start) == 0))


def _has_consecutive_run(positions: Column, length: int) -> Column:
    """Return whether the sorted, distinct ``positions`` contain ``length`` consecutive values."""
    spans = transform(
        positions, lambda pos, i: get(positions, i + length - 1) - pos + 1
    )
    return array_contains(array_compact(spans), length)


def _flag_candidate_windows(
    item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Flag the windows that can generate candidate (document, item) pairs as ``lead``.

    The remaining windows only add coverage to existing candidates. They are boilerplate shared by
    many items, such as an instruction, that is too short to be a match on its own. This avoids
    pairing a document that contains the boilerplate with all of those items.
    """
    is_rare = (count_distinct("item_variant") <= _MAX_ITEMS_PER_RARE_WINDOW).alias(
        "rare"
    )
    flagged = lookup_join(
        item_windows,
        item_windows.groupBy("templated", "key").agg(is_rare),
        ["templated", "key"],
    )
    common_by_item = flagged.filter("NOT rare").groupBy(*_ITEM_VARIANT_KEY)
    n_covered = size(_covered_tokens(col("item_place"), col("item_slots")))
    common_coverage = common_by_item.agg(rule.is_enough(n_covered).alias("sufficient"))
    flagged = flagged.join(common_coverage, _ITEM_VARIANT_KEY, "left")
    return flagged.select(
        *item_windows.columns, "rare", expr("rare OR sufficient").alias("lead")
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_texts = select_text_variants(
        benchmark.select(col("item_id").alias("doc_id"), "text")
    ).distinct()
    item_windows = _extract_windows(
        item_texts, range(rule.min_item_tokens, rule.window + 1), rule.window
    )
    column_renames = {name: f"item_{name}" for name in ("variant", "place", "slots")}
    item_windows = item_windows.withColumnsRenamed(
        {"doc_id": "item_id", **column_renames}
    )
    item_windows, metrics = observe_metrics(
        _flag_candidate_windows(materialize(item_windows), rule),
        n_keys="count(*)",
        widths="collect_set(size(item_slots))",
    )
    item_windows = materialize(item_windows)

    bloom_filter = _build_bloom_filter(item_windows, metrics.get["n_keys"])
    doc_windows = _extract_windows(
        select_text_variants(docs),
        metrics.get["widths"] or [rule.window],
        sift=bloom_filter,
    )
    doc_windows = materialize(doc_windows.drop("n_tokens"))
    lead_matches = doc_windows.join(item_windows.filter("lead"), ["templated", "key"])

    doc_key = struct("doc_id", "variant").alias("holder")
    candidate_pairs = lead_matches.select(doc_key, *_ITEM_VARIANT_KEY).distinct()
    non_lead_windows = lookup_join(
        candidate_pairs, item_windows.filter("NOT lead"), _ITEM_VARIANT_KEY
    )
    non_lead_matches = doc_windows.select("*", doc_key).join(
        non_lead_windows, ["holder", "templated", "key"]
    )
    return lead_matches.union(non_lead_matches.select(*lead_matches.columns))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Pair each document (``doc_id``, ``text``) with the items (``item_id``, ``text``) it contains.

    ``coverage`` is the fraction of the item's tokens that matched. ``reparameterised`` is true if
    more tokens matched with substituted slot values than verbatim. Matching ignores case and
    punctuation. Only windows that pass a Bloom filter are emitted by the corpus scan.

    Null and empty texts never match. Texts that share a ``doc_id`` (including null) or an
    ``item_id`` are matched separately, and the best match is kept for the id. A null ``item_id`` is
    replaced with a hash of the item's text. Other columns are ignored. The result is empty if
    either input is empty.
    """
    items = benchmark.select(
        coalesce("item_id", xxhash64("text")).alias("item_id"), "text"
    )
    slot_pairs = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] != 0
    )
    id_cols = ["doc_id", "item_id"]
    variant_cols = ["doc_id", "variant", *_ITEM_VARIANT_KEY]
    rare_window_start = when(col("rare"), col("item_place"))
    passages = (
        _find_matching_windows(docs, items, rule)
        .groupBy(*variant_cols, col("place") - col("item_place"))
        .agg(
            _covered_tokens(col("item_place"), col("item_slots")).alias("covered"),
            _covered_literal_tokens(col("item_place"), col("item_slots")).alias(
                "words"
            ),
            sort_array(_covered_tokens(rare_window_start, col("item_slots"))).alias(
                "distinctive"
            ),
            _collect_union(slot_pairs).alias("fillings"),
        )
    )

    values = col("fillings.item_slots")
    n_others = size(values) - 1
    consistent_values = F.filter(
        values, lambda value: size(array_remove(values, value)) == n_others
    )
    is_consistent = size(consistent_values) >= rule.min_consistency * size(
        array_distinct(values)
    )
    has_substitution = exists(
        "fillings", lambda pair: pair["item_slots"] != pair["slots"]
    )
    min_words = when(col("n_covered") == col("n_tokens"), 1).otherwise(rule.window / 2)
    matches = (
        passages.filter(is_consistent)
        .groupBy(*variant_cols)
        .agg(
            size(_collect_union("covered")).alias("n_covered"),
            size(_collect_union("words")).alias("n_words"),
            bool_or(_has_consecutive_run(col("distinctive"), rule.min_run)).alias(
                "has_run"
            ),
            bool_or(has_substitution).alias("reparameterised"),
        )
        .filter(rule.is_enough(col("n_covered")) | col("has_run"))
        .filter(col("n_words") >= min_words)
        .select(*id_cols, expr("n_covered / n_tokens AS coverage"), "reparameterised")
    )
    return first_per_group(matches, id_cols, [desc("coverage"), "reparameterised"])


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and its best match (null if none).

    ``n_items`` is the number of matched items. Coverage ties are broken by the lowest ``item_id``.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("lack"), "item_id", "reparameterised")
    )
    doc_matches = (
        find_contamination(docs, benchmark, rule)
        .groupBy(col("doc_id").alias("holder"))
        .agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    doc_ids = select_texts(docs).select("doc_id").distinct()
    return doc_ids.join(
        doc_matches, col("doc_id").eqNullSafe(col("holder")), "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        (-col("best.lack")).alias("coverage"),
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item, preserving the input columns."""
    return drop_ids(docs, find_contamination(docs, benchmark, rule).select("doc_id"))
