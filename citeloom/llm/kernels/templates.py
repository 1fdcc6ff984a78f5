"""Normalize texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citeloom.llm.kernels.arrays import HashIndex, hash_columns, run_offsets
from citeloom.llm.kernels.words import (
    LETTERS_OR_DIGITS,
    Words,
    replace_non_ascii_separators,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, units, and stop words that are never treated as names, even if capitalized.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen half"""
_UNIT_NAMES = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
mile acre milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre gallon cup
second minute hour day week month year dollar cent euro degree watt volt byte"""
_UNIT_FORMS = """inch inches foot feet percent yen mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec
min h hr hrs mph kph usd eur gbp kb mb gb kw kwh"""
_COMMON_WORDS = """a after all an and are as at be because before but by calculate can did do does
each every find for from given has have he her his how i if in is it its my no not now of on or she
since so some suppose that the their then there these they this to was we were what when where which
while who why will with you"""


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. Text ``t`` spans ``offsets[t]:offsets[t + 1]``.

    ``symbols`` holds each token's word hash or placeholder type. ``slots`` holds the hash of the
    value that a placeholder replaced, or 0 for a regular word.
    """

    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


@cache
def _build_lexicon() -> tuple[HashIndex, np.ndarray]:
    units = [unit + suffix for unit in _UNIT_NAMES.split() for suffix in ("", "s")]
    types = dict.fromkeys(_COMMON_WORDS.split(), WORD)
    types |= dict.fromkeys(_NUMBER_WORDS.split(), NUMBER)
    types |= dict.fromkeys(units + _UNIT_FORMS.split(), UNIT)
    index = HashIndex.of(Words.of(pa.array(list(types))).hashes)
    return index, np.array([*types.values(), NAME], np.uint8)


def _classify_tokens(cased: Words, lowercased: Words) -> np.ndarray:
    index, lexicon_types = _build_lexicon()
    types = lexicon_types[index.find(lowercased.hashes)]
    types[lowercased.data[lowercased.starts] - ord("0") < 10] = NUMBER
    follows_number = np.append(False, types == NUMBER)
    follows_number[lowercased.offsets] = False
    types[(types == UNIT) & ~follows_number[:-1]] = NAME
    types[(types == NAME) & (cased.hashes == lowercased.hashes)] = WORD
    return types


def tokenize_with_placeholders(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Tokenize texts into lowercase letter or digit runs, returning plain and template tokens.

    A number is a digit run or a number word, a unit is recognized only after a number, and a name
    is any other word that contains an uppercase letter and is not a stop word. Adjacent tokens of
    the same type, as in "New York" or "1,250.5", are merged into one placeholder.
    """
    texts = replace_non_ascii_separators(texts)
    cased = Words.of(texts, LETTERS_OR_DIGITS)
    lowercased = Words.of(pc.utf8_lower(texts), LETTERS_OR_DIGITS)
    types = _classify_tokens(cased, lowercased)

    entity_idx = np.flatnonzero(types)
    runs = run_offsets(
        entity_idx - np.arange(len(entity_idx)),
        types[entity_idx],
        lowercased.owners[entity_idx],
    )
    run_starts = entity_idx[runs[:-1]]
    positions = entity_idx - np.repeat(run_starts, np.diff(runs))
    symbols = lowercased.hashes.copy()
    slots = np.zeros(len(lowercased), np.uint64)
    symbols[run_starts] = types[run_starts]
    slots[run_starts] = np.add.reduceat(
        hash_columns(lowercased.hashes[entity_idx], positions), runs[:-1]
    )

    keep = types == WORD
    keep[run_starts] = True
    keep = np.flatnonzero(keep)
    template = Tokens(
        symbols[keep], slots[keep], np.searchsorted(keep, lowercased.offsets)
    )
    return Tokens(lowercased.hashes, np.zeros_like(slots), lowercased.offsets), template
