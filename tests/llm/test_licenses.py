"""Tests for license detection against brute-force containment over all templates."""

import random
import re

import pytest

from citeloom.llm import queries
from citeloom.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from citeloom.llm.licenses import LshSettings, scan_licenses
from tests.llm.corpora import make_documents_df, prose, read_rows
from tests.support.comparing import collect_sorted_rows


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def expected_license_matches(doc_id, text):
    doc_shingles = shingles(text)
    scores = [
        (t, len(doc_shingles & shingles(t.text)) / len(shingles(t.text)))
        for t in COMMON_TEMPLATES
    ]
    return {
        (doc_id, template.license, containment)
        for template, containment in scores
        if containment >= 0.8
        and containment == max(s for t, s in scores if t.family == template.family)
    }


def test_detected_licenses_match_brute_force(spark, corpus):
    expected = set().union(
        *(
            expected_license_matches(row["doc_id"], row["text"])
            for row in read_rows(corpus)
        )
    )
    matches_df = queries.stated_licenses(spark, corpus)
    assert collect_sorted_rows(
        matches_df, "doc_id", "license", "containment"
    ) == sorted(expected)


def test_detects_every_template_at_any_offset_and_with_one_word_changed(spark):
    rng, texts, offsets = random.Random(0), [], []
    for template in COMMON_TEMPLATES:
        for offset in (0, 1, 2, 3, 500):
            words = template.text.upper().split()
            if len(words) > 20 and offset % 2:
                words[rng.randrange(5, len(words))] = "changed"
            texts.append(
                f"{prose(0, offset)} {' # '.join(words)} {prose(1, offset % 3)}"
            )
            offsets.append((len(offsets), template.license, offset))

    matches = scan_licenses(make_documents_df(spark, texts)).collect()
    expected = {
        match for doc in enumerate(texts) for match in expected_license_matches(*doc)
    }
    assert {(row.doc_id, row.license, row.containment) for row in matches} == expected
    unedited_offsets = {entry for entry in offsets if entry[2] % 2 == 0}
    assert unedited_offsets <= {
        (row.doc_id, row.license, row.word_offset) for row in matches
    }


def test_same_family_matches_are_suppressed_only_when_notices_overlap(spark):
    notices = {
        template.license: template.text for template in reversed(COMMON_TEMPLATES)
    }
    # The copyright holder and the wording change are synthetic test data.
    bsd = notices["BSD-3-Clause"].replace("the copyright holder", "Acme")
    agpl = notices["AGPL-3.0"].replace("Affero General", "Affero Common")
    rows = [
        (0, f"{notices['BSD-2-Clause']} {prose(0, 500)} {bsd}"),
        (1, f"{notices['BSD-2-Clause']} {bsd}"),
        (2, f"{notices['GPL-3.0']} {agpl}"),
        (3, f"{agpl} {notices['GPL-3.0']}"),
        (4, notices["BSD-2-Clause"]),
        (4, bsd),
        (5, " ".join([notices["GPL-3.0"]] * 20)),
    ]
    matches_df = scan_licenses(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license", "word_offset") == [
        (0, "BSD-2-Clause", 0),
        (0, "BSD-3-Clause", 539),
        (1, "BSD-2-Clause", 0),
        (1, "BSD-3-Clause", 39),
        (2, "AGPL-3.0", 30),
        (2, "GPL-3.0", 0),
        (3, "AGPL-3.0", 0),
        (3, "GPL-3.0", 31),
        (4, "BSD-2-Clause", 0),
        (4, "BSD-3-Clause", 0),
        (5, "GPL-3.0", 0),
    ]


def test_ignores_scattered_shingles_and_deduplicates_repeated_notices(spark):
    notice = "one two three four five six"
    scattered = f" {prose(0, 99)} ".join(map(" ".join, sorted(shingles(notice))))
    rows = [
        (1, scattered),
        (2, f"{notice} {notice}"),
        (2, notice),
        (None, notice),
        (3, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    settings = LshSettings(rows_per_band=2)
    matches_df = scan_licenses(
        docs_df, [LicenseTemplate("own", "own", notice)], settings=settings
    )
    assert collect_sorted_rows(matches_df) == [
        (None, "own", "own", 1.0, 0),
        (2, "own", "own", 1.0, 0),
    ]


@pytest.mark.parametrize("settings", [LshSettings(), LshSettings(3, 16, 8, 2, 1e-6)])
def test_band_count_is_minimal_for_target_miss_probability(settings):
    miss_rate = 1 - settings.collision_probability(settings.least_similarity)
    assert (
        miss_rate <= settings.miss_probability < miss_rate ** (1 - 1 / settings.n_bands)
    )
