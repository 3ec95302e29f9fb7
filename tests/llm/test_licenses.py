import random
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.jobs import license_findings
from ordermill.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from ordermill.llm.licenses import TemplateIndex, banded_smith_waterman, winnow
from ordermill.llm.words import Ragged, mix64, hash_ngrams
from tests.llm.support import TextGenerator, stored

INDEX = TemplateIndex(COMMON_TEMPLATES, 0.7)
MIT = COMMON_TEMPLATES[0].text.strip()


def scan_licenses(text, index=INDEX):
    (matches,) = index.matches(pa.array([text]))
    return [
        (match["license"], match["coverage"], text[match["start"] : match["end"]])
        for match in matches
    ]


def read_license_text(name):
    return (files("ordermill.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def test_each_template_matches_only_its_own_license():
    generator = TextGenerator(1)
    for template in COMMON_TEMPLATES:
        text = f"🚲 İé {generator.prose(30)}\n{template.text}\n{generator.prose(30)}"
        assert scan_licenses(text) == [
            (template.license, 1.0, template.text.strip("\n./"))
        ]


def test_detects_license_in_comments_after_long_text_and_with_edits():
    generator = TextGenerator(2)
    commented = MIT.upper().replace("\n", "\n * ")
    assert scan_licenses(f"{generator.prose(200_000)} /* {commented} */") == [
        ("MIT", 1.0, commented[:-1])
    ]

    words = MIT.split()
    edited = " ".join([*words[:20], *generator.words(6), *words[20:100], *words[110:]])
    ((name, coverage, span),) = scan_licenses(edited)
    assert (name, span) == ("MIT", edited[:-1])
    assert coverage == pytest.approx(1 - 10 / len(words), abs=0.002)
    assert scan_licenses(" ".join(words[:80])) == []


@pytest.mark.parametrize(
    "name",
    ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"],
)
def test_long_license_is_scored_on_its_terms_and_detected_without_title(name):
    full_text = read_license_text(name)
    assert scan_licenses(full_text) == [(name, 1.0, full_text.strip(" \n.!>"))]

    words = full_text.partition("END OF TERMS")[0].split()[20:]
    del words[-400:-350]
    ((detected_name, coverage, span),) = scan_licenses(" ".join(words))
    assert (
        detected_name == name
        and 0.7 < coverage < 1
        and len(span.split()) > 0.95 * len(words)
    )


def test_agpl_is_not_misclassified_as_gpl():
    # Synthetic text: the AGPL title followed by the terms it shares with the GPL (section 13 differs).
    title = "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"
    gpl = read_license_text("GPL-3.0")
    shared = (
        gpl[gpl.index("TERMS AND") : gpl.index("13. Use")]
        + gpl[gpl.index("14. Revised") : gpl.index("END OF")]
    )
    assert [name for name, *_ in scan_licenses(f"{title} {shared}")] == ["AGPL-3.0"]


def test_reports_multiple_and_repeated_notices():
    notices = [
        "Released under the MIT License",
        *["All rights reserved"] * 2,
        "licensed under CC BY 4.0",
    ]
    assert [span for *_, span in scan_licenses(". ".join(notices))] == notices
    assert len(scan_licenses("All rights reserved. " * 3000)) == 3000


@pytest.mark.parametrize(
    "text",
    [
        "",
        "Licensed under the Acme License, Version 2.0.",
        "Licensed under the Apache License, Version 1.1.",
        "She studied at MIT under the new licence and all her rights were reserved.",
        "Some people prefer the GNU General Public License, version 3.",
        TextGenerator(3).prose(5000),
    ],
    ids=range(6),
)
def test_reports_no_false_positives(text):
    assert scan_licenses(text) == []


def test_custom_templates():
    tied_index = TemplateIndex(
        [
            LicenseTemplate("B", "free for all to use"),
            LicenseTemplate("A", "free for all to use"),
        ],
        0.8,
    )
    assert scan_licenses("It is free for all to see", tied_index) == [
        ("A", 0.8, "free for all to")
    ]
    assert scan_licenses("anything at all", TemplateIndex([], 0.7)) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("X", "public domain")], 0.7)


def test_winnowing_selects_minimum_ngram_hash_per_window():
    words = Ragged.of_sizes(
        mix64(np.random.default_rng(1).integers(1, 5, 150, np.uint64)),
        [0, 3, 5, 60, 82],
    )
    expected = {
        (row_index, position)
        for row_index, ngram_hashes in enumerate(hash_ngrams(words, 2))
        for start in range(len(ngram_hashes) - 3)
        for position in range(start, start + 4)
        if ngram_hashes[position] == ngram_hashes[start : start + 4].min()
    }
    assert set(zip(*winnow(words, 2, 4)[1:])) == expected


def test_wide_band_matches_full_alignment_and_narrow_band_stays_in_bounds():
    rng = random.Random(1)
    for _ in range(200):
        left, right = rng.choices(range(4), k=12), rng.choices(range(4), k=15)
        scores = np.zeros((13, 16), int)
        for i, j in np.ndindex(12, 15):
            diagonal_score = scores[i, j] + (2 if left[i] == right[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        assert banded_smith_waterman(left, right, -15, 15).score == scores.max()
        assert all(
            left[i] == right[j] and 1 <= j - i <= 3
            for i, j in banded_smith_waterman(left, right, 1, 3).pairs
        )


def test_detects_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = {
        document["doc_id"]: [
            name for name, notice in notices.items() if notice in document["text"]
        ]
        for document in stored(sample_dir, "documents")
    }
    assert {
        row.doc_id: row.licenses
        for row in license_findings(spark, sample_dir).collect()
    } == expected
