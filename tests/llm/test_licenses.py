"""Tests for license scanning, using notices embedded in synthetic documents."""

import random
import textwrap
from itertools import pairwise

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import count_rows, index_by_key
from wingledger.llm import licenses
from wingledger.llm.license_templates import read_templates, get_builtin_templates

TEMPLATES = get_builtin_templates()
FULL_LICENSE_TEXTS = dict(reversed(TEMPLATES))
NOTICE = "Released under the MIT License"

CASES = {
    f"{generate_text(1)}\n{NOTICE}.": ["MIT"],
    f"{generate_text(2)} of the RELEASED under the mit licence! {generate_text(3)}": [
        "MIT"
    ],
    "This work is licensed under the GNU General Public License,\nversion 3.": [
        "GPL-3.0"
    ],
    "This work is licensed under the GNU General Public License.": [
        "GPL-2.0 OR GPL-3.0"
    ],
    "Licensed under CC BY-NC-SA 4.0.\nLicensed under the Apache License, v2.0.": [
        "Apache-2.0",
        "CC-BY-NC-SA-4.0",
    ],
    textwrap.indent(
        textwrap.fill(replace_words(FULL_LICENSE_TEXTS["MIT"], 20, 90), 60), " * "
    )
    + "\nint main() {}": ["MIT"],
    f"Copyright Ila Voss.\nAll rights reserved.\n\n{FULL_LICENSE_TEXTS['BSD-3-Clause']}": [
        "All-Rights-Reserved",
        "BSD-3-Clause",
    ],
    FULL_LICENSE_TEXTS["BSD-2-Clause"].replace(
        "THE COPYRIGHT HOLDERS", "KESTREL INNS"
    ): ["BSD-2-Clause"],
    f"{FULL_LICENSE_TEXTS['ISC']}\n\n{FULL_LICENSE_TEXTS['MIT']}": ["ISC", "MIT"],
    f"{generate_text(4, 200_000)} All rights reserved": ["All-Rights-Reserved"],
    f"{NOTICE}.\n" * 2_000: ["MIT"],
    "She lost her driving license under the bridge, and all rights of way are reserved for the public.": [],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return index_by_key(
        licenses.scan(with_conflicting_columns(documents(spark, CASES)), TEMPLATES),
        "doc_id",
        "licenses",
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_regardless_of_position_and_formatting(scanned, case):
    assert scanned[case] == list(CASES.values())[case]


def test_every_template_matches_itself(spark):
    result_df = licenses.scan(
        documents(spark, (text for _, text in TEMPLATES)), TEMPLATES
    )
    assert index_by_key(result_df, "doc_id", "license", "dice") == {
        n: (name, 1.0) for n, (name, _) in enumerate(TEMPLATES)
    }


def test_size_bounds_do_not_prune_matching_templates():
    rng = random.Random(0)
    matcher = licenses.LicenseMatcher(TEMPLATES, 0.8)
    bigram_sets = [
        set(pairwise(licenses.tokenize_and_normalize(text))) for _, text in TEMPLATES
    ]
    for template in bigram_sets * 3:
        sampled_bigrams = rng.sample(
            sorted(template), round(len(template) * rng.uniform(0.6, 1))
        )
        passage = {
            *sampled_bigrams,
            *(("extra", str(n)) for n in range(rng.randrange(len(template) // 2 + 1))),
        }
        dice = max(
            2 * len(passage & candidate) / (len(passage) + len(candidate))
            for candidate in bigram_sets
        )
        best_match = matcher.best(passage)
        assert (best_match and best_match[1]) == (dice if dice >= 0.8 else None)


def test_reports_offsets_with_templates_loaded_from_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Zoë permits every use of this text.")
    docs = documents(
        spark, ["🛫 ZOË permits every use of this text!"] * 2, [None, None]
    )
    findings = [
        row.findings
        for row in licenses.scan(docs, read_templates(str(tmp_path))).collect()
    ]
    assert findings == [[("House-1.0", 1.0, 2, 36)]] * 2


def test_empty_documents_or_templates_return_no_findings(spark):
    assert licenses.scan(documents(spark, []), TEMPLATES).collect() == []
    assert count_rows(
        licenses.scan(documents(spark, [NOTICE]), []), "license", "dice"
    ) == {(None, None): 1}
