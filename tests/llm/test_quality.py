"""Tests for quality rules against a pure Python reference. Texts are synthetic, and some are deliberately corrupted."""

import math
import random
from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.rows import count_rows, index_by_key
from wingledger.llm import quality

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": "\n".join([generate_text(2, 30)] * 4),
    "unusual_characters": generate_text(3).upper(),
    "unusual_words": " ".join(word for word in words(4, 400) if len(word) == 6),
    "unusual_mix": " | ".join(word for word in words(5, 50) if len(word) == 6),
}


@pytest.fixture(scope="module")
def references(spark):
    english_df = documents(
        spark,
        [
            *(generate_text(seed, 300) for seed in range(30)),
            *LOW_QUALITY_TEXTS.values(),
            None,
            "",
        ],
    )
    german_df = documents(
        spark, (generate_text(seed, 300, "de") for seed in range(30)), lang="de"
    )
    rare_lang_df, untagged_df = documents(spark, ["### ***"] * 9, lang="xx"), documents(
        spark, ["### ***"] * 20, lang=None
    )
    return quality.fit_language_profiles(
        english_df.union(german_df).union(rare_lang_df).union(untagged_df),
        common_words=10,
    )


def measures(text: str | None) -> tuple:
    tokens = split_on_whitespace(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_reference_on_edge_case_random_boundary_and_long_texts(
    spark, references
):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("ab é#|\n\n \t", k=rng.randrange(300))) for _ in range(150)
    ]
    half_repeated = (
        f"{generate_text(6, 25)} {generate_text(7, 50)} {generate_text(6, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *noise,
        half_repeated,
        generate_text(8, 150_000),
        "a " * 50_000,
    ]
    result_df = quality.evaluate_quality(documents(spark, texts), references)
    assert index_by_key(result_df, "doc_id", *result_df.columns[1:7]) == dict(
        enumerate(map(measures, texts))
    )
    assert measures(half_repeated)[4:] == (50, False)


def test_profiles_require_enough_documents_and_are_robust_to_outliers(references):
    assert [(profile.lang, profile.words[0]) for profile in references] == [
        ("de", "der"),
        ("en", "the"),
    ]
    assert references[1].characters[2:] == [0] * 5


def test_fits_profile_for_language_with_under_a_thousandth_of_rows(spark):
    english_df = (
        documents(spark, (generate_text(seed, 60) for seed in range(30)))
        .crossJoin(spark.range(500))
        .drop("id")
    )
    german_df = documents(
        spark,
        [
            *(generate_text(seed, 300, "de") for seed in range(10)),
            LOW_QUALITY_TEXTS["unusual_words"],
        ],
        lang="de",
    )
    profiles = quality.fit_language_profiles(
        english_df.union(german_df), common_words=10
    )
    assert [profile.lang for profile in profiles] == ["de", "en"]
    assert count_rows(quality.evaluate_quality(german_df, profiles), "reason") == {
        None: 10,
        "unusual_words": 1,
    }
    assert count_rows(
        quality.drop_low_quality(german_df, profiles), "doc_id"
    ) == dict.fromkeys(range(10), 1)


def test_language_without_profile_is_checked_for_length_and_repetition_only(
    spark, references
):
    english_profiles = [profile for profile in references if profile.lang == "en"]
    texts = [
        generate_text(101, 400, "de"),
        LOW_QUALITY_TEXTS["too_short"],
        LOW_QUALITY_TEXTS["repetitive"],
    ]
    german_df = documents(spark, texts, lang="de")
    assert index_by_key(
        quality.evaluate_quality(german_df, english_profiles), "doc_id", "reason"
    ) == {0: None, 1: "too_short", 2: "repetitive"}
    assert count_rows(
        quality.drop_low_quality(german_df, english_profiles), "doc_id"
    ) == {0: 1}
    for untagged_df in (documents(spark, texts, lang=None), german_df.drop("lang")):
        assert (
            index_by_key(
                quality.evaluate_quality(untagged_df, english_profiles),
                "doc_id",
                "reason",
            )[0]
            == "unusual_words"
        )


def test_reports_rejection_reasons_and_keeps_clean_text_regardless_of_language_tag(
    spark, references
):
    clean_texts = [
        generate_text(100, 50),
        generate_text(101, 400, "de"),
        f"{generate_text(102, 150)} {generate_text(103, 150, 'de')}",
    ]
    clean_texts.append(f"{generate_text(104, 55)} +1 (555) 010-0199 4111111111111111")
    result_df = quality.evaluate_quality(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), *clean_texts]), references
    )
    expected = [
        *((False, reason) for reason in LOW_QUALITY_TEXTS),
        *[(True, None)] * len(clean_texts),
    ]
    assert index_by_key(result_df, "doc_id", "kept", "reason") == dict(
        enumerate(expected)
    )


def test_uses_jensen_shannon_distance_and_breaks_ties_alphabetically(spark):
    def compute_js_distance(left: list[float], right: list[float]) -> float:
        pairs = [*zip(left, right), *zip(right, left)]
        return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    char_freqs = [0.2, 0.7, 0.05, 0.0, 0.05, 0.0, 0.0]
    tied_profiles = [
        quality.LanguageProfile(lang, char_freqs, ["a", "b"], [0.3, 0.2])
        for lang in ("yy", "xx")
    ]
    row = quality.evaluate_quality(
        documents(spark, ["a a\nЯя 7.! #"]), tied_profiles
    ).first()
    assert row.nearest_lang == "xx"
    assert row.char_distance == pytest.approx(
        compute_js_distance([n / 12 for n in (4, 3, 1, 1, 1, 1, 1)], char_freqs)
    )
    assert row.word_distance == pytest.approx(
        compute_js_distance([0.4, 0, 0.6], [0.3, 0.2, 0.5])
    )


def test_filter_preserves_duplicate_rows_null_ids_and_all_columns(spark, references):
    docs = with_conflicting_columns(
        documents(
            spark,
            [generate_text(1), generate_text(1), generate_text(2), None],
            [1, 1, None, 1],
            lang=None,
        )
    )
    filtered_df = quality.drop_low_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.collect()) == Counter(
        docs.filter("text IS NOT NULL").collect()
    )


def test_empty_input_yields_no_profiles_and_only_length_and_repetition_rules_apply(
    spark,
):
    assert quality.fit_language_profiles(documents(spark, [])) == []
    assert quality.evaluate_quality(documents(spark, []), []).isEmpty()
    assert count_rows(
        quality.evaluate_quality(documents(spark, LOW_QUALITY_TEXTS.values()), []),
        "kept",
    ) == {False: 2, True: 3}
