"""Quality rules that reject texts that are too short, too repetitive, or unlike any language profile.

A text's character-class and common-word distributions are compared with each language profile by Jensen-Shannon
distance, which ranges from 0 (identical) to 1 (disjoint). The nearest profile is used, so a wrong or missing language
tag is not penalized. Texts tagged with a language that has no profile are exempt from the distance rules. Evaluation
uses only built-in expressions and requires no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wingledger.functions.binding import let
from wingledger.llm.words import (
    ASCII_WHITESPACE,
    split_on_whitespace,
    indexes,
    null_to_empty,
)
from wingledger.operators.frames import with_computed

# The classes are mutually exclusive. An extra final bin counts symbols and all other characters.
CHARACTER_CLASSES = {
    "blank": ASCII_WHITESPACE,
    "small or caseless letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}。，、",
    "exclamation": "!?¡¿",
}
_SYMBOLS = "#*$%&|<>"
# Listing these characters explicitly lets the regex engine match the class with a table lookup.
_SMALL_LATIN = "".join(char for char in map(chr, range(256)) if char.islower())
_NGRAM_SIZE = 3
_POSITION_BITS = 32
_PROFILES_TYPE = "array<struct<lang: string, characters: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character-class distribution and top words (verbatim), with relative frequencies in ``shares``."""

    lang: str
    characters: list[float]
    words: list[str]
    shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality rules.

    Short texts have noisy distributions. The character distance limit is therefore relaxed to tolerate
    ``stray_chars`` out-of-profile characters, such as a phone number or two, and ``max_word_distance`` applies only
    to texts with at least ``word_distance_from_words`` words. A text of any length fails if it exceeds both
    ``joint_distances``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    stray_chars: int = 60
    max_word_distance: float = 0.3
    word_distance_from_words: int = 200
    joint_distances: tuple[float, float] = (0.16, 0.32)


def fit_language_profiles(
    docs: DataFrame, common_words: int = 20, min_docs: int = 10
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value from all texts that contain words.

    Character frequencies are medians across documents, so they are robust to a minority of low-quality texts. Each
    language needs at least ``min_docs`` documents, regardless of corpus size. Rows with no language or no words are
    ignored, and empty input yields no profiles.
    """
    texts = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    char_freqs = _compute_median_char_frequencies(texts, min_docs)
    word_freqs = defaultdict(dict)
    for row in (
        _get_top_words(texts.filter(F.col("lang").isin(*char_freqs)), common_words)
        if char_freqs
        else []
    ):
        word_freqs[row.lang][row.word] = row.share
    return [
        LanguageProfile(
            lang, char_freqs[lang], [*word_freqs[lang]], [*word_freqs[lang].values()]
        )
        for lang in sorted(word_freqs)
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and a pass/fail result for each input row, even for duplicate or null IDs.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their total length
    - ``n_symbols``: occurrences of ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once
    - ``base_failed``: whether the text fails the length or repetition rule
    - ``kept``, ``reason``: whether the text passes and, if not, the first rule it fails
    - ``nearest_lang``, ``char_distance``, ``word_distance``: the nearest profile, with ties broken by name

    Null text is treated as empty: all counts are 0, distances are null, and the row fails. Only the length and
    repetition rules apply if ``profiles`` is empty or the optional ``lang`` column names a language with no profile.
    Texts are never truncated. Other columns are ignored.
    """
    df = docs.select(
        F.col("doc_id").alias("row"), "text", _is_comparable(docs, profiles)
    )
    return _apply_quality_rules(df, profiles, thresholds).withColumnRenamed(
        "row", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns regardless of their names."""
    df = docs.select(F.struct("*").alias("row"), "text", _is_comparable(docs, profiles))
    return _apply_quality_rules(df, profiles, thresholds).filter("kept").select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the Jensen-Shannon distance between two probability arrays, each summing to 1."""

    def kl_term(prob: Column, prob_sum: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(2 * prob / prob_sum)).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, p + q) + kl_term(q, p + q))
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _compute_median_char_frequencies(
    texts: DataFrame, min_docs: int
) -> dict[str, list[float]]:
    text = F.col("text")
    freqs_df = with_computed(
        texts.filter(text.rlike(f"[^{ASCII_WHITESPACE}]")),
        "shares",
        _normalize_counts(_count_characters(text)["classes"]),
    )
    # Rounding to thousandths limits an exact median to 1,001 counters per language, regardless of row count.
    medians = [
        F.median(F.rint(F.col("shares")[index] * 1000))
        for index in range(len(CHARACTER_CLASSES) + 1)
    ]
    lang_stats = freqs_df.groupBy("lang").agg(
        F.count("*").alias("docs"), F.array(medians).alias("medians")
    )
    rows = (
        row
        for row in lang_stats.filter(F.col("docs") >= min_docs).collect()
        if any(row.medians)
    )
    return {
        row.lang: [median / sum(row.medians) for median in row.medians] for row in rows
    }


def _get_top_words(texts: DataFrame, top_n: int) -> list[Row]:
    """Return the ``top_n`` most frequent words per language as rows with ``lang``, ``word`` and ``share``.

    An empty-string sentinel holds each language's total word count, so it always ranks first.
    """
    tokenized = with_computed(texts, "words", split_on_whitespace("text"))
    exploded = tokenized.select(
        "lang",
        F.size("words").alias("all"),
        F.explode(F.array_append("words", "")).alias("word"),
    )
    weight = F.when(F.col("word") == "", F.col("all")).otherwise(1)
    counts = exploded.groupBy("lang", "word").agg(F.sum(weight).alias("n"))
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top_words = counts.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n + 1
    )
    freqs_df = top_words.withColumn(
        "share", F.try_divide("n", F.first("n").over(rank_window))
    )
    return sorted(
        freqs_df.filter(F.col("rank") > 1).collect(), key=lambda row: row.rank
    )


def _is_comparable(docs: DataFrame, profiles: Sequence[LanguageProfile]) -> Column:
    """Check whether the distance rules apply to a row, i.e. its language has a profile or is unspecified."""
    lang = F.col("lang") if "lang" in map(str.lower, docs.columns) else F.lit(None)
    return (lang.isNull() | lang.isin([profile.lang for profile in profiles])).alias(
        "comparable"
    )


def _add_metrics(df: DataFrame, profiles: Sequence[LanguageProfile]) -> DataFrame:
    """Add a ``counts`` struct and a ``nearest`` struct holding the nearest profile and its distances."""
    text = F.col("text")
    words = F.col("words")
    char_counts = F.col("characters")
    df = with_computed(
        df.withColumn("text", null_to_empty(text)), "words", split_on_whitespace(text)
    )
    df = with_computed(
        with_computed(df, "windows", _build_sorted_ngram_keys(words)),
        "characters",
        _count_characters(text),
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": char_counts["all"] - char_counts["classes"][0],
        "n_symbols": char_counts["symbols"],
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
    }
    histograms = F.struct(
        _normalize_counts(char_counts["classes"]).alias("characters"),
        _compute_word_frequencies(
            words, {word for profile in profiles for word in profile.words}
        ).alias("words"),
    )
    metrics = F.struct(
        F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        ).alias("counts"),
        F.when(
            F.size(words) > 0,
            let(histograms, lambda hists: _find_nearest_profile(hists, profiles)),
        ).alias("nearest"),
    )
    return df.select(
        "row",
        "comparable",
        char_counts["all"].alias("length"),
        F.inline(F.array(metrics)),
    )


def _apply_quality_rules(
    df: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    n_words = F.col("counts.n_words")
    char_distance = F.col("nearest.char_distance")
    word_distance = F.col("nearest.word_distance")
    is_short = n_words < thresholds.min_words
    is_repetitive = (
        100 * F.col("counts.n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    # A small fraction of out-of-profile characters increases the squared distance by half that fraction.
    tolerance = F.try_divide(F.lit(thresholds.stray_chars / 2), F.col("length"))
    is_char_outlier = char_distance > F.sqrt(
        thresholds.max_char_distance**2 + tolerance
    )
    is_word_outlier = (n_words >= thresholds.word_distance_from_words) & (
        word_distance > thresholds.max_word_distance
    )
    reason = (
        F.when(is_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(~F.col("comparable"), None)
        .when(is_char_outlier, "unusual_characters")
        .when(is_word_outlier, "unusual_words")
        .when(
            (char_distance > thresholds.joint_distances[0])
            & (word_distance > thresholds.joint_distances[1]),
            "unusual_mix",
        )
    )
    result_cols = (
        (is_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    nearest_cols = "nearest.nearest_lang", char_distance, word_distance
    return _add_metrics(df, profiles).select(
        "row", "counts.*", *result_cols, *nearest_cols
    )


def _build_sorted_ngram_keys(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, sorted to group equal trigrams."""

    def build_keys(hashes: Column) -> Column:
        n_ngrams = F.greatest(F.size(hashes) - _NGRAM_SIZE + 1, F.lit(0))

        def mix_word_hashes(keys: Column, offset: int) -> Column:
            shift_bits = _POSITION_BITS + offset
            word_hashes = F.slice(hashes, offset + 1, n_ngrams)
            return F.zip_with(
                keys,
                word_hashes,
                lambda key, crc: key.bitwiseXOR(F.shiftleft(crc, shift_bits)),
            )

        return reduce(
            mix_word_hashes, range(_NGRAM_SIZE), indexes(n_ngrams).cast("array<bigint>")
        )

    return F.sort_array(
        let(
            F.transform(words.cast("array<binary>"), lambda word: F.crc32(word)),
            build_keys,
        )
    )


def _count_repeated_words(words: Column, ngram_keys: Column) -> Column:
    """Count words in repeated trigrams. Hash matches are verified against the text, so the count is exact."""
    position_mask = (1 << _POSITION_BITS) - 1

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, _NGRAM_SIZE)).alias("words"),
            start.alias("start"),
        )

    candidates = _find_adjacent_matches(
        ngram_keys, lambda a, b: a.bitwiseOR(position_mask) >= b, lambda key: key
    )
    starts = let(
        F.sort_array(F.transform(candidates, resolve_ngram)),
        lambda ngrams: _find_adjacent_matches(
            ngrams, lambda a, b: a["words"] == b["words"], itemgetter("start")
        ),
    )
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_adjacent_matches(
    items: Column,
    is_match: Callable[[Column, Column], Column],
    key_fn: Callable[[Column], Column],
) -> Column:
    """Return the distinct ``key_fn`` values of items that match an adjacent item according to ``is_match``."""
    next_items = F.slice(items, 2, F.size(items))
    pairs = F.zip_with(
        items,
        next_items,
        lambda a, b: F.when(is_match(a, b), F.array(key_fn(a), key_fn(b))),
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def _count_characters(text: Column) -> Column:
    """Return a struct of character counts: the total (``all``), per class (``classes``), and ``symbols``.

    A first pass strips spaces and lowercase Latin letters, so the per-class regexes scan only the short remainder.
    """

    def build_counts(first_pass: Column) -> Column:
        def count_remaining(char_class: str) -> Column:
            return F.length(
                F.regexp_replace(first_pass["rest"], f"[^{char_class}]+", "")
            )

        whitespace, lowercase, *others = map(
            count_remaining, CHARACTER_CLASSES.values()
        )
        stripped_letters = (
            first_pass["all"] - first_pass["spaces"] - F.length(first_pass["rest"])
        )
        counts = F.array(
            first_pass["spaces"] + whitespace, stripped_letters + lowercase, *others
        ).cast("array<double>")
        classes = let(
            counts, lambda arr: F.array_append(arr, first_pass["all"] - _array_sum(arr))
        )
        return F.struct(
            first_pass["all"].alias("all"),
            classes.alias("classes"),
            count_remaining(_SYMBOLS).alias("symbols"),
        )

    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    remainder = F.regexp_replace(text, f"[ {_SMALL_LATIN}]+", "")
    return let(
        F.struct(
            F.length(text).alias("all"),
            n_spaces.alias("spaces"),
            remainder.alias("rest"),
        ),
        build_counts,
    )


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda arr: let(
            _array_sum(arr), lambda total: F.transform(arr, lambda count: count / total)
        ),
    )


def _compute_word_frequencies(words: Column, vocabulary: set[str]) -> Column:
    """Map each ``vocabulary`` word that occurs in ``words`` to its relative frequency."""
    vocab_words = F.sort_array(
        F.filter(words, lambda word: word.isin(sorted(vocabulary)))
    )
    return F.transform_values(
        let(vocab_words, _count_run_lengths), lambda _, count: count / F.size(words)
    )


def _count_run_lengths(ordered: Column) -> Column:
    def build_entries(starts: Column) -> Column:
        ends = F.slice(F.array_append(starts, F.size(ordered)), 2, F.size(starts))
        return F.zip_with(
            starts, ends, lambda start, end: F.struct(ordered[start], end - start)
        )

    run_starts = F.filter(
        indexes(F.size(ordered)),
        lambda i: ~ordered[i].eqNullSafe(F.get(ordered, i - 1)),
    )
    return F.map_from_entries(let(run_starts, build_entries))


def _find_nearest_profile(
    histograms: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    def append_oov_bin(freqs: Column) -> Column:
        return let(
            freqs,
            lambda arr: F.concat(
                arr, F.array(F.greatest(1 - _array_sum(arr), F.lit(0.0)))
            ),
        )

    def score_profile(profile: Column) -> Column:
        word_freqs = F.transform(
            profile["words"],
            lambda word: F.coalesce(histograms["words"][word], F.lit(0.0)),
        )
        distance_pair = F.array(
            jensen_shannon_distance(histograms["characters"], profile["characters"]),
            jensen_shannon_distance(
                append_oov_bin(word_freqs), append_oov_bin(profile["shares"])
            ),
        )
        return let(
            distance_pair,
            lambda distances: build_score(profile["lang"], distances[0], distances[1]),
        )

    def build_score(
        lang: Column, char_distance: Column, word_distance: Column
    ) -> Column:
        distances = char_distance.alias("char_distance"), word_distance.alias(
            "word_distance"
        )
        return F.struct(
            (char_distance + word_distance).alias("both"),
            lang.alias("nearest_lang"),
            *distances,
        )

    profiles_col = F.from_json(
        F.lit(json.dumps([asdict(profile) for profile in profiles])), _PROFILES_TYPE
    )
    return F.array_min(F.transform(profiles_col, score_profile))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
