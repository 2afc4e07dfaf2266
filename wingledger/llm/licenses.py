"""License detection: find license texts and notices in documents using the Dice coefficient of word bigrams.

A notice is a small part of a document, so passages are scored rather than whole texts. A passage is a run of bigrams
that occur in some template: a contiguous run, a run with short gaps, or the part of such a run within one line or
paragraph. A set of ``a`` bigrams can reach a coefficient ``t`` only against templates of ``a * t / (2 - t)`` to
``a * (2 - t) / t`` bigrams. Templates are sorted by size so that only this range is scored. No shuffle is required.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wingledger.llm.batches import find_with_prefilter, slice_batches
from wingledger.llm.license_templates import Template

Finding = tuple[str, float, int, int]

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
# Spelling variants that are used interchangeably in license texts.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
    "v": "version",
}
_MAX_GAP_WORDS = 8
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("license", pa.string()),
            ("dice", pa.float64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
        ]
    )
)


def scan(
    docs: DataFrame, templates: Sequence[Template], threshold: float = 0.8
) -> DataFrame:
    """Detect licenses in each row of ``docs``.

    The output columns are ``doc_id``, the ``license`` and ``dice`` of the longest finding, ``licenses`` and
    ``findings``. Each finding has a ``license``, a ``dice`` score of at least ``threshold``, and ``start`` and ``end``
    offsets in code points. Findings are sorted by position, and overlaps are resolved in favor of more shared
    bigrams. If several licenses tie, for example when a notice omits the version, they are joined with `` OR ``.

    Matching ignores case, punctuation, comment markers and line wrapping. A null or empty text has no findings, in
    which case ``license`` and ``dice`` are null. Texts are never truncated. Duplicate rows, null IDs and empty input
    are supported, and other columns are ignored.
    """
    matcher = LicenseMatcher(templates, threshold)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            yield pa.array(
                find_with_prefilter(texts, matcher.sign, matcher.find), _FINDINGS_TYPE
            )

    findings = F.col("findings")
    by_length = F.transform(
        findings,
        lambda f: F.struct(f["start"] - f["end"], f["start"], f.alias("finding")),
    )
    longest = F.array_min(by_length)["finding"]
    return docs.select("doc_id", find_licenses("text").alias("findings")).select(
        "doc_id",
        longest["license"].alias("license"),
        longest["dice"].alias("dice"),
        F.sort_array(F.array_distinct(findings["license"])).alias("licenses"),
        findings,
    )


def tokenize_and_normalize(text: str) -> list[str]:
    """Split ``text`` into lowercase words and version numbers, normalizing spelling variants."""
    return [
        _CANONICAL_SPELLINGS.get(word, word)
        for word in map(str.lower, _WORD.findall(text))
    ]


class LicenseMatcher:
    """Match text against template bigram sets sorted by size. Templates with fewer than two words are ignored."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be in (0, 1]")
        entries = (
            (frozenset(pairwise(tokenize_and_normalize(text))), name)
            for name, text in templates
        )
        self._templates = sorted(
            (entry for entry in entries if entry[0]), key=lambda entry: len(entry[0])
        )
        self._sizes = [len(bigrams) for bigrams, _ in self._templates]
        self._threshold = threshold
        self._size_ratio = threshold / (2 - threshold) - 1e-9
        self._known = frozenset().union(*(bigrams for bigrams, _ in self._templates))
        self._cues = frozenset().union(
            *(self._cues_of(bigrams) for bigrams, _ in self._templates)
        )
        keywords = {max(bigram, key=_estimate_rarity) for bigram in self._cues}
        keywords |= {
            variant
            for variant, word in _CANONICAL_SPELLINGS.items()
            if word in keywords
        }
        self.sign = f"(?i)(?:^|[^a-z])(?:{'|'.join(map(re.escape, sorted(keywords)))})(?:$|[^a-z])"

    def find(self, text: str) -> list[Finding]:
        """Return the non-overlapping license findings in ``text``, sorted by position."""
        bigrams = list(pairwise(tokenize_and_normalize(text)))
        if self._cues.isdisjoint(bigrams):
            return []
        spans = [match.span() for match in _WORD.finditer(text)]
        passages = set(self._passages(text, bigrams, spans))
        scored = (
            (self.best(set(bigrams[start:end])), start, end) for start, end in passages
        )
        ranked = sorted(
            (-match[2] * match[1], start, end, match)
            for match, start, end in scored
            if match
        )
        findings, covered = [], bytearray(len(bigrams))
        for _, start, end, (name, dice, _) in ranked:
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                findings.append((name, dice, spans[start][0], spans[end][1]))
        return sorted(findings, key=lambda finding: finding[2])

    def best(self, bigrams: set[tuple[str, str]]) -> tuple[str, float, int] | None:
        """Return the best match's license, Dice score and shared bigram count, or None if below the threshold."""
        size = len(bigrams)
        low = bisect_left(self._sizes, size * self._size_ratio)
        high = bisect_right(self._sizes, size / self._size_ratio)
        overlaps = (
            (len(bigrams & template), len(template), name)
            for template, name in self._templates[low:high]
        )
        scores = [
            (2 * overlap / (size + template_size), overlap, name)
            for overlap, template_size, name in overlaps
        ]
        dice, overlap, _ = max(scores, default=(0, 0, ""))
        if dice < self._threshold:
            return None
        return (
            " OR ".join(sorted({name for score, _, name in scores if score == dice})),
            dice,
            overlap,
        )

    def _cues_of(self, bigrams: frozenset) -> list[tuple[str, str]]:
        """Return enough of a template's rarest bigrams that any match must contain one (prefix filtering)."""
        max_missing = len(bigrams) - math.ceil(len(bigrams) * self._size_ratio)
        return sorted(
            bigrams,
            key=lambda bigram: (max(map(_estimate_rarity, bigram)), bigram),
            reverse=True,
        )[: max_missing + 1]

    def _passages(
        self, text: str, bigrams: list, spans: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int]]:
        match_positions = [
            i for i, bigram in enumerate(bigrams) if bigram in self._known
        ]
        for run in _split_into_runs(
            match_positions, lambda prev, curr: curr - prev > _MAX_GAP_WORDS + 2
        ):
            if self._cues.isdisjoint(bigrams[i] for i in run):
                continue
            candidates = [
                run,
                *_split_into_runs(run, lambda prev, curr: curr - prev > 1),
            ]
            for min_newlines in (1, 2):
                run_range = range(run[0], run[-1] + 1)
                boundaries = {
                    i
                    for i in run_range
                    if text.count("\n", spans[i][1], spans[i + 1][0]) >= min_newlines
                }
                positions = [i for i in run if i not in boundaries]
                candidates += _split_into_runs(
                    positions,
                    lambda prev, curr: not boundaries.isdisjoint(range(prev, curr)),
                )
            yield from ((candidate[0], candidate[-1] + 1) for candidate in candidates)


def _estimate_rarity(word: str) -> int:
    """Use word length as a proxy for rarity. Non-alphabetic tokens score 0."""
    return len(word) if word.isalpha() else 0


def _split_into_runs(
    positions: list[int], should_split: Callable[[int, int], bool]
) -> list[list[int]]:
    starts = [
        i
        for i, position in enumerate(positions)
        if i == 0 or should_split(positions[i - 1], position)
    ]
    return [positions[start:end] for start, end in pairwise([*starts, len(positions)])]
