"""HTML extraction: separate the main text of web pages from boilerplate with a minimum cut.

Each block of a page is a graph node. A logistic classifier over its shape features, plus a prior from the enclosing
markup, gives the log-odds that it is content, which become its capacity to the source or the sink. Edges between
adjacent blocks and between DOM siblings penalize differing labels. As a result, a short line inside an article is
kept and a long sentence among menus is dropped. Labelling runs map-side, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingledger.llm.batches import slice_batches
from wingledger.llm.html_blocks import Block, Zone, extract_blocks
from wingledger.llm.min_cut import find_source_partition

_SENTENCE_ENDS = tuple('.!?:"”»。！？')
_CAPACITY_UNITS = 100
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class BlockModel:
    """Cost model for labelling blocks as content or boilerplate. All values are in log-odds.

    ``weights`` are the coefficients for ``compute_shape_features``; the score is clipped to +/- ``shape_limit``.
    The markup prior adds ``inside`` to blocks in the page's most specific content zone, ``outside`` to its other
    blocks, and ``furniture`` to boilerplate such as menus, adverts and comments. The penalty for differing labels
    is ``neighbours`` for consecutive blocks and ``siblings`` for consecutive children of one element.

    The prior can be overridden: the shape score alone can outweigh ``inside``, and together with both neighbours
    it can outweigh ``furniture``.
    """

    weights: tuple[float, ...] = (-1.0, 1.0, -4.0, 1.0, 1.5)
    shape_limit: float = 4.0
    inside: float = 3.0
    outside: float = -3.5
    furniture: float = -4.5
    neighbours: float = 0.4
    siblings: float = 2.0

    def leanings(self, blocks: Sequence[Block]) -> list[int]:
        """Return each block's terminal capacity: to the source if positive, otherwise to the sink."""
        content_zone = max((block.zone for block in blocks), default=Zone.UNMARKED)
        prior = {
            Zone.FURNITURE: self.furniture,
            Zone.FRAME: self.furniture,
            Zone.UNMARKED: 0.0,
        }
        if content_zone > Zone.UNMARKED:
            prior |= {
                Zone.UNMARKED: self.outside,
                Zone.MAIN: self.outside / 2,
                content_zone: self.inside,
            }
        limit = self.shape_limit
        scores = (
            max(
                -limit, min(limit, sumprod(self.weights, compute_shape_features(block)))
            )
            for block in blocks
        )
        return [
            round(_CAPACITY_UNITS * (score + prior[block.zone]))
            for block, score in zip(blocks, scores)
        ]

    def ties(self, blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
        """Yield the smoothness edges. Siblings are connected across intervening blocks, but only within a zone."""
        last_child = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, round(_CAPACITY_UNITS * self.neighbours)
            sibling_key = block.parent, block.zone
            if sibling_key in last_child:
                yield last_child[sibling_key], index, round(
                    _CAPACITY_UNITS * self.siblings
                )
            last_child[sibling_key] = index


def compute_shape_features(block: Block) -> tuple[float, ...]:
    """Return the intercept, log2 length relative to about 50 characters, link density, and sentence-end and heading flags."""
    log_length = min(max(len(block.text).bit_length() - 6, -1), 4)
    ends_sentence = block.text.endswith(_SENTENCE_ENDS)
    return (
        1.0,
        float(log_length),
        round(block.link_share, 1),
        float(ends_sentence),
        float(block.heading),
    )


def fit_block_model(
    pages: DataFrame, sample_size: int = 1_000, initial_model: BlockModel = BlockModel()
) -> BlockModel:
    """Fit the classifier on blocks marked up as article or boilerplate, for use on blocks without such markup.

    Trains on at most ``sample_size`` pages, sampled by a hash of their ID. The features have low cardinality, so
    Spark aggregates the blocks to fewer than a thousand counts. The weights are regularized towards those of
    ``initial_model``, which is returned unchanged unless the sample contains both classes.
    """

    @F.arrow_udf("array<array<double>>")
    def extract_training_rows(html: pa.Array) -> pa.Array:
        labels = {Zone.FURNITURE: 0.0, Zone.ARTICLE: 1.0}
        parsed = (extract_blocks(page or "") for page in html.to_pylist())
        rows = [
            [
                (labels[block.zone], *compute_shape_features(block))
                for block in blocks
                if block.zone in labels
            ]
            for blocks in parsed
        ]
        return pa.array(rows, pa.list_(pa.list_(pa.float64())))

    page_hash = F.xxhash64("page_id")
    max_hash = (
        pages.select(page_hash.alias("lot"))
        .orderBy("lot")
        .limit(sample_size)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = (
        pages.filter(page_hash <= F.lit(max_hash))
        .groupBy(page_hash)
        .agg(F.min("html").alias("html"))
    )
    row_counts = sorted(
        sample.select(F.explode(extract_training_rows("html")).alias("row"))
        .groupBy("row")
        .count()
        .collect()
    )
    if len({row[0] for row, _ in row_counts}) < 2:
        return initial_model
    rows, counts = (np.array(column) for column in zip(*row_counts))
    weights = _fit_logistic_regression(
        rows[:, 1:], rows[:, 0], counts / counts.sum(), np.array(initial_model.weights)
    )
    return replace(initial_model, weights=tuple(weights.round(3).tolist()))


def extract(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order
    with a blank line. The text is empty if the page is null, empty or has no content. Pages are parsed in full
    regardless of length, depth or malformed markup. A block that costs the same to keep or drop is dropped.
    Duplicate rows, null IDs or URLs, and empty input are allowed. Other columns are ignored.
    """

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in slice_batches(batches):
            yield pa.array(
                [extract_page_text(page or "", model) for page in html.to_pylist()],
                pa.string(),
            )

    return pages.select("page_id", "url", extract_main_text("html").alias("text"))


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    content_mask = find_source_partition(model.leanings(blocks), model.ties(blocks))
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit the weights with Newton steps, using an upper bound on the Hessian to avoid overshooting."""
    hessian_bound = (
        features.T * sample_weights @ features / 4
        + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights = prior
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + _PRIOR_STRENGTH * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights
