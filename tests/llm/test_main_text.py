"""Tests for main-text extraction and its min-cut solver. Pages are synthetic, and many are deliberately malformed."""

import random
from dataclasses import replace
from itertools import product

import pytest

from tests.llm.texts import generate_text, with_conflicting_columns, words
from tests.rows import count_rows, frame
from wingledger.llm import main_text
from wingledger.llm.corpus import SCHEMAS
from wingledger.llm.main_text import BlockModel, extract_page_text
from wingledger.llm.min_cut import find_source_partition

ONE, TWO, OTHER = (f"{generate_text(seed, 40)}." for seed in range(3))
FURNITURE = {
    "menu": '<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav>',
    "header": f"<header><p>{OTHER}</p></header>",
    "footer": f"<footer>&copy; {OTHER}</footer>",
    "sidebar": f'<div id="rightSidebar"><article><p>{OTHER}</p></article></div>',
    "notice": f'<div class="cookie-notice">{OTHER}<button>Accept</button></div>',
    "advert": f'<!-- <p>{OTHER}</p> --><div class="ad">{OTHER}</div>',
    "form": f"<form><p>{OTHER}</p><label>Mail <input></label><select><option>A</select></form>",
    "script": f'<script>var t = "</p><p>{OTHER}";</script><style>p {{ margin: 0 }}</style>',
    "comments": f'<section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section>',
    "hidden": f'<p hidden>{OTHER}</p><div style="display: none">{OTHER}</div><noscript><p>{OTHER}</p></noscript>',
}
EDGE_CASE_PAGES = {
    None: "",
    "": "",
    "<": "",
    FURNITURE["menu"]: "",
    "<article>a&nbsp; &lt;b&gt;\n<i>c</i>d<br>&#233;<svg><g><text>icon</text></g></svg> &amp</article>": "a <b> cd é &",
    f"<![if x]><![bogus[ ]]></div></p><main><p><b>{ONE}<br><p>{TWO}": f"{ONE}\n\n{TWO}",
    f'<body class="has-sidebar"><form><div class="with-nav"><article>{ONE}</article></div></form>': ONE,
    f"<article><header><h1>T</h1><p>By Ila</p></header><table><tr><td>1<td>2</table>{ONE}": f"T\n\n1\n\n2\n\n{ONE}",
    f"<article>{'<div>' * 20_000}{ONE}": ONE,
    f"<article>{f'<p>{ONE}</p>' * 10_000}</article>": "\n\n".join([ONE] * 10_000),
}


def make_page(seed: int, semantic_tags: bool) -> tuple[str, str]:
    """Return a page's HTML, built with either semantic tags or plain ``div`` tags, and its expected article text."""
    rng = random.Random(seed)
    links = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in words(seed, 6))
    lengths = [rng.choice([3, 30, 60]) if n % 2 else 50 for n in range(7)]
    blocks = [
        generate_text(seed, 6),
        *(f"{generate_text(seed + n, length)}." for n, length in enumerate(lengths)),
    ]
    body = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}</p>" for block in blocks[1:])
    parts = {
        "nav": f"<ul>{links}</ul>",
        "article": body,
        "footer": f'© 2022 <a href="/">{generate_text(seed, 2)}</a>',
    }
    html = "".join(
        f"<{tag}>{part}</{tag}>" if semantic_tags else f"<div>{part}</div>"
        for tag, part in parts.items()
    )
    return html, "\n\n".join(blocks)


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, SCHEMAS["pages"], [dict(page_id=n, html=html) for n, html in rows])
    )


def test_min_cut_matches_brute_force_and_breaks_ties_by_smallest_partition():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-6, 6) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 4)) for _ in range(10)]

        def compute_cost(labels: tuple[bool, ...]) -> tuple[int, int]:
            unary_cost = sum(
                abs(score)
                for score, label in zip(scores, labels)
                if label != (score > 0)
            )
            return unary_cost + sum(
                weight for src, dst, weight in edges if labels[src] != labels[dst]
            ), sum(labels)

        assert tuple(find_source_partition(scores, edges)) == min(
            product([False, True], repeat=7), key=compute_cost
        )


@pytest.mark.parametrize("name", FURNITURE)
def test_removes_boilerplate_around_and_inside_article(name):
    boilerplate = FURNITURE[name]
    html = f"<title>T</title>{boilerplate}<article><h1>Head</h1><p>{ONE}</p>{boilerplate}<p>Yes.</p><p>{TWO}</p></article>{boilerplate}"
    assert extract_page_text(html) == f"Head\n\n{ONE}\n\nYes.\n\n{TWO}"


def test_smoothing_keeps_short_line_rejected_by_classifier():
    html = f"<div><p>{ONE}</p><p>so</p><p>{TWO}</p></div>"
    assert extract_page_text(html) == f"{ONE}\n\nso\n\n{TWO}"
    assert (
        extract_page_text(html, BlockModel(neighbours=0, siblings=0))
        == f"{ONE}\n\n{TWO}"
    )


def test_text_features_override_markup_for_unlabeled_link_list_in_article():
    links = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in words(0, 4))
    html = f'<article><p>{ONE}</p><p><a href="/">Source</a></p><p>{TWO}</p><ul>{links}</ul><p>{OTHER}</p></article>'
    assert extract_page_text(html) == f"{ONE}\n\nSource\n\n{TWO}\n\n{OTHER}"


def test_smoothing_overrides_markup_for_long_paragraph_in_article():
    long_text = f"{generate_text(3, 150)}."
    html = f'<article><p>{ONE}</p><p class="side-effects">{long_text}</p><p>{TWO}</p></article><footer>{long_text}</footer>'
    assert extract_page_text(html) == f"{ONE}\n\n{long_text}\n\n{TWO}"
    assert (
        extract_page_text(html, BlockModel(neighbours=0, siblings=0))
        == f"{ONE}\n\n{TWO}"
    )


def test_keeps_article_in_ambiguous_wrapper_unless_page_has_another_article():
    article = f"<article><header><h1>Head</h1></header><p>{ONE}</p></article>"
    assert (
        extract_page_text(
            f'<div class="content-sidebar-wrap">{article}{FURNITURE["sidebar"]}</div>'
        )
        == f"Head\n\n{ONE}"
    )
    assert (
        extract_page_text(
            f'{article}<div class="sidebar-content"><article>{OTHER}</article></div>'
        )
        == f"Head\n\n{ONE}"
    )


def test_classifier_trained_from_scratch_on_semantic_html_generalizes_to_plain_divs(
    spark,
):
    untrained_model = replace(BlockModel(), weights=(0.0,) * 5)
    model = main_text.fit_block_model(
        pages(spark, ((n, make_page(n, True)[0]) for n in range(90))),
        60,
        untrained_model,
    )
    held_out = [make_page(seed, False) for seed in range(1_000, 1_100)]
    assert (
        sum(extract_page_text(html, model) == article for html, article in held_out)
        >= 95
    )
    assert not any(extract_page_text(html, untrained_model) for html, _ in held_out)


def test_handles_edge_case_malformed_nested_long_and_duplicate_pages(spark):
    rows = [(None, html) for html in EDGE_CASE_PAGES] + [(1, ONE)] * 2
    text_counts = count_rows(main_text.extract(pages(spark, rows)), "text")
    assert sorted(text_counts.elements()) == sorted(
        [*EDGE_CASE_PAGES.values(), ONE, ONE]
    )


def test_empty_input_returns_no_rows_and_initial_model(spark):
    assert main_text.extract(pages(spark, [])).collect() == []
    assert main_text.fit_block_model(pages(spark, [])) == BlockModel()
