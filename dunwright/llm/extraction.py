"""Extract the main text of web pages by scoring their blocks with boosted trees.

The model predicts the log-odds that each block, including containers, holds main text. Blocks are then selected
jointly to maximise the total score, subject to no block being kept inside a dropped container.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dunwright.llm import dom
from dunwright.llm.arrays import lengths_to_offsets, flatten_lists
from dunwright.llm.boosting import BoostedTrees, fit_trees
from dunwright.llm.dom import Blocks
from dunwright.llm.frames import bounded_sample, hash_uniform
from dunwright.llm.layouts import composed_page
from dunwright.llm.tasks import Columns, chunks, map_rows, map_partitions, sanitize_text
from dunwright.session import materialize

SYNTHETIC_PAGE_COUNT = 1000
TREES, DEPTH = 40, 6

# Monotonic constraints: with -1, a higher value never raises a block's score; with 1, it never lowers it.
FEATURES = {
    # Features of the block's own tag and attribute tokens.
    "is_furniture": -1,
    "is_content": 1,
    "is_headline": 0,
    "is_heading": 0,
    "is_prose": 0,
    "is_list": 0,
    # Subtree features. "Clear" text is text outside both links and boilerplate.
    "chars": 0,
    "chars_per_block": 0,
    "link_density": -1,
    "share_of_clear_text": 1,
    "clear_density": 1,
    "holds_headline": 0,
    "holds_core": 1,
    # Ancestor features.
    "depth": 0,
    "in_furniture": -1,
    "in_header": 0,
    "in_article": 1,
    "in_titled_article": 1,
    "in_main": 1,
    "in_content": 1,
    "depth_in_core": 0,
    "depth_in_story": 0,
    # Sibling and page position features.
    "siblings": 0,
    "share_of_siblings": 0,
    "siblings_link_density": 0,
    "siblings_chars_per_block": 0,
    "prose_siblings": 0,
    "after_headline": 0,
    "text_before": 0,
}


@dataclass(frozen=True)
class Extractor:
    """A main text extraction model trained by `fit_extractor`."""

    trees: BoostedTrees

    def main_text(self, html: Column | str) -> Column:
        """Return each full page's main text, one block per line in document order, with character references decoded.

        Whitespace within a block, including `<br>`, collapses to a single space. Null, empty and boilerplate-only
        pages produce an empty string.
        """

        def extract(pages: pa.Array) -> Columns:
            return {"text": self.extract(pages.to_pylist())}

        return map_rows(extract, "text string", sanitize_text(html))["text"]

    def extract(self, pages: list[str]) -> list[str]:
        """Extract the main text from a batch of pages."""
        blocks = Blocks(pages)
        has_text = blocks.chars > 0
        selected = has_text & choose_blocks(
            blocks.parent, has_text, self.trees.log_odds(extract_features(blocks))
        )
        spans = map(slice, blocks.roots, blocks.end[blocks.roots])
        return [
            "\n".join(compress(blocks.texts[span], selected[span])) for span in spans
        ]


def choose_blocks(
    parent: np.ndarray, has_text: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Return the most likely selection mask in which a node is selected if and only if text in its subtree is.

    Parents must precede their children. A bottom-up pass computes each subtree's gain if its root is selected,
    and a top-down pass recovers the selection.
    """
    parents, gain = parent.tolist(), log_odds.tolist()
    # A selected container needs at least one selected child, even if the best child has a negative gain.
    best_child = [-1] * len(parents)
    best_gain = np.where(has_text, 0.0, -np.inf).tolist()
    for node in reversed(range(len(parents))):
        gain[node] += min(best_gain[node], 0.0)
        if (parent_node := parents[node]) != node:
            gain[parent_node] += max(gain[node], 0.0)
            if gain[node] >= best_gain[parent_node]:
                best_child[parent_node], best_gain[parent_node] = node, gain[node]

    selected = [True] * len(parents)
    for node, parent_node in enumerate(parents):
        selected[node] = selected[parent_node] and (
            gain[node] > 0 or best_child[parent_node] == node
        )
    return np.array(selected, bool)


def extract_features(blocks: Blocks) -> np.ndarray:
    """Build the feature matrix, with one row per node and columns in `FEATURES` order."""
    parent = blocks.parent
    root = blocks.root
    subtree_sums = blocks.subtree_sums
    in_boilerplate = _boilerplate_mask(blocks)
    own_clear_chars = (blocks.chars - blocks.link_chars) * ~in_boilerplate
    chars = subtree_sums(blocks.chars)
    link_chars = subtree_sums(blocks.link_chars)
    clear_chars = subtree_sums(own_clear_chars)
    chars_per_block = _safe_ratio(chars, subtree_sums(blocks.chars > 0))
    link_density = _safe_ratio(link_chars, chars)
    is_headline = (blocks.cues & dom.HEADLINE != 0) & ~in_boilerplate
    headlines_before = lengths_to_offsets(is_headline)[1:]
    chars_before = lengths_to_offsets(blocks.chars)[:-1]

    # The core is the node whose direct children have the most clear text, within an article with a headline if any.
    # The story is the deepest block that contains both the core and a headline.
    is_titled_article = (blocks.cues & dom.ARTICLE != 0) & (
        subtree_sums(is_headline) > 0
    )
    is_core_candidate = _subtree_mask(blocks, is_titled_article) | (
        subtree_sums(is_titled_article)[root] == 0
    )
    core = _argmax_per_page(
        blocks, np.bincount(parent, own_clear_chars, len(blocks)) * is_core_candidate
    )
    contains_core = _in_subtree(blocks, core, np.arange(len(blocks))) & (
        clear_chars > 0
    )
    story = _argmax_per_page(
        blocks, (contains_core & (subtree_sums(is_headline) > 0)) * blocks.depth
    )

    def has_cue(cue: int) -> np.ndarray:
        return blocks.cues & cue != 0

    def encode_containment(mask: np.ndarray) -> np.ndarray:
        """Return 1 for matches and their ancestors or descendants, else -1; 0 if no match on the page has clear text."""
        contains_match = subtree_sums(mask & (clear_chars > 0)) > 0
        return (
            np.where(contains_match | _subtree_mask(blocks, mask), 1, -1)
            * contains_match[root]
        )

    features = {
        "is_furniture": has_cue(dom.BOILERPLATE),
        "is_content": has_cue(dom.ARTICLE | dom.MAIN | dom.CONTENT_NAME),
        "is_headline": has_cue(dom.HEADLINE),
        "is_heading": has_cue(dom.HEADING),
        "is_prose": has_cue(dom.PROSE),
        "is_list": has_cue(dom.LIST),
        "chars": chars,
        "chars_per_block": chars_per_block,
        "link_density": link_density,
        "share_of_clear_text": _safe_ratio(clear_chars, clear_chars[root]),
        "clear_density": _safe_ratio(clear_chars, chars),
        "holds_headline": subtree_sums(is_headline) > 0,
        "holds_core": contains_core,
        "depth": blocks.depth,
        "in_furniture": in_boilerplate,
        "in_header": _subtree_mask(blocks, has_cue(dom.HEADER) & ~contains_core),
        "in_article": encode_containment(has_cue(dom.ARTICLE)),
        "in_titled_article": encode_containment(is_titled_article),
        "in_main": encode_containment(has_cue(dom.MAIN)),
        "in_content": encode_containment(has_cue(dom.CONTENT_NAME)),
        "depth_in_core": _depth_in_subtree(blocks, core),
        "depth_in_story": _depth_in_subtree(blocks, story),
        "siblings": np.bincount(parent, minlength=len(blocks))[parent],
        "share_of_siblings": _safe_ratio(chars, chars[parent]),
        "siblings_link_density": link_density[parent],
        "siblings_chars_per_block": chars_per_block[parent],
        "prose_siblings": np.bincount(parent, has_cue(dom.PROSE), len(blocks))[parent],
        "after_headline": headlines_before > headlines_before[root],
        "text_before": _safe_ratio(chars_before - chars_before[root], chars[root]),
    }
    return np.column_stack([features[name].astype(np.float32) for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _in_subtree(blocks: Blocks, nodes: np.ndarray, roots: np.ndarray) -> np.ndarray:
    return (roots <= nodes) & (nodes < blocks.end[roots])


def _depth_in_subtree(blocks: Blocks, roots: np.ndarray) -> np.ndarray:
    return np.where(
        _in_subtree(blocks, np.arange(len(blocks)), roots),
        blocks.depth - blocks.depth[roots],
        -1,
    )


def _subtree_mask(blocks: Blocks, mask: np.ndarray) -> np.ndarray:
    """Extend `mask` to include all descendants of the nodes it selects."""
    return np.maximum.accumulate(blocks.end * mask) > np.arange(len(blocks))


def _argmax_per_page(blocks: Blocks, values: np.ndarray) -> np.ndarray:
    """For each node, return the index of the first node on its page with the maximum value."""
    return np.lexsort((-values, blocks.root))[blocks.root]


def _boilerplate_mask(blocks: Blocks) -> np.ndarray:
    """Flag nodes in boilerplate. Name and form cues are ignored on wrappers with the headline and much of the page."""
    chars = blocks.subtree_sums(blocks.chars)
    headlines = blocks.subtree_sums(blocks.cues & dom.HEADLINE != 0)
    text_fraction = _safe_ratio(chars, chars[blocks.root])
    is_wrapper = np.where(
        headlines > 0,
        text_fraction > 0.2,
        (text_fraction == 1) & (blocks.cues & dom.FORM == 0),
    )
    return _subtree_mask(
        blocks,
        blocks.cues & np.where(is_wrapper, dom.FURNITURE_TAG, dom.BOILERPLATE) != 0,
    )


def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    sample_pages: int = 500,
    max_nodes: int = 8_000,
) -> Extractor:
    """Train an extractor on synthetic pages plus at most `max_nodes` blocks from about `sample_pages` of `pages`.

    A sampled page is labelled from its `data-main-text` attributes, falling back to its `<article>` or `<main>`
    with boilerplate excluded. Other pages are skipped. The synthetic pages yield a usable model even on empty input.
    """
    fraction = sample_pages / max(pages.count(), 1)
    sample = pages.select(sanitize_text(html_column).alias("html")).filter(
        hash_uniform("html") < fraction
    )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for html in (batch["html"] for batch in batches):
            for chunk in chunks(html):
                features, labels = _build_examples(Blocks(html[chunk].to_pylist()))
                yield {"features": list(features), "label": labels}

    examples = materialize(
        map_partitions(
            sample, label_batches, "features array<float>, label int"
        ).distinct(),
        "page-examples",
    )
    table = bounded_sample(examples, ["features"], max_nodes).toArrow()
    sampled_features = flatten_lists(table["features"].combine_chunks())[0].reshape(
        -1, len(FEATURES)
    )
    order = np.lexsort(sampled_features.T)
    synthetic_features, synthetic_labels = _build_synthetic_examples()
    features = np.vstack([synthetic_features, sampled_features[order]])
    labels = np.concatenate([synthetic_labels, table["label"].to_numpy()[order]])
    return Extractor(fit_trees(features, labels, list(FEATURES.values()), TREES, DEPTH))


@functools.cache
def _build_synthetic_examples() -> tuple[np.ndarray, np.ndarray]:
    return _build_examples(Blocks(map(composed_page, range(SYNTHETIC_PAGE_COUNT))))


def _build_examples(blocks: Blocks) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for nodes whose subtree contains text, skipping pages that cannot be labelled."""
    has_text = blocks.chars > 0
    outside_boilerplate = ~_boilerplate_mask(blocks)
    is_main = np.zeros(len(blocks), bool)
    for cue, allowed in (
        (dom.MARKED, True),
        (dom.ARTICLE, outside_boilerplate),
        (dom.MAIN, outside_boilerplate),
    ):
        unlabelled = blocks.subtree_sums(is_main)[blocks.root] == 0
        is_main |= unlabelled & has_text & allowed & (blocks.inherited & cue != 0)
    labels = blocks.subtree_sums(is_main) > 0
    # `data-main-text` on an empty element labels the page as having no main text.
    is_labelled = labels | (blocks.subtree_sums(blocks.cues & dom.MARKED) > 0)
    is_example = is_labelled[blocks.root] & (blocks.subtree_sums(has_text) > 0)
    return extract_features(blocks)[is_example], labels[is_example].astype(np.int32)
