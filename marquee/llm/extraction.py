"""Main text of web pages, by gradient-boosted trees over the nodes of the page.

The trees judge each block and each run of text by its text density, links,
class names, depth and siblings, and those of the blocks around it.  Decoding is
hierarchical: main text can only stand in blocks that are all judged to hold
some, and the choice that fits all judgements best is taken, so a strong block
carries a doubtful paragraph and a comment section takes its prose with it.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.boosting import BoostedTrees, fit_trees
from marquee.llm.html_tree import Tree, node_features
from marquee.llm.textmodels import small_runs
from marquee.llm.training_pages import MAIN, training_page


@lru_cache(4)
def train_extractor(pages: int = 1500, seed: int = 3) -> BoostedTrees:
    """Fit the trees to made-up pages of many layouts, whose main text is known.
    A block is to be kept if any main text stands in it."""
    rng = random.Random(seed)
    trees, labels = [Tree(training_page(rng)) for _ in range(pages)], []
    for tree in trees:
        kept = [MAIN in text if text else False for text in tree.texts]
        for i in range(len(kept) - 1, 0, -1):
            kept[tree.parents[i]] |= kept[i]
        labels += kept
    return fit_trees(node_features(trees), np.array(labels, float))


def decode(tree: Tree, odds: list[float]) -> list[str]:
    """The text runs to keep, in page order.

    Of all choices in which a kept node's parent is kept as well, the one with
    the largest sum of log-odds.
    """
    best = list(odds)
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[tree.parents[i]] += best[i]
    kept = [best[0] > 0]
    for i in range(1, len(best)):
        kept.append(kept[tree.parents[i]] and best[i] > 0)
    return [text for text, keep in zip(tree.texts, kept, strict=True) if keep and text]


def extract_pages(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page: its blocks, one to a line."""
    trees = [Tree(page) for page in pages]
    if not trees:
        return []
    odds = model.score(node_features(trees)).tolist()
    found, at = [], 0
    for tree in trees:
        found.append("\n".join(decode(tree, odds[at : at + len(tree.parents)])))
        at += len(tree.parents)
    return found


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url,
    html``).

    Scripts, styles, markup and everything around the article are left out;
    character references are decoded and white space inside a block becomes one
    space.  A null or empty page, and one without main text, has an empty text.
    Other columns are ignored; no rows give no rows.
    """
    rows = pages.select("page_id", "url", "html")
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_runs(batch, "html"):
                texts = extract_pages([page or "" for page in part.column("html").to_pylist()], shared.value)
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
