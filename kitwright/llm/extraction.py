"""The main text of web pages, found by a linear-chain conditional random field over their leaf blocks.

A block is before the article, in it, an insert amid it, or after it. With those four labels the chain remembers
where on the page it is, so that a long reader comment does not pass for the article's next paragraph.

Among a block's features are the names of its ancestors. A second, small model first judges which of those mislead.
"""

from dataclasses import dataclass
from difflib import SequenceMatcher
from enum import IntEnum
from functools import cache
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.llm.block_features import extract_block_features
from kitwright.llm.blocks import Block, Page, parse_page
from kitwright.llm.crf import ChainModel
from kitwright.llm.frames import alias_columns
from kitwright.llm.layouts import labelled_page
from kitwright.llm.name_features import (
    extract_name_features,
    find_boilerplate_candidates,
)
from kitwright.llm.tasks import map_in_batches, text_bytes


class Label(IntEnum):
    BEFORE = 0
    MAIN = 1
    INSERT = 2
    AFTER = 3


@dataclass(frozen=True)
class Extractor:
    """The model of whether a named element holds article text, if any page had one, and that of the blocks' labels."""

    names: ChainModel | None
    blocks: ChainModel


def train_extractor(
    labelled: DataFrame,
    html: str = "html",
    main_text: str = "main_text",
    max_pages: int = 2_000,
) -> Extractor:
    """Fit a model to pages whose main text is known, with one block on each of its lines.

    The fit takes a sample of at most ``max_pages`` pages, chosen by a hash, and holds it in memory. Pages with a null
    main text are not labelled and are left out. Raises ValueError if no page has any text.
    """
    pages = labelled.select(
        *alias_columns(page=text_bytes(html), text=F.col(main_text).cast("binary"))
    ).dropna()
    sample = pages.orderBy(F.xxhash64("page", "text")).limit(max_pages).toArrow()
    columns = [
        [data.decode(errors="replace") for data in column.to_pylist()]
        for column in sample.columns
    ]
    return _fit_extractor(list(zip(*columns)))


@cache
def starter_extractor(pages: int = 1200) -> Extractor:
    """A model fitted to so many pages of the starter set in ``layouts``."""
    return _fit_extractor([labelled_page(seed) for seed in range(pages)])


def extract_main_text(
    pages: DataFrame, model: Extractor, html: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks of the whole page that the model takes for the article, in order, one on each line.

    Character references are decoded, and white space and line breaks inside a block become one space. A page that
    is null, empty or without an article gives the empty text, and faulty markup is read as far as it goes. Rows are
    independent, so repeated rows get equal texts and an empty table stays empty. A page of any length is taken whole,
    and a column named ``text`` is replaced.
    """

    def extract(values: pa.Array) -> pa.Array:
        return pa.array(
            predict_main_texts(
                [data.decode(errors="replace") for data in values.to_pylist()], model
            ),
            pa.string(),
        )

    return pages.withColumn(
        "text", map_in_batches(pages.sparkSession, text_bytes(html), extract, "string")
    )


def predict_main_texts(pages: list[str], model: Extractor) -> list[str]:
    """The main texts of a few pages, as a task computes them."""
    parsed = [parse_page(page) for page in pages]
    _ignore_misleading_names(parsed, model.names)
    labels = model.blocks.decode(
        [extract_block_features(page.blocks) for page in parsed]
    )
    kept = [
        compress(page.blocks, found == Label.MAIN)
        for page, found in zip(parsed, labels)
    ]
    return ["\n".join([block.text for block in blocks]) for blocks in kept]


def _ignore_misleading_names(pages: list[Page], model: ChainModel | None) -> None:
    if model is not None:
        verdicts = iter(model.decode(_build_name_chains(pages)))
        for page in pages:
            page.ignore_names(
                {
                    element
                    for element, [misleads] in zip(
                        find_boilerplate_candidates(page), verdicts
                    )
                    if misleads
                }
            )


def _build_name_chains(pages: list[Page]) -> list[list[list[str]]]:
    """A chain of one position for each suspect, on which the random field is a logistic regression."""
    return [[features] for page in pages for features in extract_name_features(page)]


def _fit_extractor(labelled: list[tuple[str, str]]) -> Extractor:
    pages = [parse_page(page) for page, _ in labelled]
    labels = [
        _label_blocks(page.blocks, main_text)
        for page, (_, main_text) in zip(pages, labelled)
    ]
    misleads = [
        [Label.MAIN in own[element.blocks.start : element.blocks.stop]]
        for page, own in zip(pages, labels)
        for element in find_boilerplate_candidates(page)
    ]
    names = (
        ChainModel.fit(_build_name_chains(pages), misleads, 2, steps=50)
        if misleads
        else None
    )
    _ignore_misleading_names(pages, names)
    return Extractor(
        names,
        ChainModel.fit(
            [extract_block_features(page.blocks) for page in pages], labels, len(Label)
        ),
    )


def _label_blocks(blocks: list[Block], main_text: str) -> list[Label]:
    """Align the blocks with the lines of the main text."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matches = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    ).get_matching_blocks()
    main = {at for match in matches for at in range(match.a, match.a + match.size)}
    first = min(main, default=len(blocks))
    last = max(main, default=len(blocks))
    return [
        (
            Label.MAIN
            if at in main
            else (
                Label.BEFORE
                if at < first
                else Label.AFTER if at > last else Label.INSERT
            )
        )
        for at in range(len(blocks))
    ]
