"""Block features for the content extraction model, based on ancestors, text, and position relative to page landmarks."""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import compress

from kitwright.llm.blocks import BOX_TAGS, HEADING_TAGS, Block, Element

NEUTRAL_PARTS = frozenset(["content", "header"])
_SUBHEADINGS = HEADING_TAGS - {"h1"}
_MIN_PROSE_CHARS = 60
_SENTENCE_ENDS = '.!?…。"”»'

# Phrases typical of notices, ads, forms and comment threads.
_BOILERPLATE_CUE_PATTERN = re.compile(
    r"©|\b(?:advertisement|comments?|cookies?|copyright|log in|newsletter|posted|privacy|read more|related|reply|"
    r"rights reserved|says:|share|sign (?:in|up)|sponsored|subscribe|wrote:)"
)


def extract_block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return the feature names for each block.

    Positions are relative to four landmarks: the *core*, the box that directly contains the most prose; the *headline*
    that introduces it; the *lead*, the first prose after the headline; and the *story*, the smallest box containing
    both headline and lead.
    """
    if not blocks:
        return []
    boxes = [_find_enclosing_box(block.element) for block in blocks]
    # Names on ancestors of both the main prose and its h1 carry no signal, e.g. a "sidebar-layout" wrapper.
    top_prose_box = _find_top_scoring_box(blocks, boxes, [1] * len(blocks))
    h1_indices = [
        i for i in range(top_prose_box.blocks.stop) if blocks[i].element.tag == "h1"
    ]
    neutral_parts = (
        NEUTRAL_PARTS | _expand_box_to_block(top_prose_box, h1_indices[-1]).parts
        if h1_indices
        else NEUTRAL_PARTS
    )
    is_neutral = [block.element.parts <= neutral_parts for block in blocks]
    is_candidate = [
        neutral or block.element.part == "content"
        for neutral, block in zip(is_neutral, blocks)
    ]
    core_box = _find_top_scoring_box(
        blocks,
        boxes,
        [
            10 ** (neutral + candidate)
            for neutral, candidate in zip(is_neutral, is_candidate)
        ],
    )
    headline_index = _find_headline_index(blocks, is_candidate, core_box)
    lead_candidates = [
        i
        for i in range(headline_index + 1, len(blocks))
        if is_candidate[i] and blocks[i].link_share < 0.5
    ]
    lead_index = next(
        (i for i in lead_candidates if len(blocks[i].text) >= _MIN_PROSE_CHARS),
        lead_candidates[0] if lead_candidates else headline_index,
    )
    story_box = _expand_box_to_block(boxes[headline_index], lead_index)
    has_article = any(
        "article" in block.element.tags for block in compress(blocks, is_neutral)
    )
    has_content = any(
        "content" in block.element.parts for block in compress(blocks, is_neutral)
    )
    has_title = blocks[headline_index].element.tag == "h1"
    precedes_links = [*[block.link_share > 0.7 for block in blocks[1:]], False]
    opening_types = _classify_repeated_boxes(blocks, boxes)

    features = []
    for i, ((text, link_density, element), box) in enumerate(zip(blocks, boxes)):
        length_bucket = min(len(text).bit_length(), 9)
        link_bucket = round(link_density * 4 + 0.49)
        headline_relation = (
            "is" if i == headline_index else "before" if i < headline_index else "after"
        )
        core_relation = _classify_relative_position(i, box, core_box)
        lead_relation = _classify_relative_position(i, box, boxes[lead_index])
        non_story_parts = element.parts - story_box.parts
        part = (
            ""
            if element.part in neutral_parts and element.part not in NEUTRAL_PARTS
            else element.part
        )
        features.append(
            [
                *_ancestor_features(element.tag, element.tags, part, non_story_parts),
                f"length:{length_bucket}",
                f"links:{link_bucket}",
                f"leads to links:{precedes_links[i] and i + 1 in box.blocks}:{element.tag in _SUBHEADINGS}",
                f"repeated box:{opening_types.get(box)}",
                f"sentence:{text[-1] in _SENTENCE_ENDS}:{element.tag}",
                f"cue:{has_boilerplate_cue(text)}",
                f"headline:{headline_relation}:{has_title}",
                f"titled story:{has_title}:{i in story_box.blocks}",
                f"story:{i in story_box.blocks}:{story_box.box is None}:{headline_relation}",
                f"story and tag:{i in story_box.blocks}:{element.tag}",
                f"from end:{min(len(blocks) - i, 3)}:{i in story_box.blocks}",
                f"core and length:{core_relation}:{length_bucket}",
                f"core:{core_relation}",
                f"lead:{lead_relation}",
                f"core and lead:{core_relation}:{lead_relation}",
                f"like lead:{element.path == blocks[lead_index].element.path}",
                f"article:{has_article}:{'article' in element.tags}:{non_story_parts <= NEUTRAL_PARTS}",
                f"content:{has_content}:{'content' in element.parts}:{non_story_parts <= NEUTRAL_PARTS}",
            ]
        )
    return features


def has_boilerplate_cue(text: str) -> bool:
    """Return whether the text is short and contains a typical boilerplate phrase."""
    return len(text) < 256 and bool(_BOILERPLATE_CUE_PATTERN.search(text.lower()))


def classify_opening(block: Block) -> str:
    """Classify the first block of a box as a ``heading``, a short ``label`` or ``prose``."""
    text, _, element = block
    is_label = len(text) < _MIN_PROSE_CHARS and text[-1] not in _SENTENCE_ENDS
    return (
        "heading"
        if element.tag in _SUBHEADINGS
        else "label" if is_label and element.tag != "h1" else "prose"
    )


def find_title_index(blocks: Sequence[Block]) -> int:
    """Return the index of the headline block, scoring by text alone and ignoring page part names."""
    is_candidate = [True] * len(blocks)
    return _find_headline_index(
        blocks,
        is_candidate,
        _find_top_scoring_box(
            blocks,
            [_find_enclosing_box(block.element) for block in blocks],
            is_candidate,
        ),
    )


@lru_cache(4096)
def _ancestor_features(
    tag: str, tags: frozenset[str], part: str, parts: frozenset[str]
) -> tuple[str, ...]:
    return (
        f"tag:{tag}",
        f"part:{part}",
        f"tag and part:{tag}:{part}",
        f"set apart:{not parts <= NEUTRAL_PARTS}",
        *sorted(f"in tag:{name}" for name in tags),
        *sorted(f"in part:{name}" for name in parts),
    )


def _find_enclosing_box(element: Element) -> Element:
    """Return the innermost box containing the element's text and at least one other block, or else the page root."""
    box = element if element.tag in BOX_TAGS or element.box is None else element.box
    while len(box.blocks) < 2 and box.box is not None:
        box = box.box
    return box


def _classify_repeated_boxes(
    blocks: Sequence[Block], boxes: Sequence[Element]
) -> dict[Element, str]:
    """Map each box with a similar sibling to its opening type. Sections start with a heading, comments with a short label."""
    first_blocks = {box: blocks[box.blocks.start] for box in boxes}
    signatures = {
        box: (classify_opening(block), block.element.path, box.path, box.box)
        for box, block in first_blocks.items()
    }
    signature_counts = Counter(signatures.values())
    return {
        box: signature[0]
        for box, signature in signatures.items()
        if signature_counts[signature] > 1
    }


def _expand_box_to_block(box: Element, block_index: int) -> Element:
    """Return ``box`` if it contains the given block, or else its nearest ancestor that does."""
    while block_index not in box.blocks:
        box = box.box
    return box


def _find_top_scoring_box(
    blocks: Sequence[Block], boxes: Sequence[Element], weights: Sequence[int]
) -> Element:
    """Return the box whose direct blocks have the greatest weighted length of non-link text."""
    scores: dict[Element, float] = defaultdict(float)
    for block, box, weight in zip(blocks, boxes, weights):
        scores[box] += weight * len(block.text) * (1 - block.link_share)
    return max(scores, key=scores.get)


def _find_headline_index(
    blocks: Sequence[Block], is_candidate: Sequence[bool], core_box: Element
) -> int:
    """Return the index of the core's first h1, falling back to the last h1 before the core, then to the core's first block."""
    h1_indices = [
        i
        for i in range(core_box.blocks.stop)
        if blocks[i].element.tag == "h1" and is_candidate[i]
    ]
    h1_indices = [
        i for i in h1_indices if blocks[i].link_share < 0.5 or i in core_box.blocks
    ]
    return next(
        (i for i in h1_indices if i in core_box.blocks),
        h1_indices[-1] if h1_indices else core_box.blocks.start,
    )


def _classify_relative_position(
    block_index: int, box: Element, landmark: Element
) -> str:
    if box is landmark:
        return "own"
    if block_index in landmark.blocks:
        return "nested"
    if box.path == landmark.path and box.box is landmark.box:
        return "twin"
    direction = "before" if block_index < landmark.blocks.start else "after"
    return (
        f"just {direction}"
        if block_index in landmark.box.blocks and landmark.box.box is not None
        else direction
    )
