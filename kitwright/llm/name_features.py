"""Extraction model features for elements whose names suggest boilerplate, such as menus or adverts.

Names can be misleading: ``id="side-effects"`` is not a sidebar, and ``class="paywall"`` may contain the article. Before
blocks are labelled, each name is therefore scored on its position, any other words it contains, and the element's
content.
"""

from collections import Counter
from itertools import accumulate

from kitwright.llm.block_features import (
    NEUTRAL_PARTS,
    has_boilerplate_cue,
    classify_opening,
    find_title_index,
)
from kitwright.llm.blocks import Element, Page


def find_boilerplate_candidates(page: Page) -> list[Element]:
    """Return the elements that contain text and whose names suggest boilerplate."""
    return [
        element
        for element in page.elements
        if element.name and element.name.part not in NEUTRAL_PARTS and element.blocks
    ]


def extract_name_features(page: Page) -> list[list[str]]:
    """Return the feature names for each element from ``find_boilerplate_candidates``."""
    blocks = page.blocks
    candidates = find_boilerplate_candidates(page)
    if not candidates:
        return []
    cum_chars, cum_link_chars, cum_cues = (
        [0, *accumulate(counts)]
        for counts in zip(
            *[
                (len(text), len(text) * link_density, has_boilerplate_cue(text))
                for text, link_density, _ in blocks
            ]
        )
    )

    def count_non_link_chars(start: int, stop: int) -> float:
        return max(
            cum_chars[stop]
            - cum_chars[start]
            - cum_link_chars[stop]
            + cum_link_chars[start],
            0,
        )

    # Map each element to the lowest common ancestor of that element and the page title.
    title_index = find_title_index(blocks)
    common_ancestors = {}
    for element in page.elements:
        common_ancestors[element] = (
            element
            if title_index in element.blocks
            else common_ancestors[element.parent]
        )
    non_link_totals = Counter()
    sibling_counts = Counter(
        (node.parent, node.path) for node in page.elements if len(node.blocks) > 1
    )
    for element in candidates:
        non_link_totals[element.path, element.name] += count_non_link_chars(
            element.blocks.start, element.blocks.stop
        )
    repeated_group_parents = {
        parent for (parent, _), count in sibling_counts.items() if count > 1
    }

    features = []
    for element in candidates:
        name, ancestor, start, stop = (
            element.name,
            common_ancestors[element],
            element.blocks.start,
            element.blocks.stop,
        )
        text_share = non_link_totals[element.path, name] / max(
            count_non_link_chars(title_index, ancestor.blocks.stop), 1
        )
        position = (
            "around"
            if ancestor is element
            else (
                "before"
                if start < title_index
                else "after" if ancestor.parent else "beyond"
            )
        )
        link_density_bucket = round(
            2
            * (cum_link_chars[stop] - cum_link_chars[start])
            / (cum_chars[stop] - cum_chars[start])
            + 0.35
        )
        shape = f"{classify_opening(blocks[start])}:{min(stop - start, 3)}"
        base_features = [
            f"tag:{element.tag}",
            f"place:{position}",
            f"links:{link_density_bucket}",
            f"shape:{shape}",
            f"share:{min(int(text_share * 5), 4)}:{position}",
            f"prose:{min(int(count_non_link_chars(start, stop)).bit_length(), 11)}",
            f"cue:{cum_cues[stop] > cum_cues[start]}",
            f"spelled out:{all(word in blocks[start].text[:100].lower() for word in name.words)}:{name.is_exact}",
            f"like groups:{element in repeated_group_parents}",
            f"also content:{name.is_also_content}",
            f"story:{ancestor.tag}:{ancestor.part}",
            f"inside:{element.parent.part}",
        ]
        match_type = f"{name.source}:{name.is_exact}"
        cross_prefixes = ["any", match_type, name.part, f"{name.part}:{name.is_exact}"]
        features.append(
            [
                f"{name.part}:{match_type}",
                f"word:{name.word}",
                *[f"{a}|{b}" for a in cross_prefixes for b in base_features],
            ]
        )
    return features
