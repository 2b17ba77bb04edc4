"""Extract the main article from an HTML page by propagating paragraph scores to ancestor elements."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from sirenway.llm.kernels.page_tree import (
    HEADINGS,
    PARAGRAPHS,
    HIDDEN_TAGS,
    Element,
    PageTree,
)

# Boilerplate markers: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer foot footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo recommended related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Article content markers.
ARTICLE_TAGS = frozenset(("article", "main"))
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Tags that can hold prose as siblings of the article container, and tags that can be link lists inside it.
PROSE_TAGS = HEADINGS | frozenset("blockquote dl ol p pre ul".split())
MENU_TAGS = frozenset("div ol section table ul".split())

# Names such as `has-sidebar` or `tag-cookies` describe the page, not the element that carries them.
PAGE_MODIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# The Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_SCORE_BONUS = 25
FULL_PARAGRAPH_CHARS = 25
PROSE_CHARS = 80
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
MENU_LINK_DENSITY = 0.5


@dataclass
class TextBlock:
    element: Element
    text: str
    link_chars: int

    @property
    def points(self) -> float:
        """Content score: one base point, one per comma and up to three for length, scaled down for short text."""
        score = 1 + sum(map(self.text.count, COMMAS)) + min(len(self.text) / 100, 3)
        return score * min(len(self.text) / FULL_PARAGRAPH_CHARS, 1)


def main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [ScoredPage(html or "").article() for html in pages.to_pylist()], pa.string()
    )


class ScoredPage:
    """A page's non-boilerplate text blocks and the content scores of their containers."""

    def __init__(self, html: str):
        self._tree = PageTree(html)
        self._blocks = self._blocks_outside(self._furniture())
        self._chars = self._totals(
            (block.element, len(block.text)) for block in self._blocks
        )
        self._link_chars = self._totals(
            (block.element, block.link_chars) for block in self._blocks
        )
        propagated_scores = Counter()
        self._own_points = Counter()
        for block in self._blocks:
            container = (
                block.element.parent
                if block.element.tag in PARAGRAPHS
                else block.element
            )
            self._own_points[container] += block.points
        for container, score in self._own_points.items():
            for weight, ancestor in zip(
                ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container)
            ):
                propagated_scores[ancestor] += weight * score
        # Descendants inherit the article marker bonus, so it cannot rank a wrapper above the article it contains.
        article_elements = self._with_descendants(
            filter(_has_article_marker, self._tree.elements)
        )
        self._scores = {
            element: (score + ARTICLE_SCORE_BONUS * (element in article_elements))
            * (1 - self._link_density(element))
            for element, score in propagated_scores.items()
        }

    def article(self) -> str:
        """Return the text of the top-scoring container and its related siblings, excluding link lists."""
        if not self._scores:
            return ""
        top_candidate = max(self._scores, key=self._scores.get)
        article_root = next(
            (
                element
                for element in _iter_self_and_ancestors(top_candidate)
                if element.tag == "article"
            ),
            None,
        ) or self._wrapper(top_candidate)
        included = {
            article_root,
            *self._continuations(
                article_root,
                max(
                    MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * self._scores[top_candidate]
                ),
            ),
        }
        for element in self._tree.elements:
            if element.parent in included and not self._is_menu(element):
                included.add(element)
        return "\n\n".join(
            block.text for block in self._blocks if block.element in included
        )

    def _wrapper(self, element: Element) -> Element:
        """Return the outermost ancestor that adds no text, or the element itself if there is none."""
        while element.parent and self._chars[element.parent] == self._chars[element]:
            element = element.parent
        return element

    def _continuations(
        self, article_root: Element, min_score: float
    ) -> Iterator[Element]:
        """Yield siblings that are prose, resemble `article_root`, or reach `min_score` with their direct paragraphs.

        Containers of many small nested containers, such as comment or teaser lists, have no direct paragraphs.
        """
        direct_scores = {
            self._wrapper(container): score
            for container, score in self._own_points.items()
        }
        for sibling in self._tree.elements:
            if (
                sibling.parent is not article_root.parent
                or self._link_density(sibling) > MENU_LINK_DENSITY / 2
            ):
                continue
            meets_min_score = direct_scores.get(sibling, 0) >= min_score
            if article_root.tag in ARTICLE_TAGS:
                is_continuation = meets_min_score and sibling.tag == article_root.tag
            else:
                is_continuation = (
                    meets_min_score
                    or sibling.tag in PROSE_TAGS
                    or (
                        sibling in direct_scores
                        and _are_similar_elements(sibling, article_root)
                    )
                )
            if is_continuation:
                yield sibling

    def _is_menu(self, element: Element) -> bool:
        return (
            element.tag in MENU_TAGS and self._link_density(element) > MENU_LINK_DENSITY
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _furniture(self) -> set[Element]:
        """Return hidden and boilerplate elements, including their descendants.

        Boilerplate markers are ignored on whole-page wrappers, such as a top-level form, and on the header that
        contains the article's headline.
        """
        elements = self._tree.elements
        hidden = self._with_descendants(filter(_is_hidden, elements))
        prose_chars = self._totals(
            (element, len(text))
            for _, element, text in self._tree.texts
            if len(text.strip()) >= PROSE_CHARS
            and element not in hidden
            and not element.in_link
        )
        main_counts = self._totals(
            (element, 1) for element in elements if element.tag == "main"
        )
        h1_counts = self._totals(
            (element, 1) for element in elements if element.tag == "h1"
        )

        def is_exempt(element: Element) -> bool:
            wraps_page = 2 * prose_chars[element] > max(
                prose_chars[elements[0]], 4 * PROSE_CHARS
            )
            return main_counts[element] > 0 or (
                h1_counts[element] > 0
                and (wraps_page or element.parent.tag == "article")
            )

        return hidden | self._with_descendants(
            e for e in elements if _has_boilerplate_marker(e) and not is_exempt(e)
        )

    def _blocks_outside(self, excluded: set[Element]) -> list[TextBlock]:
        blocks = []
        for _, text_nodes in groupby(
            (text for text in self._tree.texts if text[1] not in excluded),
            itemgetter(0),
        ):
            _, elements, parts = zip(*text_nodes)
            if text := " ".join("".join(parts).split()):
                link_texts = (
                    " ".join(part.split())
                    for element, part in zip(elements, parts)
                    if element.in_link
                )
                blocks.append(
                    TextBlock(elements[0].block, text, sum(map(len, link_texts)))
                )
        return blocks

    def _with_descendants(self, elements: Iterable[Element]) -> set[Element]:
        result = set(elements)
        for element in self._tree.elements:
            if element.parent in result:
                result.add(element)
        return result

    def _totals(self, element_values: Iterable[tuple[Element, int]]) -> Counter:
        """Sum per-element values over each element's subtree."""
        totals = Counter()
        for element, value in element_values:
            totals[element] += value
        for element in reversed(self._tree.elements):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _are_similar_elements(a: Element, b: Element) -> bool:
    same_tag_and_class = (a.tag, a.attributes.get("class")) == (
        b.tag,
        b.attributes.get("class"),
    )
    return same_tag_and_class and (a.tag == "section" or "class" in a.attributes)


def _extract_name_words(element: Element) -> set[str]:
    names = " ".join(filter(None, map(element.attributes.get, ("class", "id"))))
    return (
        {
            word.lower()
            for word in NAME_WORD_PATTERN.findall(PAGE_MODIFIER_PATTERN.sub("", names))
        }
        if names
        else set()
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if (
        element.tag in HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(
        HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _has_boilerplate_marker(element: Element) -> bool:
    """Check whether the element's tag, role, class or id marks it as boilerplate.

    Class and id are ignored on `html` and `body`, and in code blocks, where `comment` is a syntax highlighting class.
    """
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if (
        not element.attributes
        or element.tag in ("body", "html")
        or element.block.tag == "pre"
    ):
        return False
    return not BOILERPLATE_WORDS.isdisjoint(_extract_name_words(element))


def _has_article_marker(element: Element) -> bool:
    if element.tag in ARTICLE_TAGS or element.attributes.get("role") in ARTICLE_TAGS:
        return True
    return element.tag in ("div", "section", "td") and not ARTICLE_WORDS.isdisjoint(
        _extract_name_words(element)
    )
