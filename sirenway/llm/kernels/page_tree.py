"""Parse HTML into an element tree and a list of text nodes, tolerating missing and unmatched tags."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: headings, single-paragraph elements, block-level elements, void elements, and elements
# whose content is never rendered as text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
BLOCKS = PARAGRAPHS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)

# Handles omitted end tags. Maps a start tag to (open tags it implicitly closes, scope tags that stop the search).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Used to truncate decimal character references, since Python rejects integer strings with thousands of digits.
# Eight digits are already outside the Unicode range.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    block: "Element | None" = None
    in_link: bool = False


class PageTree(HTMLParser):
    """A parsed page with `elements` in document order (root first) and `texts` as (block index, element, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("", {}, None)
        root.block = root
        self.elements, self.texts = [root], []
        self._open, self._open_tags = [root], Counter()
        self._block_number, self._after_break = 0, False
        # Match browser behavior: treat marked sections as comments and drop a tag truncated by the end of input.
        self.feed(DECIMAL_REFERENCE.sub(r"&#\1", html).replace("<![", "<!-[") + "<br>")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end("p")
            self._block_number += 1
        if tag in IMPLIED_END_TAGS:
            self._end_implied(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            # A single <br> is treated as whitespace; two in a row start a new paragraph.
            self._block_number += self._after_break
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            parent, attributes = self._open[-1], dict(attrs)
            element = Element(
                tag,
                attributes,
                parent,
                in_link=parent.in_link or (tag == "a" and "href" in attributes),
            )
            element.block = element if tag in BLOCKS else parent.block
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("body", "html"):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        self.texts.append((self._block_number, self._open[-1], data))
        self._after_break &= data.isspace()

    def _end_implied(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in tags + scope_tags
            )
            if nearest_tag in tags:
                self._end(nearest_tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._block_number += closed_tag in BLOCKS
