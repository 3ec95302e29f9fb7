"""Lenient parser for crawled HTML that builds an element tree and flags boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Void elements, elements with no readable text, and inline elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript noframes iframe svg canvas object audio video select textarea button".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}
# Browsers also cap nesting at this depth and attach deeper elements as siblings.
_MAX_DEPTH = 512

# Tags, roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer header form dialog menu".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination pager header masthead footer contentinfo sidebar complementary widget related
    share sharing social cookie cookies consent gdpr notice popup modal dialog alertdialog newsletter subscribe
    signup login search""".split()
)
_COMMENT_KEYWORDS = frozenset(
    "comment comments commentlist disqus reply replies respond".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INCOMPLETE_MARKUP = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its child elements and text nodes in document order."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    children: list["Element | str"] = field(default_factory=list, repr=False)
    style_class: str | None = None
    is_article: bool = False
    is_furniture: bool = False
    is_comment: bool = False
    is_hidden: bool = False
    in_link: bool = False


def parse_page(html: str) -> list[Element]:
    """Return the visible elements in document order (parents before children), starting with the body."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do; HTMLParser fails on unknown ones.
    builder.feed(html.replace("<![", "<!-["))
    # If the page was truncated inside a tag or comment, don't flush the remaining markup as text.
    if not _INCOMPLETE_MARKUP.match(builder.rawdata):
        builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self._open = [self.elements[0]]
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if self._open_tags["p"] and not (
            tag in INLINE_TAGS or tag in _VOID_TAGS or tag in _NON_TEXT_TAGS
        ):
            self._end({"p"}, _NON_TEXT_TAGS)
        if len(self._open) > _MAX_DEPTH:
            self._end({self._open[-1].tag})
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            is_hidden=parent.is_hidden or tag in _NON_TEXT_TAGS,
            in_link=parent.in_link,
        )
        self._classify(element, dict(attrs))
        if not element.is_hidden and (
            tag not in _VOID_TAGS or tag in ("br", "hr", "img")
        ):
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end({tag})

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._open[-1].children.append(data)

    def _end(self, tags: set[str], boundary_tags: set[str] = frozenset()) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in boundary_tags:
                return
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return

    def _classify(self, element: Element, attributes: dict[str, str | None]) -> None:
        markers = {element.tag} & _BOILERPLATE_TAGS
        if attributes:
            attr_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            attr_words = {word.lower() for word in _WORD.findall(attr_text)}
            is_inline_text = element.tag in INLINE_TAGS and any(
                self._open_tags[tag] for tag in ("p", "pre", "code")
            )
            if not is_inline_text:
                markers |= attr_words & (_BOILERPLATE_KEYWORDS | _COMMENT_KEYWORDS)
            if attr_words & _ARTICLE_KEYWORDS:
                markers.discard("header")
            element.style_class = attributes.get("class")
            element.in_link |= element.tag == "a" and "href" in attributes
            element.is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE.search(attributes.get("style") or "")
            )
        # Unlike a site header, an article header contains the title and is not boilerplate.
        if self._open_tags["article"] or self._open_tags["main"]:
            markers.discard("header")
        element.is_article = "article" in (element.tag, attributes.get("role"))
        element.is_furniture, element.is_comment = bool(
            markers
        ), not markers.isdisjoint(_COMMENT_KEYWORDS)
