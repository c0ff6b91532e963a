"""A linear-time HTML tokenizer that tolerates malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Elements whose content is not parsed as markup and is never rendered as page text.
_RAW_TEXT_TAGS = "script style title textarea template noscript iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements that are implicitly closed by a sibling's start tag.
_SIBLING_TAGS = {"li": {"li"}} | {
    name: pair for pair in ({"dd", "dt"}, {"td", "th"}) for name in pair
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter
    notice popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Boilerplate markers that also appear on page-wide wrappers, e.g. a form or "sidebar-left".
_WRAPPER_KEYWORDS = frozenset("comments form menu sidebar".split())
_CONTAINER_TAGS = frozenset(("html", "body", "main"))
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
            | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?![^\s/>]) .*? (?:</(?P=raw)(?![^\s/>])[^>]*+>?|\Z)
            | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NOT_DISPLAYED = re.compile(r"display\s*+:\s*+none")
# Classes such as "has-sidebar" and "tag-social" describe the content's layout or topic.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_][\w-]*")


class ElementContext(NamedTuple):
    """Context inherited from the open elements; `furniture` holds any boilerplate markers."""

    block: str = "body"
    in_link: bool = False
    in_article: bool = False
    furniture: frozenset[str] = frozenset()


class Token(NamedTuple):
    """A tag, such as "p" or "/p", or the decoded text between two tags."""

    tag: str | None
    text: str
    place: ElementContext

    @property
    def breaks_block(self) -> bool:
        return self.tag is not None and self.tag.lstrip("/") in _BLOCK_TAGS


def tokenize(page: str) -> list[Token]:
    """Return a page's tag and text tokens, skipping comments, scripts and styles.

    If every <h1> and <article> is marked as boilerplate, the page is parsed again, treating any
    form or layout element around its headline as a wrapper rather than boilerplate.
    """
    tokens = list(_scan_tokens(page, _OpenElements(unwrap=False)))
    contexts = [token.place for token in tokens if token.tag in ("h1", "article")]
    if contexts and all(context.furniture for context in contexts):
        return list(_scan_tokens(page, _OpenElements(unwrap=True)))
    return tokens


def _scan_tokens(page: str, elements: "_OpenElements") -> Iterator[Token]:
    pos = 0
    for match in _MARKUP.finditer(page):
        if match.start() > pos:
            yield Token(
                None, _decode_entities(page[pos : match.start()]), elements.place
            )
        pos = match.end()
        if match["name"]:
            tag = match["name"].lower()
            if match["end"]:
                yield Token(f"/{tag}", "", elements.close(tag))
            else:
                yield Token(
                    tag, " " * (tag == "br"), elements.open(tag, match["attributes"])
                )
    if pos < len(page):
        yield Token(None, _decode_entities(page[pos:]), elements.place)


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # A character reference with thousands of digits exceeds int()'s limit.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


class _OpenElements:
    def __init__(self, unwrap: bool) -> None:
        self._unwrap = unwrap
        self._stack = [("", ElementContext())]
        self._counts: Counter[str] = Counter()

    @property
    def place(self) -> ElementContext:
        return self._stack[-1][1]

    def open(self, tag: str, attributes: str) -> ElementContext:
        """Open an element and return its context."""
        if tag in _BLOCK_TAGS:
            self.close("p")
            if self.place.block in _SIBLING_TAGS.get(tag, ()):
                self.close(self.place.block)
        if self._unwrap and tag == "h1" and self.place.furniture <= _WRAPPER_KEYWORDS:
            self._clear_furniture()
        parent = self.place
        markers = _get_boilerplate_markers(
            tag, attributes, parent.block, self._counts["article"] > 0
        )
        # <main> inherits no markers, as its ancestors are page-wide wrappers or unclosed tags.
        if tag != "main":
            markers |= parent.furniture
        context = ElementContext(
            block=tag if tag in _BLOCK_TAGS else parent.block,
            in_link=parent.in_link or tag == "a",
            in_article=parent.in_article or (tag == "article" and not markers),
            furniture=markers,
        )
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._stack.append((tag, context))
            self._counts[tag] += 1
        return context

    def close(self, tag: str) -> ElementContext:
        """Close an element and any unclosed descendants, and return its context."""
        closed_tag, context = None, self.place
        while closed_tag != tag and self._counts[tag]:
            closed_tag, context = self._stack.pop()
            self._counts[closed_tag] -= 1
        return context

    def _clear_furniture(self) -> None:
        """Clear the boilerplate markers from all open elements. Runs at most once per page."""
        self._unwrap = in_article = False
        for depth, (tag, context) in enumerate(self._stack):
            in_article |= tag == "article"
            self._stack[depth] = tag, ElementContext(
                context.block, context.in_link, in_article
            )


def _get_boilerplate_markers(
    tag: str, attributes: str, block: str, in_article: bool
) -> frozenset[str]:
    """Return the tag name and attribute keywords that mark an element as boilerplate, if any."""
    markers = _BOILERPLATE_TAGS & {tag}
    # Inside <pre>, class names such as "comment" come from syntax highlighting.
    if attributes and tag not in _CONTAINER_TAGS and block != "pre":
        for key, value in _ATTRIBUTE.findall(attributes.lower()):
            if key == "hidden" or (key == "style" and _NOT_DISPLAYED.search(value)):
                markers |= {"hidden"}
            # Skip heading ids, which are slugs of the heading text, e.g. "related-work".
            elif key in ("class", "role") or (key == "id" and tag not in _HEADING_TAGS):
                markers |= _BOILERPLATE_KEYWORDS.intersection(
                    re.findall("[a-z]+", _MODIFIER_CLASS.sub("", value))
                )
    # A header inside an article holds its title, so it is not boilerplate.
    return markers - {"header"} if in_article else markers
