"""Split HTML into lines of text, one per block, each annotated with flags derived from the markup.

The scanner runs in linear time on any input and tolerates unclosed, unmatched and truncated tags.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Bit flags for ``Line.marks``: the region (boilerplate, main, article) and content type (prose, links only, title).
IN_FURNITURE = 1
IN_MAIN = 2
IN_ARTICLE = 4
IS_PROSE = 8
IS_LINKS = 16
IS_TITLE = 32
# Inline boilerplate, such as a button, whose text is excluded from the enclosing block's line.
_HIDES_INLINE = 64

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset figure footer form header hgroup main menu nav "
    "section summary table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
_IGNORED_TAGS = frozenset({"html", "head", "body"})
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Words in a class, id or role attribute that identify an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe".split()
)
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
    | <[!?][^>]*+>?
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | \Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"(?:has|no|with|without|tag|category)[-_]\S*|[a-z]+")


class Line(NamedTuple):
    """A block's text and bit flags. ``container`` is the id of its enclosing container, or 0 for the page root.

    ``layout`` is a hash shared by containers with the same path of tags and classes.
    """

    text: str
    marks: int
    container: int
    layout: int


class _Element(NamedTuple):
    tag: str
    marks: int
    container: int
    layout: int
    block: str


def extract_text_lines(html: str) -> Iterator[Line]:
    """Yield one line per non-empty block, with HTML entities decoded and whitespace collapsed to single spaces."""
    stack = [_Element("", 0, 0, 0, "")]
    open_counts: Counter[str] = Counter()
    fragments: list[str] = []
    text_parent = stack[0]
    has_non_link_text = False
    position = 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    for element_id, markup in enumerate(_MARKUP_PATTERN.finditer(html), 1):
        text = html[position : markup.start()]
        position = markup.end()
        if text and not stack[-1].marks & _HIDES_INLINE:
            fragments.append(_decode_entities(text))
            text_parent = stack[-1]
            has_non_link_text = (
                has_non_link_text
                or not open_counts["a"]
                and any(map(str.isalnum, fragments[-1]))
            )
        _, closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if fragments and (tag in _BLOCK_TAGS or not markup[0]):
            if line := " ".join("".join(fragments).split()):
                is_link_only = not has_non_link_text and any(map(str.isalnum, line))
                yield Line(
                    line,
                    text_parent.marks | IS_LINKS * is_link_only,
                    text_parent.container,
                    text_parent.layout,
                )
            fragments, has_non_link_text = [], False
        if closing_slash:
            close_element(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and tag not in _IGNORED_TAGS
            and (tag in _BLOCK_TAGS or not _is_self_closing(attributes))
        ):
            while tag in _BLOCK_TAGS and (
                stack[-1].block == "p"
                or stack[-1].block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                close_element(stack[-1].block)
            stack.append(_open_element(tag, attributes, element_id, stack[-1]))
            open_counts[tag] += 1


def _open_element(
    tag: str, attributes: str, element_id: int, parent: _Element
) -> _Element:
    attr_values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    attr_words = {
        word
        for name in ("class", "id", "role")
        for word in _NAME_WORD_PATTERN.findall(attr_values.get(name, ""))
    }
    boilerplate_matches = (attr_words & _BOILERPLATE_WORDS) | (
        {tag} & _BOILERPLATE_TAGS
    )
    flags = parent.marks
    if flags & IN_ARTICLE:
        boilerplate_matches -= {"header"}
    if tag == "main" or attr_values.get("role") == "main":
        flags = IN_MAIN
    elif (
        boilerplate_matches
        or "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "")
    ):
        flags |= IN_FURNITURE if tag in _BLOCK_TAGS else IN_FURNITURE | _HIDES_INLINE
    if tag == "article":
        flags |= IN_ARTICLE
    if tag not in _BLOCK_TAGS:
        return _Element(tag, flags, parent.container, parent.layout, parent.block)
    flags &= ~_HIDES_INLINE
    if tag in _PROSE_TAGS:
        return _Element(
            tag,
            flags | IS_PROSE | IS_TITLE * (tag == "h1"),
            parent.container,
            parent.layout,
            tag,
        )
    layout = (
        zlib.crc32(f"{tag}.{attr_values.get('class')}".encode(), parent.layout) >> 1
    )
    return _Element(tag, flags & ~IS_PROSE, element_id, layout, tag)


def _is_self_closing(attributes: str) -> bool:
    return attributes.endswith("/") and attributes[-2:-1] in ("", " ", '"', "'")


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds the ``int`` parsing limit and is not a valid character.
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
