"""Parse an HTML page into a sequence of visible text blocks, each with its containing element.

Comments, raw text elements, templates and inline SVG are terminated according to the HTML standard.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements intended to contain text, block-level elements (which break a line), and inline elements.
TEXT_CONTAINER_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre option".split())
BLOCK_TAGS = TEXT_CONTAINER_TAGS | frozenset(
    "address article aside blockquote body br button caption center details dialog dir div dl fieldset figcaption "
    "figure footer form head header hgroup hr html input label legend listing main menu nav ol optgroup search "
    "section select summary table tbody td tfoot th thead tr ul xmp".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Void elements have no content. Raw text content is neither parsed as markup nor displayed.
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()

# Start tags that terminate an unclosed SVG, and the SVG elements inside which those tags are allowed.
BREAKOUT_TAGS = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strike strong sub sup table tt u ul var".split()
)
HTML_INTEGRATION_POINTS = ("foreignobject", "desc", "title")

# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "option": {"option"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_CLOSED_BY_ANY_BLOCK = {"p", "head"}

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | (?:[!?]|/(?!\Z))[^>]*+>?)""",
    _REGEX_FLAGS,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", _REGEX_FLAGS) for tag in RAW_TEXT_TAGS
}
_SCRIPT_TOKEN_PATTERN = re.compile(
    r"(?P<end></script[\s/>])|(?P<nested><script[\s/>])|(?P<comment><!(?=--))|-->",
    _REGEX_FLAGS,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{8})0*([0-9]{1,8})[0-9]*+")


def decode_references(text: str) -> str:
    """Decode character references like `html.unescape`, but accept numeric references of any length.

    Truncating to eight significant digits is safe because such values are already outside the Unicode range.
    """
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _find_raw_text_end(source: str, position: int, tag: str) -> int:
    """Return the offset of the element's end tag. A script may contain a nested script element inside a comment."""
    if tag != "script":
        return _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
    state = None
    for token in _SCRIPT_TOKEN_PATTERN.finditer(source, position):
        match state, token.lastgroup:
            case "nested", "end":
                state = "comment"
            case _, "end":
                return token.start()
            case (None, "comment") | ("comment", "nested") | (_, None):
                state = token.lastgroup
    return len(source)


class Element:
    """A block-level element. `number` is its index in a pre-order traversal of the page."""

    __slots__ = ("number", "tag", "attributes", "parent", "depth")

    def __init__(
        self, number: int, tag: str, attributes: str, parent: "Element | None"
    ) -> None:
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent, self.depth = (parent, parent.depth + 1) if parent else (self, 0)


class Block(NamedTuple):
    """A block of visible text.

    `n_linked` counts the characters inside links. `shared_depth` counts the elements that have stayed open since
    the previous block.
    """

    text: str
    element: Element
    n_linked: int
    shared_depth: int


class _OpenTagStack:
    """A stack of open tags and their attributes. Closing a tag also closes every tag opened after it."""

    def __init__(self) -> None:
        self.stack, self.counts = [], Counter()

    def open(self, tag: str, attributes: str) -> None:
        if not attributes.endswith("/"):
            self.stack.append((tag, attributes))
            self.counts[tag] += 1

    def close(self, tag: str) -> bool:
        n_open = self.counts[tag]
        while n_open and self.counts[tag] == n_open:
            self.counts[self.stack.pop()[0]] -= 1
        return n_open > 0

    def clear(self) -> None:
        self.stack.clear()
        self.counts.clear()


class Page:
    """Parses any string into `elements` and `blocks`. Unmatched end tags are ignored, and missing ones are implied.

    An unknown tag is treated as inline unless it contains block-level elements, in which case it becomes their parent.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element(0, "", "", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces = []
        self._n_linked = 0
        self._shared_depth = 0
        self._link_holder: Element | None = None
        self._unknown = _OpenTagStack()
        self._drawing = _OpenTagStack()
        self._n_templates = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            is_end, tag, attributes = markup.groups("")
            position, tag = markup.end(), tag.lower()
            if (
                not tag
                or self._drawing.stack
                and self._stays_in_drawing(tag, is_end, attributes)
            ):
                continue
            if tag in _RAW_TEXT_END_PATTERNS:
                position = (
                    position if is_end else _find_raw_text_end(source, position, tag)
                )
            elif tag == "template":
                self._n_templates = max(self._n_templates + (-1 if is_end else 1), 0)
            elif tag == "svg" and not is_end:
                self._drawing.open(tag, attributes)
            elif not self._n_templates:
                self._add_tag(tag, is_end, attributes)
        self._add_text(source[position:])
        self._end_block(ends_element=True)

    def _stays_in_drawing(self, tag: str, is_end: str, attributes: str) -> bool:
        """Consume the tag and return True if it belongs to the open SVG. Otherwise close the SVG and return False."""
        in_integration_point = any(
            self._drawing.counts[name] for name in HTML_INTEGRATION_POINTS
        )
        if is_end and (
            self._drawing.close(tag)
            or not (self._open_tags[tag] or tag in ("a", "span", "template"))
        ):
            return True
        if not is_end and (in_integration_point or tag not in BREAKOUT_TAGS):
            self._drawing.open(tag, attributes)
            return True
        self._drawing.clear()
        return False

    def _add_text(self, text: str) -> None:
        if not (self._n_templates or self._drawing.stack):
            self._pieces.append(text)
            self._n_linked += len(text) if self._link_holder else 0

    def _add_tag(self, tag: str, is_end: str, attributes: str) -> None:
        if tag == "a":
            self._link_holder = self._current if "href" in attributes.lower() else None
        elif (
            tag in BLOCK_TAGS
            or is_end
            and not self._unknown.close(tag)
            and self._open_tags[tag]
        ):
            self._end_block(ends_element=bool(is_end))
            if is_end:
                self._close(tag)
            elif tag not in VOID_TAGS:
                self._open(tag, attributes)
        elif not (is_end or tag in INLINE_TAGS or tag in VOID_TAGS):
            self._unknown.open(tag, attributes)

    def _add_element(self, tag: str, attributes: str = "") -> Element:
        self.elements.append(
            Element(len(self.elements), tag, attributes, self._current)
        )
        return self.elements[-1]

    def _end_block(self, ends_element: bool) -> None:
        """Flush the buffered text as a block.

        As in a browser, text that shares a container with line breaks or other blocks gets an anonymous element.
        """
        if self._pieces:
            if text := " ".join("".join(map(decode_references, self._pieces)).split()):
                is_only_child = ends_element and self._current is self.elements[-1]
                container = (
                    self._current
                    if is_only_child or self._current.tag in TEXT_CONTAINER_TAGS
                    else self._add_element("text")
                )
                self.blocks.append(
                    Block(text, container, self._n_linked, self._shared_depth)
                )
                self._shared_depth = self._current.depth
            self._pieces, self._n_linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag in IMPLIED_END_TAGS.get(tag, _CLOSED_BY_ANY_BLOCK):
            self._close(self._current.tag)
        for start_tag in [*self._unknown.stack, (tag, attributes)]:
            self._current = self._add_element(*start_tag)
            self._open_tags[self._current.tag] += 1
        self._unknown.clear()

    def _close(self, tag: str) -> None:
        n_open = self._open_tags[tag]
        while n_open and self._open_tags[tag] == n_open:
            self._open_tags[self._current.tag] -= 1
            if self._current is self._link_holder:
                self._link_holder = None
            self._current = self._current.parent
            self._unknown.clear()
        self._shared_depth = min(self._shared_depth, self._current.depth)
