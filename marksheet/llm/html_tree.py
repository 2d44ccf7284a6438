"""Parse HTML into an element tree, inferring omitted optional tags.

Implements the parsing rules of the HTML standard that affect text placement. Parsing never fails and runs in
time linear in the page size.
"""

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from html import unescape

# Tag names grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr li listing main nav p plaintext pre search section summary table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base basefont br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript plaintext script style xmp".split()
)
_ESCAPABLE_RAW_TEXT_TAGS = frozenset("textarea title".split())
_FOREIGN_TAGS = frozenset("math svg".split())
_DEFAULT_SCOPE = frozenset("applet caption marquee object table td template th".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "col", "colgroup", "tr"}
_TABLE_SCOPE = frozenset({"table", "template"})
_PARAGRAPH_SCOPE = _DEFAULT_SCOPE | {"button"}
_INLINE_SCOPE = _DEFAULT_SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - {"address", "div", "p"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _INLINE_SCOPE),
    "button": ({"button"}, _DEFAULT_SCOPE),
    "li": ({"li"}, _ITEM_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["optgroup", "option"], ({"option"}, _INLINE_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _INLINE_SCOPE | {"ruby"})),
    "table": ({"table"}, _DEFAULT_SCOPE),
}

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 160

_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS | _ESCAPABLE_RAW_TEXT_TAGS
}
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: the ``body`` element tree, the first title and the stylesheet contents."""

    body: Element
    title: str | None
    styles: list[str]


def parse(html: str) -> Page:
    builder = _TreeBuilder()
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    position = 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(_unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end(tag)
        elif tag:
            is_open = builder.start(
                tag,
                dict(_parse_attributes(markup["attributes"])),
                markup["attributes"].endswith("/"),
            )
            if tag in ("listing", "pre", "textarea") and html.startswith(
                "\n", position
            ):
                position += 1
            if is_open and tag in _RAW_TEXT_ENDS:
                end = _RAW_TEXT_ENDS[tag].search(html, position).start()
                builder.add_text(
                    html[position:end]
                    if tag in _RAW_TEXT_TAGS
                    else _unescape(html[position:end])
                )
                position = end
    builder.add_text(_unescape(html[position:]))
    return builder.page


def _unescape(text: str) -> str:
    """Decode character references, first truncating long numeric ones to avoid Python's int conversion limit."""
    return unescape(_LONG_NUMERIC_CHARREF.sub(r"&#0\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(name, value)`` pairs in reverse order so a dict keeps the first of any duplicate attributes."""
    for name, *values in reversed(_ATTRIBUTE.findall(source)):
        yield name.lower(), _unescape("".join(values))


class _TreeBuilder:
    """Build the element tree using a stack of open elements.

    Head content is never rendered, so the head and body share a single root.
    """

    def __init__(self):
        self.page = Page(Element("body"), None, [])
        self._stack = [self.page.body]
        self._open = Counter()

    def add_text(self, text: str) -> None:
        tag = self._stack[-1].tag
        if tag == "style":
            self.page.styles += (
                []
                if self._open["template"] or "media" in self._stack[-1].attributes
                else [text]
            )
        elif tag == "title" and self.page.title is None and not self._open["svg"]:
            self.page.title = text
        elif text and not (tag in _TABLE_STRUCTURE_TAGS and text.isspace()):
            self._attach(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> bool:
        """Handle a start tag and return whether the element remains open."""
        if tag == "body":
            self.page.body.attributes = self.page.body.attributes or attributes
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag)
        ):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _PARAGRAPH_SCOPE)
        if len(self._stack) > _MAX_DEPTH or (
            tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS
        ):
            self._pop_to(len(self._stack) - 1)
        element = Element(tag, attributes)
        self._attach(element)
        if tag in _VOID_TAGS or (
            self_closing
            and (
                tag in _FOREIGN_TAGS or any(self._open[name] for name in _FOREIGN_TAGS)
            )
        ):
            return False
        self._stack.append(element)
        self._open[tag] += 1
        return True

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "p":
            if not self._close({tag}, _PARAGRAPH_SCOPE):
                self._attach(Element(tag))
        elif tag == "template":
            self._close({tag}, set())
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "li":
            self._close({tag}, _DEFAULT_SCOPE | LIST_TAGS)
        elif (
            tag in _INLINE_SCOPE or tag in _FOREIGN_TAGS or tag in ("button", "select")
        ):
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _DEFAULT_SCOPE)
        elif not self._close({tag}, _INLINE_SCOPE) and (
            depth := self._depth_of({tag}, _DEFAULT_SCOPE)
        ):
            # Misnested inline end tag: keep the inner block open, but put content after it outside the inline element.
            self._open[self._stack.pop(depth).tag] -= 1

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element, moving non-cell table content before the table (foster parenting)."""
        needs_foster_parent = self._stack[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(node, str) or node.tag not in _TABLE_PART_TAGS
        )
        if needs_foster_parent and (depth := self._depth_of({"table"}, set())):
            self._stack[depth - 1].children.insert(-1, node)
        else:
            self._stack[-1].children.append(node)

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements still open under a table part's parent, inserting an implied row if a cell needs one."""
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else {"table"}
        )
        depth = self._depth_of(parent_tags, {"template"})
        if depth:
            self._pop_to(depth + 1)
            if tag in CELL_TAGS and self._stack[-1].tag != "tr":
                self.start("tr", {})
        return bool(depth)

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        depth = self._depth_of(tags, scope)
        if depth:
            self._pop_to(depth)
        return bool(depth)

    def _depth_of(self, tags: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found within ``scope``."""
        if any(map(self._open.get, tags)):
            for depth in range(len(self._stack) - 1, 0, -1):
                if self._stack[depth].tag in tags:
                    return depth
                if self._stack[depth].tag in scope:
                    break
        return 0

    def _pop_to(self, size: int) -> None:
        while len(self._stack) > size:
            self._open[self._stack.pop().tag] -= 1
