"""A lenient HTML tree builder that infers omitted tags, as a browser does."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

# Deeper elements are flattened into siblings, which preserves their text and bounds recursion.
MAX_DEPTH = 120


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = (HEADINGS | LISTS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp"
)
_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = tag_set("iframe noembed noframes noscript script style textarea title xmp")
_FOREIGN = tag_set("math svg")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_TABLE_CONTAINERS = ROW_GROUPS | tag_set("table tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | tag_set("button caption object")
_BLOCK_SCOPE = BLOCKS | _SCOPE
# Elements that belong in the head are hidden anyway, so these tags need no nodes of their own.
_DOCUMENT = tag_set("body head html")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_SCOPE),
    "li": ({"li"}, LISTS | _SCOPE),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "table": ({"table"}, CELLS | {"caption", "template"}),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _BLOCK_SCOPE - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)

    def attribute_text(self, name: str) -> str:
        """Return the attribute value with entities decoded, or an empty string if missing."""
        return _decode_entities(self.attributes.get(name, ""))


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse ``html`` and return its body, with entities decoded, and its ``style`` elements."""
    builder, styles, pos = _TreeBuilder(), [], 0
    while match := _MARKUP.search(html, pos):
        builder.text(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None or (tag := tag.lower()) in _DOCUMENT:
            if tag == "body":
                builder.root.attributes |= _parse_attributes(attributes)
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if tag in _RAW_TEXT and builder.is_open(tag):
            end = _RAW_TEXT_END[tag].search(html, pos).start()
            builder.text(
                _decode_entities(html[pos:end]) if tag == "textarea" else html[pos:end]
            )
            if tag == "style" and not builder.is_open("template"):
                styles.append(
                    Element(tag, _parse_attributes(attributes), [html[pos:end]])
                )
            pos = end
    builder.text(_decode_entities(html[pos:]))
    return builder.root, styles


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse an attribute string, keeping the first value for duplicate names."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid stack scans."""

    def __init__(self):
        self.root = Element("body")
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def is_open(self, tag: str) -> bool:
        return tag in self._depths

    def text(self, text: str) -> None:
        if text:
            if len(self._open) > MAX_DEPTH:
                self._resume()
            self._open[-1].children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _TABLE_PARTS and not self.is_open("table"):
            self.text(" ")
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in _TABLE_PARTS:
            self._pop_to(self._innermost(_TABLE_CONTAINERS | _TABLE_SCOPE) + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self.start("tr")

        element = Element(tag, _parse_attributes(raw_attributes))
        self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN or self._innermost(_FOREIGN)
        )
        if tag not in _VOID and not is_self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self.start(tag)
        elif tag == "p":
            if not self._close({tag}, _SCOPE):
                self.start(tag)
                self.end(tag)
        elif tag in _TABLE_PARTS or tag in _TABLE_SCOPE:
            self._close({tag}, _TABLE_SCOPE - {tag})
        elif tag in _BLOCK_SCOPE:
            self._close(HEADINGS if tag in HEADINGS else {tag}, _SCOPE - {tag})
        elif not self._close({tag}, _BLOCK_SCOPE):
            self._end_after_block(tag)

    def _end_after_block(self, tag: str) -> None:
        """Close an inline element that contains an open block, then reopen the block outside it."""
        block = self._open[self._innermost(BLOCKS)]
        if self._close({tag}, _SCOPE):
            self.start(block.tag)
            self._open[-1].attributes = block.attributes

    def _resume(self) -> None:
        """Continue a flattened element in a new sibling to preserve text order."""
        siblings = self._open[MAX_DEPTH - 1].children
        current = self._open[-1]
        if siblings[-1] is not current:
            self._open[-1] = Element(current.tag, current.attributes)
            siblings.append(self._open[-1])

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags`` along with its descendants.

        Return False if there is none, or if one of ``boundary_tags`` is open inside it.
        """
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        self._pop_to(depth)
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag, depths in self._depths.items() if tag in tags),
            default=0,
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
