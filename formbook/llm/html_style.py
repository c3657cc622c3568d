"""The subset of the CSS cascade that determines whether and how an element's text is rendered.

Supports tag, class, id and attribute selectors with descendant and child combinators. Other
selectors, such as ``a:hover``, never match, nor do rules whose media query targets only some screens.
"""

import re
from collections import defaultdict
from typing import NamedTuple

from formbook.llm.html_tree import Element

# The simple selectors that an element matches, or that a compound selector requires.
SimpleSelectors = frozenset[str]

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_SIMPLE_SELECTOR = r"""[.#]?[\w-]++|\*|\[[\w-]++(?:=["']?[\w-]*+["']?)?\]"""
_SELECTOR = re.compile(
    rf"(?:{_SIMPLE_SELECTOR})++(?:(?:\s*+>\s*+|\s++)(?:{_SIMPLE_SELECTOR})++)*+"
)
_SCREEN_MEDIA_QUERIES = {"", "all", "screen", "only screen"}


class _Rule(NamedTuple):
    """A CSS rule. ``steps`` holds (compound selector, has child combinator) pairs, right to left."""

    steps: list[tuple[SimpleSelectors, bool]]
    rank: tuple[int, ...]
    declarations: list[tuple[str, str, str]]

    def matches(self, ancestry: tuple[SimpleSelectors, ...]) -> bool:
        positions = [0]
        for required, is_direct_child in self.steps:
            positions = [
                pos + 1
                for pos in positions
                if pos < len(ancestry) and required <= ancestry[pos]
            ]
            if not positions:
                return False
            if not is_direct_child:
                positions = range(positions[0], len(ancestry))
        return True


class StyleSheet:
    """The rules from a page's ``style`` elements, each indexed by a simple selector it requires."""

    def __init__(self, styles: list[Element]):
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        self._count = 0
        for style in styles:
            if _matches_all_screens(style.attributes.get("media", "")):
                self._read("".join(style.children))

    def __bool__(self) -> bool:
        return bool(self._rules)

    def declarations(
        self, ancestry: tuple[SimpleSelectors, ...], inline_style: str
    ) -> dict[str, str]:
        """Return an element's cascaded values, given its simple selectors followed by its ancestors'.

        Precedence is ``!important``, then inline styles, then specificity, then source order.
        """
        candidates = (
            rule for selector in ancestry[0] for rule in self._rules.get(selector, ())
        )
        rules = sorted(
            (rule for rule in candidates if rule.matches(ancestry)),
            key=lambda r: r.rank,
        )
        declarations = [
            declaration for rule in rules for declaration in rule.declarations
        ]
        declarations += _DECLARATION.findall(inline_style.lower())
        return {
            name: value
            for name, value, _ in sorted(declarations, key=lambda d: bool(d[2]))
        }

    def _read(self, css: str) -> None:
        preludes, conditional_stack = [], [False]
        parts = re.split("([{}])", _COMMENT.sub("", css))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                preludes.append(prelude := text.rpartition(";")[2].strip())
                media_matches = prelude.startswith("@media") and _matches_all_screens(
                    prelude[len("@media") :]
                )
                conditional_stack.append(conditional_stack[-1] or not media_matches)
            elif preludes:
                selectors = preludes.pop()
                declarations = _DECLARATION.findall(text.lower())
                conditional_stack.pop()
                if declarations and not conditional_stack[-1]:
                    for selector in selectors.split(","):
                        self._add(selector.strip(), declarations)

    def _add(self, selector: str, declarations: list[tuple[str, str, str]]) -> None:
        if not _SELECTOR.fullmatch(selector):
            return
        steps = [
            (
                frozenset(
                    map(_normalize_selector, re.findall(_SIMPLE_SELECTOR, compound))
                ),
                bool(combinator),
            )
            for combinator, compound in reversed(
                re.findall(r"(>\s*)?([^\s>]+)", selector)
            )
        ]
        prefixes = [
            simple[0] for required, _ in steps for simple in required if simple != "*"
        ]
        self._count += 1
        rank = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            len(prefixes),
            self._count,
        )
        self._rules[min(steps[0][0])].append(_Rule(steps, rank, declarations))


def get_simple_selectors(element: Element) -> SimpleSelectors:
    selectors = ["*", element.tag]
    for name, value in element.attributes.items():
        selectors += f"[{name}]", f"[{name}={value.lower()}]"
        if name in ("id", "class"):
            selectors += (
                ("#" if name == "id" else ".") + token for token in value.split()
            )
    return frozenset(selectors)


def _normalize_selector(trait: str) -> str:
    """Lowercase a simple selector and strip its quotes, leaving class and id selectors unchanged."""
    return trait if trait[0] in ".#" else re.sub("[\"']", "", trait.lower())


def _matches_all_screens(media: str) -> bool:
    return any(
        query.strip() in _SCREEN_MEDIA_QUERIES for query in media.lower().split(",")
    )
