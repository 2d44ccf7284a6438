"""A subset of the CSS cascade covering text visibility and layout.

Supports type, class, ID and attribute selectors with descendant and child combinators. Other selectors, such
as ``:hover``, and rules nested in conditional at-rules, such as ``@media``, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

from marksheet.llm.html_tree import Element

# The simple selectors that match an element, such as "p", ".note", "#top", "[lang]" and "[lang=en]".
SimpleSelectors = frozenset[str]

_PROPERTIES = ("display", "text-align", "visibility", "white-space")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]++|\*|\[[\w-]++(?:=[^\]]*+)?\]")
_SELECTOR_STEP = re.compile(rf"\s*+(>?)\s*+((?:{_SIMPLE_SELECTOR.pattern})++)")
_SELECTOR = re.compile(rf"(?:\s*+>?\s*+(?:{_SIMPLE_SELECTOR.pattern}))++")


class _SelectorStep(NamedTuple):
    """A compound selector and whether it is preceded by a child combinator (``>``)."""

    names: SimpleSelectors
    is_child: bool


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: int
    name: str
    value: str


def get_simple_selectors(element: Element) -> SimpleSelectors:
    attributes = element.attributes
    class_selectors = (f".{name}" for name in attributes.get("class", "").split())
    attribute_selectors = (
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    return frozenset(
        [
            "*",
            element.tag,
            f"#{attributes.get('id', '')}",
            *class_selectors,
            *attribute_selectors,
        ]
    )


class Cascade:
    """A page's style rules, indexed by a simple selector from their last step to limit matching per element."""

    def __init__(self, sheets: Iterable[str]):
        self._rules: dict[
            str, dict[tuple[_SelectorStep, ...], dict[str, _Declaration]]
        ] = defaultdict(dict)
        for order, (selectors, css) in enumerate(
            chain.from_iterable(map(_parse_top_level_rules, sheets))
        ):
            declarations = _parse_declarations(css)
            for steps in filter(
                None, map(_parse_selector, selectors.split(",") if declarations else [])
            ):
                rule = self._rules[min(steps[-1].names)].setdefault(steps, {})
                for (name, important), value in declarations.items():
                    declaration = _Declaration(
                        important,
                        False,
                        _compute_specificity(steps),
                        order,
                        name,
                        value,
                    )
                    rule[name] = max(declaration, rule.get(name, declaration))

    @property
    def has_rules(self) -> bool:
        return bool(self._rules)

    def values(
        self, path: Sequence[SimpleSelectors], inline_css: str | None
    ) -> dict[str, str]:
        """Return the cascaded value of each property for the last element in a root-to-element ``path``."""
        candidates = [
            declaration
            for name in (path[-1] & self._rules.keys() if self._rules else ())
            for steps, rule in self._rules[name].items()
            if _matches_selector(steps, path)
            for declaration in rule.values()
        ]
        if inline_css:
            inline_declarations = _parse_declarations(inline_css).items()
            candidates += [
                _Declaration(important, True, (), 0, name, value)
                for (name, important), value in inline_declarations
            ]
        return {
            declaration.name: declaration.value for declaration in sorted(candidates)
        }


def _parse_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    parts = re.split(r"([{}])", _COMMENT.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "}" and depth == 1:
            yield selectors, text
        elif brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _parse_declarations(css: str) -> dict[tuple[str, bool], str]:
    """Return the last value of each supported property, keyed by name and ``!important`` flag."""
    declarations = {}
    for declaration in css.lower().split(";"):
        name, _, rest = declaration.partition(":")
        value, _, priority = rest.partition("!")
        if name.strip() in _PROPERTIES and value.strip():
            declarations[name.strip(), priority.strip() == "important"] = value.strip()
    return declarations


def _parse_selector(selector: str) -> tuple[_SelectorStep, ...]:
    """Parse a selector into steps, returning an empty tuple if it is unsupported."""

    def normalize(name: str) -> str:
        return re.sub("[\"']", "", name) if name[0] in ".#[" else name.lower()

    parts = (
        _SELECTOR_STEP.findall(selector.strip())
        if _SELECTOR.fullmatch(selector.strip())
        else []
    )
    return tuple(
        _SelectorStep(
            frozenset(map(normalize, _SIMPLE_SELECTOR.findall(compound))),
            bool(combinator),
        )
        for combinator, compound in parts
    )


def _compute_specificity(steps: Sequence[_SelectorStep]) -> tuple[int, int, int]:
    """Return the counts of ID selectors, class and attribute selectors, and type selectors."""
    prefixes = [name[0] for step in steps for name in step.names]
    return (
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        sum(map(str.isalpha, prefixes)),
    )


def _matches_selector(
    steps: Sequence[_SelectorStep], path: Sequence[SimpleSelectors]
) -> bool:
    candidate_depths = [len(path) - 1]
    for step in reversed(steps):
        matching_depths = [
            depth for depth in candidate_depths if step.names <= path[depth]
        ]
        if not matching_depths:
            return False
        candidate_depths = (
            [depth - 1 for depth in matching_depths if depth]
            if step.is_child
            else range(matching_depths[-1])
        )
    return True
