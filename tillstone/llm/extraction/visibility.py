"""Element visibility, resolved from tags, attributes and the page's own CSS rules."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from tillstone.llm.extraction import elements
from tillstone.llm.extraction.tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?([.#][\w-]++)?")
# CSS specificity weights, used to resolve conflicting declarations of a property.
_BY_TAG = 1
_BY_CLASS = 10
_BY_ID = 100
_INLINE = 1000

RankedDeclarations = dict[str, tuple[bool, int, int, str]]


class Styles:
    """A page's top-level CSS rules that select by tag, class, id, ``tag.class`` or ``tag#id``.

    More complex selectors are ignored, as are ``@media`` rules, which depend on the device.
    """

    def __init__(self, style_sheets: Iterable[str]) -> None:
        self._rules: dict[str, RankedDeclarations] = {}
        rules = (
            rule for sheet in style_sheets for rule in _iter_top_level_rules(sheet)
        )
        for order, (selectors, body) in enumerate(rules):
            declarations = _parse_declarations(body)
            for selector in selectors.split(",") if declarations else ():
                if match := _SIMPLE_SELECTOR.fullmatch(selector.strip()):
                    tag, name = match.groups("")
                    specificity = (
                        _BY_TAG * bool(tag)
                        + {".": _BY_CLASS, "#": _BY_ID, "": 0}[name[:1]]
                    )
                    rule = self._rules.setdefault(tag.lower() + name, {})
                    _apply_cascade(
                        rule, _rank_declarations(declarations, specificity, order)
                    )

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's own ``display``, ``visibility`` and ``white-space``, where set."""
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in elements.UNRENDERED or "hidden" in attributes or is_closed_dialog:
            return {"display": "none"}
        if not self._rules and "style" not in attributes:
            return {}
        resolved = _rank_declarations(
            _parse_declarations(attributes.get("style", "")), _INLINE, 0
        )
        classes = (f".{name}" for name in attributes.get("class", "").split())
        for name in ("", *classes, "#" + attributes.get("id", "")):
            _apply_cascade(resolved, self._rules.get(tag + name, {}))
            if name:
                _apply_cascade(resolved, self._rules.get(name, {}))
        return {name: declaration[-1] for name, declaration in resolved.items()}


def _parse_declarations(body: str) -> dict[str, tuple[bool, str]]:
    matches = _DECLARATION.findall(body.lower())
    return {name: (bool(important), value) for name, value, important in matches}


def _rank_declarations(
    declarations: dict[str, tuple[bool, str]], specificity: int, order: int
) -> RankedDeclarations:
    return {
        name: (important, specificity, order, value)
        for name, (important, value) in declarations.items()
    }


def _apply_cascade(
    resolved: RankedDeclarations, candidates: RankedDeclarations
) -> None:
    for name, candidate in candidates.items():
        resolved[name] = max(candidate, resolved.get(name, candidate))


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each rule outside any at-rule."""
    parts = re.split(r"([{}])", _COMMENT.sub("", sheet))
    depth, selectors = 0, ""
    for text, brace in zip(parts[0::2], parts[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2].strip()
        elif brace == "}" and depth == 1 and not selectors.startswith("@"):
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
