"""HTML element categories for parsing and rendering, as defined by the HTML Standard."""

from __future__ import annotations


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
# Raw text is not parsed as markup. Character references are decoded only in escapable raw text.
RAW_TEXT = _tag_set("iframe noembed noframes noscript script style xmp")
ESCAPABLE_RAW_TEXT = _tag_set("textarea title")
FOREIGN = _tag_set("math svg")

HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
PREFORMATTED = _tag_set("listing pre textarea xmp")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
TABLE_CONTAINERS = ROW_GROUPS | _tag_set("table tr")
TABLE_PARTS = ROW_GROUPS | CELLS | _tag_set("caption tr")

# Blocks with a vertical margin, followed by all elements that render on their own lines.
MARGIN_BLOCKS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = MARGIN_BLOCKS | _tag_set(
    """address article aside center dd details dialog div dt fieldset figcaption footer form header
    hgroup legend li main nav search section summary"""
)
LINE_BREAKING = BLOCKS | _tag_set("caption optgroup option textarea")

# An end tag cannot close elements outside the nearest scope boundary.
SCOPE_BOUNDARIES = CELLS | _tag_set(
    "applet button caption marquee object table template"
)
FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")

# Never rendered, or rendered only as a fallback when scripts, frames or media are unsupported.
UNRENDERED = _tag_set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video"""
)
