"""Column functions for extracting elements, attributes, scripts and plain text from HTML.

Everything runs in the JVM, except that values with rare entities and unusual links fall back to
Python UDFs that use the standard library. Entity decoding and link resolution therefore cannot be
used inside an array lambda, and elements must be extracted in an earlier step (``with_computed``)
before they are passed to those functions.
"""

import html
import re
from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from lokerlens.functions import arrays, text
from lokerlens.functions.batched import arrow_batched

# Unclosed constructs are matched through to the end of the input. Otherwise the regex would fail
# and retry at every later opening, which takes quadratic time on malformed HTML.
# The replacements restore this unclosed remainder from capture group 1.
_TAG = r"(?=<)(?:<[^>]++>|(<[^>]*+\z))"
_BLOCK_TAG = rf"<\s*+/?\s*+(?:p|div|li)(?!{text.WORD_CHARACTER})[^>]*+"
_LINE_BREAK = rf"(?Ui)(?=<)(?:<\s*+br\s*+/?>|{_BLOCK_TAG}>|({_BLOCK_TAG}\z))"

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s>=]++(?:\s*+=\s*+{_VALUE})?+"
_TAG_END = rf"(?:\s*+{_ATTRIBUTE})*+\s*+(?:>|\z)"

# Comments, and scripts or styles containing '<', may hold tag-like text that is not an element.
_COMMENT = r"!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = r"(script|style)\b[^>]*+>?+[^<]*+(?!</\1).*?(?:</\1\s*>|\z)"
_NON_CONTENT_PATTERN = f"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE})"

# Entities decoded in the JVM. '&amp;' must come last to avoid double decoding.
_COMMON_ENTITIES = ("lt", "gt", "quot", "#39", "nbsp", "middot", "copy", "amp")
_RARE_ENTITY = rf"&(?!(?:{'|'.join(_COMMON_ENTITIES)});|[ \n]|\z)"

# An absolute or root-relative URL that needs no normalisation.
_PLAIN_LINK = r"\A(?:https?://[\w.-]++)?(?:/[\w%~-][\w.%~-]*+)++/?(?:\?(?:[\w=%.+~-]++|&amp;)++)?\z"


def decode_entities(value: Column) -> Column:
    """Decode one level of named and numeric HTML5 entities."""
    fallback_value = regexp_substr(value, lit(rf"(?s)\A(?=.*?{_RARE_ENTITY}).*"))
    return coalesce(
        arrow_batched(StringType())(_unescape)(fallback_value),
        _decode_common_entities(value),
    )


def decode_entities_in_array(values: Column) -> Column:
    """Decode the entities in each string of an array, as in :func:`decode_entities`."""

    @arrow_batched(ArrayType(StringType()))
    def unescape_array(texts: list[str]) -> list[str]:
        return [_unescape(value) for value in texts]

    fallback_values = when(array_join(values, " ").rlike(_RARE_ENTITY), values)
    return coalesce(
        unescape_array(fallback_values), transform(values, _decode_common_entities)
    )


def resolve_link(href: Column, base_url: str) -> Column:
    """Resolve a raw ``href`` to an absolute URL. Empty and malformed links are only decoded."""

    @arrow_batched(StringType())
    def resolve(raw_href: str) -> str:
        link = " ".join(_unescape(raw_href).split())
        try:
            return link and urljoin(base_url, link)
        except ValueError:
            return link

    def resolve_plain_link(link: Column) -> Column:
        origin = lit(
            urlsplit(base_url)._replace(path="", query="", fragment="").geturl()
        )
        return when(link.startswith("/"), concat(origin, link)).otherwise(link)

    fallback_href = when(~href.rlike(_PLAIN_LINK), href)
    return coalesce(
        resolve(fallback_href),
        arrays.bind_once(_decode_common_entities(href), resolve_plain_link),
    )


def _decode_common_entities(value: Column) -> Column:
    for name in _COMMON_ENTITIES:
        value = replace(value, lit(f"&{name};"), lit(html.unescape(f"&{name};")))
    return value


def _unescape(value: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and thousands exceed Python's int parsing limit.
    """
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", value))


def replace_tags_with_spaces(markup: Column) -> Column:
    """Replace every tag in ``markup`` with a space."""
    return regexp_replace(markup, _TAG, "$1 ")


def inline_text(markup: Column) -> Column:
    """Convert HTML to a single line of plain text."""
    return text.squeeze(decode_entities(replace_tags_with_spaces(markup)))


def block_text(markup: Column | str) -> Column:
    """Convert HTML to plain text with one line per paragraph, div or list item; '' for null.

    Entities are decoded first, because job boards often return escaped HTML.
    """
    content = decode_entities(text.or_empty(markup))
    for pattern, replacement in (
        (_LINE_BREAK, "$1\n"),
        (_TAG, "$1 "),
        (r"(?U)\n\s*\n", "\n"),
        (r"[ \t\r\f\x0B](?:[ \t\r\f\x0B]+|(?<! ))", " "),
    ):
        content = regexp_replace(content, pattern, replacement)
    return text.strip(content)


def scripts(page: Column, attribute_name: str, value: str) -> Column:
    """Extract the trimmed content of each script whose ``attribute_name`` equals ``value``."""
    opening_tag_pattern = f"<script{_NAME_END}{_TAG_END}"
    escaped_value = re.escape(value)
    attribute_pattern = (
        r"\A<script"
        + _attribute_prefix_pattern(attribute_name)
        + f"""(?:"{escaped_value}"|'{escaped_value}')"""
    )
    all_scripts = regexp_extract_all(
        page, lit(f"{opening_tag_pattern}(?:[^<]++|<(?!/script>))*+(?:</script>)?"), 0
    )

    def is_match(script: Column) -> Column:
        return script.rlike(attribute_pattern) & script.endswith("</script>")

    def extract_content(script: Column) -> Column:
        return regexp_extract(
            script, rf"\A{opening_tag_pattern}(?Us)\s*+(.*\S)?\s*+</script>\z", 1
        )

    return transform(F.filter(all_scripts, is_match), extract_content)


def strip_comments_and_scripts(page: Column | str) -> Column:
    """Remove comments, plus any scripts and styles whose content could be mistaken for elements."""
    return regexp_replace(text.or_empty(page), _NON_CONTENT_PATTERN, " ")


def elements(markup: Column, *selectors: str) -> Column:
    """Return the elements that match any selector ('tag' or 'tag.class'), in document order.

    Each element spans from its opening tag up to its matching closing tag, at any nesting depth,
    or to the end of ``markup`` if it is unclosed.
    """
    tag_names = "|".join(sorted({selector.partition(".")[0] for selector in selectors}))
    tag_pattern = f"/?(?i:{tag_names}){_NAME_END}"
    selector_pattern = r"\A(?:" + "|".join(map(_opening_tag_pattern, selectors)) + ")"

    def extract_elements(pieces: Column) -> Column:
        def extract_element_at(piece: Column, index: Column) -> Column:
            remaining_pieces = F.slice(pieces, index + 1, size(pieces))
            return when(
                piece.rlike(selector_pattern),
                arrays.bind_once(remaining_pieces, _join_until_closing_tag),
            )

        return array_compact(transform(pieces, extract_element_at))

    piece_pattern = f"<{tag_pattern}(?:[^<]++|<(?!{tag_pattern}))*+"
    return arrays.bind_once(
        regexp_extract_all(markup, lit(piece_pattern), 0), extract_elements
    )


def first_element(markup: Column, *selectors: str) -> Column:
    """Return the first match from :func:`elements`, or null if there is none."""
    return get(elements(markup, *selectors), 0)


def inner_markup(element: Column) -> Column:
    """Strip the opening tag from an element."""
    return regexp_extract(element, rf"(?s)\A<{_TAG_END}(.*)", 1)


def attribute(element: Column, name: str) -> Column:
    """Extract an undecoded attribute value from an element's opening tag; '' if it is missing."""
    value_pattern = r"""["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return text.or_empty(
        regexp_extract(
            element,
            r"\A<" + _attribute_prefix_pattern(f"(?i:{name})") + value_pattern,
            1,
        )
    )


def _attribute_prefix_pattern(attribute_name: str) -> str:
    """Build a regex that skips other attributes and stops before the named attribute's value."""
    assignment = rf"{attribute_name}\s*+=\s*+"
    return rf"(?:\s*+(?!{assignment}){_ATTRIBUTE})*+\s*+{assignment}"


def _opening_tag_pattern(selector: str) -> str:
    tag_name, _, css_class = selector.partition(".")
    tag_start = f"<(?i:{tag_name}){_NAME_END}"
    if not css_class:
        return tag_start
    preceding_classes = r"""(?:"(?:[^"]*\s)?|'(?:[^']*\s)?)?"""
    return (
        tag_start
        + _attribute_prefix_pattern("(?i:class)")
        + preceding_classes
        + re.escape(css_class)
        + r"""[\s"'>]"""
    )


def _join_until_closing_tag(pieces: Column) -> Column:
    """Concatenate fragments, each starting with a tag, up to the first one's matching end tag."""
    closing_indices = array_compact(
        transform(pieces, lambda piece, index: when(piece.startswith("</"), index))
    )
    # The matching closing tag is the first at which the opening and closing tag counts are equal.
    end_index = get(
        F.filter(
            closing_indices, lambda index, closed_count: index == closed_count * 2 + 1
        ),
        0,
    )
    return array_join(F.slice(pieces, 1, coalesce(end_index, size(pieces))), "")
