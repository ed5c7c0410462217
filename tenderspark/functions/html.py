"""Regex-based parsing of non-nested HTML. Portal markup is too malformed for an XML parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName
from tenderspark.functions.text import WHITE_SPACE, all_matches, cleaned

# Decode the ampersand last to avoid double-decoding entities.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": "\u00a0",
    "&amp;": "&",
}


def extract_elements(html: ColumnOrName, *tags: str) -> Column:
    """Extract the outer HTML of each element matching ``tags`` (case-insensitive), up to its next closing tag.

    Unclosed elements are ignored. Later elements with the same tag must also be unclosed, so they
    are skipped in one pass to avoid scanning to the end of the page for each.
    """
    tag_regex = "|".join(tags)
    closed = r"<[^>]*+>.*?</\1\s*>"
    unclosed = rf".+?(?=<(?!\1[\s>])(?:{tag_regex})[\s>]|\z)"
    return F.array_remove(
        all_matches(html, rf"(?is)(?=<({tag_regex})[\s>])(?:({closed})|{unclosed})", 2),
        "",
    )


def decode_entities(text: ColumnOrName) -> Column:
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def html_text(html: ColumnOrName) -> Column:
    """Convert HTML to plain text: strip tags, decode entities and collapse whitespace."""
    text = decode_entities(F.regexp_replace(html, "<[^>]*+>", " "))
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]++", " "))


def extract_element_texts(html: ColumnOrName, *tags: str) -> Column:
    """Extract the plain text of each closed element matching ``tags``, in document order."""
    return F.transform(extract_elements(html, *tags), html_text)


def extract_first_href(html: ColumnOrName) -> Column:
    """Extract and clean the first anchor's ``href``. Only quoted attribute values are matched."""
    anchor = F.regexp_extract(html, r"(?i)<a(?:\s[^>]*+)?>", 0)
    return cleaned(
        decode_entities(
            F.regexp_extract(anchor, r"""(?is)\shref\s*=\s*(["'])(.*?)\1""", 2)
        )
    )
