"""Resolve links on portal pages to notice URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, let
from tenderspark.functions.text import after, before, cleaned, null_if_empty

ID_PARAMETER_PATTERN = r"(?:\A|&)id(?:=([^&]*+))?(?:&|\z)"


def resolve_link(link: ColumnOrName, profile: Column) -> Column:
    """Resolve an absolute, relative or JavaScript link to a URL. Return null if it cannot be resolved.

    Relative links are appended to the profile's ``base_url``. For JavaScript links, the first quoted
    argument is substituted into the profile's ``url_template``.
    """

    def resolve(href: Column) -> Column:
        script_arg = F.when(
            href.rlike("'[^']*'"), F.regexp_extract(href, "'([^']*)'", 1)
        )
        return (
            F.when(href.startswith("#"), None)
            .when(href.rlike(r"\Ahttps?://"), href)
            .when(
                href.startswith("javascript:"),
                F.replace(profile["url_template"], F.lit("{id}"), script_arg),
            )
            .otherwise(
                F.concat(
                    profile["base_url"], F.lit("/"), F.regexp_replace(href, r"\A/+", "")
                )
            )
        )

    return let(cleaned(link), resolve)


def extract_url_id(url: ColumnOrName) -> Column:
    """Extract the URL's first ``id`` query parameter, falling back to the last path segment if there is none."""
    url_without_fragment = before(url, "#")
    query = after(url_without_fragment, "?")
    last_segment = F.substring_index(before(url_without_fragment, "?"), "/", -1)
    return null_if_empty(
        F.when(
            query.rlike(ID_PARAMETER_PATTERN),
            F.regexp_extract(query, ID_PARAMETER_PATTERN, 1),
        ).otherwise(last_segment)
    )
