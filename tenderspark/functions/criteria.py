"""Parse award criteria and their weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName, coalesce_to_empty, struct_of
from tenderspark.functions.text import cleaned, first_match

# A criterion is price-related if its title contains one of these keywords.
PRICE_KEYWORDS = ("price", "prix", "economico")


def parse_integer_weight(text: Column, round_up: Column) -> Column:
    """Parse a weight as an integer, truncating decimals unless ``round_up`` is true. Return null if invalid."""
    weight_text = cleaned(text)
    integer_part = first_match(weight_text, r"\A([0-9]{1,9})(?:[.,][0-9]+)?\z").cast(
        "bigint"
    )
    return integer_part + F.when(
        round_up & weight_text.rlike("[.,]0*[1-9]"), 1
    ).otherwise(0)


def extract_weighted_criteria(
    text: ColumnOrName, titles: ColumnOrName, weights: ColumnOrName, round_up: Column
) -> Column:
    """Extract criteria with a title and a positive weight as ``(title, weight, is_price_related)`` structs.

    Parses free text such as ``Price: 40 % Quality: 60 %``. If the text is missing, falls back to
    zipping the ``titles`` and ``weights`` arrays by position.
    """

    def build_criterion(title: Column, weight: Column) -> Column:
        return struct_of(
            title=cleaned(title),
            weight=parse_integer_weight(weight, round_up),
            is_price_related=F.lower(title).rlike("|".join(PRICE_KEYWORDS)),
        )

    text_pairs = F.transform(
        F.split(cleaned(text), "%"), lambda segment: F.split(segment, r":(?=[^:]*+\z)")
    )
    array_pairs = F.zip_with(
        titles, weights, lambda title, weight: F.array(title, weight)
    )
    criteria = F.transform(
        F.coalesce(text_pairs, array_pairs),
        lambda x: build_criterion(F.get(x, 0), F.get(x, 1)),
    )
    return coalesce_to_empty(
        F.filter(criteria, lambda x: F.isnotnull(x.title) & (x.weight > 0))
    )
