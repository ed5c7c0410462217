"""Extract buyer contact details from free text with labelled lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderspark.functions.arrays import ColumnOrName
from tenderspark.functions.text import (
    cleaned,
    first_match,
    null_if_empty,
    extract_after_label,
)

EMAIL_PATTERN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
MIN_PHONE_DIGITS = 9
ADDRESS_LABELS = ("Street:", "Postcode:", "City:")


def extract_email(text: ColumnOrName) -> Column:
    return first_match(text, EMAIL_PATTERN, 0)


def extract_phone_number(text: ColumnOrName) -> Column:
    """Extract an unformatted national phone number from the contact line.

    Falls back to all digits on the line if there are at least ``MIN_PHONE_DIGITS``.
    """
    line = extract_after_label(text, "Contact:")
    national = first_match(line, f"(?<![0-9])([0-9]{{{MIN_PHONE_DIGITS}}})(?![0-9])")
    return F.coalesce(
        national,
        first_match(
            F.regexp_replace(line, "[^0-9]", ""), f"([0-9]{{{MIN_PHONE_DIGITS},}})"
        ),
    )


def extract_postal_address(text: ColumnOrName) -> Column:
    return null_if_empty(
        F.concat_ws(
            ", ", *(extract_after_label(text, label) for label in ADDRESS_LABELS)
        )
    )


def company_id(text: ColumnOrName) -> Column:
    """Extract the tax ID, stripping the ``RO`` country prefix used by Romanian buyers."""
    return cleaned(F.replace(extract_after_label(text, "Tax ID:"), F.lit("RO")))
