"""Business rules for order headers. Each expression references header columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwatch.functions.text import contains_any
from parcelwatch.settings import Settings

MIN_PHONE_DIGITS = 7


def is_international(settings: Settings) -> Column:
    """Return whether the untrimmed country matches no domestic spelling, or null if the country is null."""
    return ~F.lower("shipping_country").isin(
        [country.lower() for country in settings.domestic_countries]
    )


def is_po_box(settings: Settings) -> Column:
    """Return whether the first address line contains a PO box phrase."""
    return contains_any("shipping_address_line1", settings.po_box_phrases)


def normalize_buyer_email() -> Column:
    """Trim and lowercase the buyer's email. Return null for blanks and placeholders without an ``@``."""
    email = F.lower(F.trim("buyer_email_address"))
    return F.when(email.contains("@"), email)


def normalize_billing_phone() -> Column:
    """Extract the billing phone's digits. Return null if there are too few or they are all identical."""
    digits = F.regexp_replace("billing_daytime_phone", "[^0-9]", "")
    return F.when(digits.rlike(rf"\A(?!(.)\1*+\z).{{{MIN_PHONE_DIGITS}}}"), digits)


def normalize_address() -> Column:
    """Normalize the first address line to lowercase alphanumeric tokens separated by single spaces."""
    return F.trim(
        F.regexp_replace(F.lower("shipping_address_line1"), r"[^\p{L}\p{Nd}]+", " ")
    )
