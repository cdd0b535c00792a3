"""Decode and normalize the codes in admission records."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ltrim, trim, upper, when

from landfall.functions.numbers import truncate_to_int

# Labels for travel mode and visa codes, and the fallback label for unknown codes.
TRAVEL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}
NOT_REPORTED = "Not Reported"


def decode(code: Column, labels: Mapping[object, str], default: str) -> Column:
    """Map `code` to its label by exact match, using `default` for unknown or null codes."""
    matches = [when(code == value, label) for value, label in labels.items()]
    return coalesce(*matches, lit(default))


def decode_travel_mode(code: Column) -> Column:
    """Map a travel mode code to Air, Sea, Land or Not Reported."""
    return decode(code, TRAVEL_MODES, NOT_REPORTED)


def decode_visa(code: Column) -> Column:
    """Map a visa code to Business, Pleasure, Student or Not Reported."""
    return decode(code, VISA_CATEGORIES, NOT_REPORTED)


def code_text(number: Column) -> Column:
    """Cast a numeric code to the unpadded string used in lookup tables, e.g. 417.0 to '417'."""
    return truncate_to_int(number).cast("string")


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros, e.g. '00120' becomes '120'."""
    return ltrim(text, lit("0"))


def normalize_code(text: Column) -> Column:
    """Normalize a manually entered code: uppercase it, trim spaces and strip leading zeros."""
    return strip_leading_zeros(trim(upper(text)))
