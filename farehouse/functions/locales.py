"""Parse user locales such as `es-AR`, preserving case and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def locale_language(locale: Column) -> Column:
    """Extract the language code (everything before the first hyphen)."""
    return F.split_part(locale, F.lit("-"), F.lit(1))


def locale_country(locale: Column) -> Column:
    """Extract the country code (the second hyphen-separated part), or '' if it is missing."""
    return F.split_part(locale, F.lit("-"), F.lit(2))
