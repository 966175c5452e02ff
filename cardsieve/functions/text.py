"""String trimming helpers and predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is the ideographic space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same set for a regex character class. Listing each character would match five times slower.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# Label values that indicate fraud.
TRUE_STRINGS = ("1", "true", "yes")


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(text: Column) -> Column:
    """Check whether a string contains a non-whitespace character; null for null input."""
    return text.rlike(f"[^{WHITE_SPACE_CLASS}]")


def stripped_or_empty(text: Column) -> Column:
    """Strip surrounding whitespace and replace null with an empty string."""
    return F.coalesce(strip(text), F.lit(""))


def first_non_empty(*columns: Column) -> Column:
    """Return the first string that is neither null nor empty."""
    return F.coalesce(*(F.when(text != "", text) for text in columns))


def says_true(text: Column) -> Column:
    """Check whether a label indicates fraud, ignoring case. Never null."""
    return F.lower(stripped_or_empty(text)).isin(*TRUE_STRINGS)
