"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize into lowercase runs of letters. Han text has no spaces, so split it by character."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"[\p{L}&&\P{IsHan}]++|\p{IsHan}"), 0
    )
