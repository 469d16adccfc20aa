"""Built-in column expressions for whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def as_bytes(text: Column) -> Column:
    """A text in UTF-8; null is empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def as_valid_text(text: Column) -> Column:
    """A text that Python can decode: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def sha256_digest(content: Column) -> Column:
    """The 32 bytes of a SHA-256: a key under which findings about a text can be stored without the text."""
    return F.unhex(F.sha2(content, 256))
