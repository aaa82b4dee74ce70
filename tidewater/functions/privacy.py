"""Expressions that find or hide personal data."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str

# Patterns for personal data in free text. (?U) makes \s and \d follow Unicode.
# email: characters other than whitespace and '@', '@', then such characters
#   containing a dot that is neither first nor last;
# phone: '+' and 7 to 15 digits, single spaces allowed between digits;
# personal code: exactly 11 digits starting with 1-6, no digit right before or after.
EMAIL_PATTERN = r"(?U)[^\s@]+@[^\s@]+\.[^\s@]+"
PHONE_PATTERN = r"(?U)\+\d(?: ?\d){6,14}"
PERSONAL_CODE_PATTERN = r"(?U)(?<!\d)[1-6]\d{10}(?!\d)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_matches(c: ColumnOrName, pattern: str) -> Column:
    """Non-overlapping matches scanned left to right; 0 for NULL text."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(pattern)), F.lit(0)).cast("int")


def mask_email(c: ColumnOrName) -> Column:
    """Keep the first character of the local part and the domain: ``j***@example.com``.

    The local part is everything before the last '@'. A value without '@'
    becomes ``***``. Masking a masked value changes nothing.
    """
    c = _col(c)
    at = F.length(c) - F.locate("@", F.reverse(c)) + 1
    local_first = F.substring(c, 1, 1)
    domain = c.substr(at + 1, F.length(c))
    masked = F.concat(F.when(at > 1, local_first).otherwise(F.lit("")), F.lit("***@"), domain)
    return F.when(c.isNull(), None).when(F.locate("@", c) == 0, F.lit("***")).otherwise(masked)


def mask_phone(c: ColumnOrName, keep_last: int = 4) -> Column:
    """Replace every digit except the last ``keep_last`` digits with ``*``; other characters stay."""
    return F.regexp_replace(_col(c), r"\d(?=(?:\D*\d){%d})" % keep_last, "*")
