"""Text expressions: key normalisation, whitespace, title case, name parts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c: ColumnOrName, case: str = "lower") -> Column:
    """Trim surrounding spaces and fold case, for matching ids and emails across sources."""
    trimmed = F.trim(_col(c))
    return F.upper(trimmed) if case == "upper" else F.lower(trimmed)


def squish(c: ColumnOrName) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim the ends."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def safe_name(c: ColumnOrName) -> Column:
    """Replace every character that is not a letter, digit or underscore with ``_``."""
    return F.regexp_replace(_col(c), r"[^\p{L}\p{N}_]", "_")


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``jean-luc o'neil`` becomes ``Jean-Luc O'Neil``. Spark's ``initcap`` only
    starts words after spaces, so the text is split after each separator, each
    piece is capitalised and the pieces are joined again.
    """
    pieces = F.split(_col(c), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")


def capitalize_first(c: ColumnOrName) -> Column:
    """First character upper case, the rest lower case (``'europe'`` -> ``'Europe'``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def first_word(c: ColumnOrName) -> Column:
    """First space-separated word of an already squished name."""
    return F.try_element_at(F.split(_col(c), " ", 2), F.lit(1))


def rest_words(c: ColumnOrName) -> Column:
    """Everything after the first word of a squished name, or '' when there is none."""
    return F.coalesce(F.try_element_at(F.split(_col(c), " ", 2), F.lit(2)), F.lit(""))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by a space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode characters."""
    return F.length(_col(c))


def format_code(prefix: str, n: ColumnOrName, width: int) -> Column:
    """Code padded with zeros to ``width`` digits, such as ``SKU-00042``; longer numbers stay whole."""
    digits = _col(n).cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), F.lit("0")))


def hash_code(cols: list[ColumnOrName], n: int = 8) -> Column:
    """Upper-case prefix of the MD5 of the concatenated columns."""
    return F.upper(F.substring(F.md5(F.concat(*[_col(c).cast("string") for c in cols])), 1, n))
