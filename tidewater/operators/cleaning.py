"""Column cleaning rules applied as one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.functions.text import title_case

# Per-column standardisation rules: trimming removes spaces only (tabs and
# newlines stay); title case starts a word after any non-alphanumeric.
RULES = {
    "trim": lambda c: F.trim(c),
    "lower": lambda c: F.lower(F.trim(c)),
    "upper": lambda c: F.upper(F.trim(c)),
    "title": lambda c: title_case(F.trim(c)),
}


def standardize(df: DataFrame, rules: dict[str, str], required: tuple[str, ...] = ()) -> DataFrame:
    """Apply a rule per column ('trim', 'lower', 'upper', 'title'); drop rows with a NULL required column."""
    out = df.withColumns({c: RULES[rule](F.col(c)) for c, rule in rules.items()})
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out


def clean_measurements(df: DataFrame, round_to: dict[str, tuple[int, str]], defaults: dict[str, object],
                       required: tuple[str, ...] = ()) -> DataFrame:
    """Round measures (places and type), default missing ones and drop rows lacking required columns."""
    out = df
    for c in required:
        out = out.where(F.col(c).isNotNull())
    cols: dict[str, Column] = {c: F.round(c, places).cast(dtype) for c, (places, dtype) in round_to.items()}
    for c, value in defaults.items():
        cols[c] = F.coalesce(cols.get(c, F.col(c)), F.lit(value)).cast(df.schema[c].dataType)
    return out.withColumns(cols)


def coerce_and_impute(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read each column as a double (unparseable text becomes NULL), then fill NULLs with
    the column mean. The means are one global aggregation, passed back as scalars."""
    coerced = df.withColumns({c: F.col(c).cast("string").try_cast("double") for c in columns})
    means = coerced.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return coerced.withColumns({c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) for c in columns})
