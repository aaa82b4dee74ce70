"""Column expressions. Every function returns a ``Column`` and runs JVM-side."""

from tidewater.functions.text import (normalize_key, squish, safe_name, title_case,
                                      first_word, rest_words, full_name, text_length,
                                      capitalize_first, format_code, hash_code)
from tidewater.functions.dates import (date_key, iso_weekday, day_name, month_name,
                                       utc_date, local_hour, part_of_day, seconds_between,
                                       parse_instant, OPEN_END_DATE, OPEN_END_TS)
from tidewater.functions.numbers import (exact_decimal, round_half_up, line_amount,
                                         safe_ratio, band)

__all__ = [
    "normalize_key", "squish", "safe_name", "title_case", "first_word", "rest_words",
    "full_name", "text_length", "capitalize_first", "format_code", "hash_code",
    "date_key", "iso_weekday", "day_name", "month_name", "utc_date", "local_hour",
    "part_of_day", "seconds_between", "parse_instant", "OPEN_END_DATE", "OPEN_END_TS",
    "exact_decimal", "round_half_up", "line_amount", "safe_ratio", "band",
]
