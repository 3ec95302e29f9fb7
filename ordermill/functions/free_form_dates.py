"""Parsing of free-form dates, such as ``5th March 2024`` or ``20240305``.

A sequence of regex rules normalizes each value to ``year-month-day time`` before it is cast, so the
parser remains a single column expression and a new format only needs one more rule.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_date

_MONTH_NAMES = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t|tember)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)

# Normalize to single-spaced date parts (a month name such as March becomes m3), then "@" and the time.
_CLEANUP_RULES = (
    (r"\A(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b", ""),
    (r"(?<=\d)(?:st|nd|rd|th)\b(?: of\b)?", ""),
    (r"\A(\d{8})[t ]?(\d\d)(\d\d)(\d\d)z?\z", "$1 $2:$3:$4"),
    (r" (\d\d?) ?([ap]m)\z", " $1:00$2"),
    (r"(:\d\d(?:\.\d+)?(?: ?[ap]m)?) ?(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?)\z", "$1"),
    (r"(?: at | |t)(\d\d?:\d\d)", "@$1"),
    (r"\A([^@]*+)\z", "$1@0:00"),
    (r"@(?:12|0?(\d|1[01]))(:[\d:.]++) ?[ap]m\z", "@0$1$2"),
    (r"@0(\d\d:)", "@$1"),
    *(
        (rf"(?<![a-z]){name}(?![a-z])", f" m{month} ")
        for month, name in enumerate(_MONTH_NAMES, 1)
    ),
    (r"[-/., ]++(?=[^@]*+@)", " "),
    (r"\A | (?=@)", ""),
)

# Supported orderings of the date parts. Two-digit years map to 1969-2068.
_DATE_FORMAT_RULES = (
    (r"(m?\d\d? m?\d\d?) (69|[7-9]\d)", "$1 19$2"),
    (r"(m?\d\d? m?\d\d?) (\d\d)", "$1 20$2"),
    (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    (r"(\d{4}) m?(\d\d?) (\d\d?)", "$1-$2-$3"),
    (r"(\d\d?) m(\d\d?) (\d{4})", "$3-$2-$1"),
    (r"(1[3-9]|[23]\d) (\d\d?) (\d{4})", "$3-$2-$1"),
    (r"m?(\d\d?) (\d\d?) (\d{4})", "$3-$1-$2"),
    (r"(\d{4}) m?(\d\d?)", "$1-$2-1"),
    (r"m?(\d\d?) (\d{4})", "$2-$1-1"),
    (r"((?:19|20)\d\d)", "$1-1-1"),
)

_NORMALIZATION_RULES = (
    *_CLEANUP_RULES,
    *(
        (rf"\A{pattern}@", f"{replacement}@")
        for pattern, replacement in _DATE_FORMAT_RULES
    ),
)
_NORMALIZED_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?@\d\d?:\d\d(?::\d\d(?:\.\d+)?)?\z"


def parse_free_form_date(text: Column) -> Column:
    """Like ``parse_date``, but also parses English month names, compact numeric dates and times of day.

    A missing day or month defaults to 1. Two numbers before the year are parsed month-first, unless
    the first exceeds 12. A time zone suffix is ignored: the result is the wall-clock time as written.
    """
    lowercased = F.lower(F.trim(F.regexp_replace(text, r"[\s\u00a0]++", " ")))
    normalized = reduce(
        lambda acc, rule: F.regexp_replace(acc, *rule), _NORMALIZATION_RULES, lowercased
    )
    iso = F.translate(F.regexp_extract(normalized, _NORMALIZED_PATTERN, 0), "@", " ")
    pm_offset_hours = F.when(lowercased.rlike(r"\d ?pm\b"), 12).otherwise(0)
    timestamp = iso.try_cast("timestamp_ntz") + F.make_dt_interval(
        hours=pm_offset_hours
    )
    return F.coalesce(parse_date(text), timestamp)
