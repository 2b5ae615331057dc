"""Description cleaning and keyword rules.

Two cleaning rules exist side by side because the extended and the baseline
training sets were defined with different ones:

* ``clean_text_delete`` lower-cases, deletes every character other than ASCII
  a-z and white space, and trims white space at both ends.  Keywords are then
  matched as substrings, so 'PAY-ROLL' becomes 'payroll' and matches, and
  'CURRENT' contains 'rent'.
* ``clean_text_space`` turns null into '', lower-cases, replaces every run of
  characters outside ASCII a-z by one space and trims.  Keywords are matched as
  whole space-separated words.
"""

from pyspark.sql import Column, functions as F

# White space as understood by Python's str.isspace: ASCII tab to carriage
# return, the file/group/record/unit separators, space, next-line, no-break
# space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic
# space.  Written out so Spark (Java regex) and DuckDB (RE2) agree on it.
WHITESPACE_CLASS = (
    "\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Substring patterns of the extended flags, in column order.
EXTENDED_KEYWORDS = {
    "has_rent": ("rent",),
    "has_payroll": ("payroll", "upwork", "payout"),
    "has_netflix": ("netflix",),
    "has_tesco": ("tesco",),
    "has_bonus": ("bonus",),
}

# Whole words of the baseline flags, in column order.
BASELINE_KEYWORDS = {
    "kw_rent": "rent",
    "kw_netflix": "netflix",
    "kw_tesco": "tesco",
    "kw_payroll": "payroll",
    "kw_bonus": "bonus",
}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def letters_and_space_only(col="description") -> Column:
    """Lower-cased text with everything but ASCII a-z and white space deleted.

    The ends are not trimmed; substring matching does not need it."""
    return F.regexp_replace(F.lower(_col(col)), f"[^a-z{WHITESPACE_CLASS}]", "")


def clean_text_delete(col="description") -> Column:
    """Letters-only text with deletion; null stays null."""
    return F.regexp_replace(
        letters_and_space_only(col),
        f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def clean_text_space(col="description") -> Column:
    """Letters-only text with spacing; null becomes ''."""
    return F.trim(F.regexp_replace(
        F.lower(F.coalesce(_col(col), F.lit(""))), "[^a-z]+", " "))


def contains_any(text: Column, patterns) -> Column:
    """True when the text contains one of the patterns; null text gives null."""
    cond = None
    for p in patterns:
        c = text.contains(p)
        cond = c if cond is None else (cond | c)
    return cond


def has_word(text: Column, word: str) -> Column:
    """True when ``word`` is a whole space-separated word of a spaced text."""
    return text.rlike(f"(^| ){word}( |$)")


def flag_max(cond: Column) -> Column:
    """Aggregate: 1 when the condition held on some row of the group, else 0."""
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("int")


# DuckDB fragments stating the two cleaning rules over a column ``description``.
SQL_TEXT_DELETED = (
    "regexp_replace(regexp_replace(lower(description), '[^a-z" + WHITESPACE_CLASS + "]', '', 'g'), "
    "'^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$', '', 'g')")
SQL_TEXT_SPACED = "trim(regexp_replace(lower(coalesce(description, '')), '[^a-z]+', ' ', 'g'))"
