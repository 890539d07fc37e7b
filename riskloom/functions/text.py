"""Text cleaning expressions.

Loan files arrive with untidy text: mixed case, padding with tabs or no-break
spaces, and a zoo of missing-value spellings. These helpers express the
cleaning rules as built-in Spark expressions so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts (29 of them): the set that
# "strip surrounding white space" removes, including tab and no-break space.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Field values read as missing in delivered CSV files (pandas' default set).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_lower(c: Column) -> Column:
    """Strip surrounding Unicode white space and lower-case; null stays null."""
    return F.lower(strip_text(c))


def na_to_null(c: Column) -> Column:
    """Turn a CSV field that is empty or a missing-value token into null."""
    return F.when(~c.isin(*NA_TOKENS), c)


_CAMEL = re.compile(r"([a-z0-9])([A-Z])")


def normalize_name(raw: str) -> str:
    """Normalise one header name.

    Strip white space at both ends, turn space, '-' and '/' into '_', put '_'
    between a lower-case letter or digit and the capital after it, lower-case.
    Runs of '_' are kept: ``'a - b'`` becomes ``'a___b'``, ``'DTIRatio'``
    becomes ``'dtiratio'`` and ``'LoanID'`` becomes ``'loan_id'``.
    """
    name = raw.strip()
    for ch in (" ", "-", "/"):
        name = name.replace(ch, "_")
    return _CAMEL.sub(r"\1_\2", name).lower()


def normalize_name_col(c: Column) -> Column:
    """The same rule as :func:`normalize_name`, as a Spark expression over data."""
    name = strip_text(c)
    name = F.translate(name, " -/", "___")
    name = F.regexp_replace(name, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(name)


_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def level_suffix(level: str) -> str:
    """Indicator-name suffix for a category level.

    Each run of characters other than a-z and 0-9 becomes one underscore, so
    ``"high school"`` gives ``high_school`` and ``"master's"`` gives ``master_s``.
    """
    return _NON_ALNUM.sub("_", level)


def level_suffix_col(c: Column) -> Column:
    """:func:`level_suffix` as a Spark expression."""
    return F.regexp_replace(c, "[^a-z0-9]+", "_")
