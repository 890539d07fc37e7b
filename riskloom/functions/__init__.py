"""Column-expression helpers shared by the operators."""

from riskloom.functions.text import (
    WHITESPACE,
    NA_TOKENS,
    strip_lower,
    strip_text,
    normalize_name,
    normalize_name_col,
    level_suffix,
    na_to_null,
)
from riskloom.functions.numeric import nan_to_null, sigmoid, safe_ratio, seeded_unit, log_loss

__all__ = [
    "WHITESPACE",
    "NA_TOKENS",
    "strip_lower",
    "strip_text",
    "normalize_name",
    "normalize_name_col",
    "level_suffix",
    "na_to_null",
    "nan_to_null",
    "sigmoid",
    "safe_ratio",
    "seeded_unit",
    "log_loss",
]
