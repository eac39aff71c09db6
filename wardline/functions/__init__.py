"""Shared column expressions."""

from wardline.functions import expressions
from wardline.functions.expressions import (
    DEFAULT_AS_OF,
    as_of_literal,
    canon_lower,
    canon_upper,
    cnic13,
    digits,
    expiry_band,
    fold_accents,
    fold_key,
    json_length,
    mobile10,
    month_start,
    name_key,
    null_as_zero,
    percent,
    squash_spaces,
    strip_space,
    today_of,
)

__all__ = [
    "DEFAULT_AS_OF", "as_of_literal", "canon_lower", "canon_upper", "cnic13", "digits", "expiry_band",
    "expressions", "fold_accents", "fold_key", "json_length", "mobile10", "month_start", "name_key",
    "null_as_zero", "percent", "squash_spaces", "strip_space", "today_of",
]
