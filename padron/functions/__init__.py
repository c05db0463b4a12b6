"""Column expressions shared by the operators and reports."""

from padron.functions.missing import MISSING_TOKENS, is_missing, token_to_null
from padron.functions.numbers import (
    is_integer_text,
    is_numeric_text,
    whole_number,
    zero_filled_int,
)
from padron.functions.ratios import (
    guarded_ratio,
    null_if_zero,
    percent_share,
    ratio_of_sums,
    round_half_even,
)
from padron.functions.text import is_period_label, looks_like_mojibake, repair_mojibake

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "token_to_null",
    "is_integer_text",
    "is_numeric_text",
    "whole_number",
    "zero_filled_int",
    "guarded_ratio",
    "null_if_zero",
    "percent_share",
    "ratio_of_sums",
    "round_half_even",
    "is_period_label",
    "looks_like_mojibake",
    "repair_mojibake",
]
