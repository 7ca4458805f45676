"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from storepulse.functions.money import money_from_text, plain_decimal_text
from storepulse.functions.shares import age_years, percent_complement, percent_tenths
from storepulse.functions.text import (
    TOKEN_PATTERN,
    keyword_tokens,
    mask_phone,
    text_tokens,
    row_json,
)
from storepulse.functions.time import (
    epoch_date,
    epoch_date_hour,
    epoch_hour,
    is_dated,
    is_valid_date_text,
    is_valid_datetime_text,
    order_date_text,
    order_hour_text,
    yesterday,
)

__all__ = [
    "TOKEN_PATTERN",
    "age_years",
    "epoch_date",
    "epoch_date_hour",
    "epoch_hour",
    "is_dated",
    "is_valid_date_text",
    "is_valid_datetime_text",
    "keyword_tokens",
    "mask_phone",
    "money_from_text",
    "order_date_text",
    "order_hour_text",
    "percent_complement",
    "percent_tenths",
    "plain_decimal_text",
    "row_json",
    "text_tokens",
    "yesterday",
]
