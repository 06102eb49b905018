"""Column-level functions: cleansing, masking and event-log JSON paths."""

from riskflow.functions.cleanse import (
    AMOUNT_TYPE,
    COUNTRY_CODES,
    MISSING_REFERENCE,
    VALID_CHANNELS,
    VALID_COUNTRIES,
    VALID_CURRENCIES,
    VALID_STATUS,
    VALID_TX_TYPES,
    clean_amount,
    fill_reversal_reference,
    lower_code,
    parse_mixed_dates,
    standardize_country,
    trim_spaces,
    upper_code,
)
from riskflow.functions.privacy import MASK, mask_pii

__all__ = [
    "AMOUNT_TYPE", "COUNTRY_CODES", "MISSING_REFERENCE", "VALID_CHANNELS", "VALID_COUNTRIES",
    "VALID_CURRENCIES", "VALID_STATUS", "VALID_TX_TYPES", "clean_amount",
    "fill_reversal_reference", "lower_code", "parse_mixed_dates", "standardize_country",
    "trim_spaces", "upper_code", "MASK", "mask_pii",
]
