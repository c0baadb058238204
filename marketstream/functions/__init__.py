"""Column expressions shared by the operators (all built-in, JVM-side)."""

from marketstream.functions.cards import mask_card, is_valid_card
from marketstream.functions.time import (
    parse_purchase_date, utc_iso_text, utc_day, utc_hour, epoch_millis,
    PURCHASE_DATE_PATTERN, PURCHASE_DATE_OUTPUT_PATTERN)

__all__ = [
    "mask_card", "is_valid_card",
     "parse_purchase_date",
    "utc_iso_text", "utc_day", "utc_hour", "epoch_millis",
    "PURCHASE_DATE_PATTERN", "PURCHASE_DATE_OUTPUT_PATTERN",
]
