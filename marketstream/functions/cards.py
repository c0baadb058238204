"""Card number masking and format checks."""

from pyspark.sql import Column, functions as F

MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_SHORT = "xxxx"
# Four groups of exactly four ASCII digits joined by single dashes, whole string.
CARD_PATTERN = r"\A[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}\z"


def mask_card(card: Column) -> Column:
    """Keep only the fourth dash-separated group of a card number.

    Trailing dashes are dropped first (the wire format's splitter ignores
    trailing empty groups); fewer than four groups gives ``xxxx``; otherwise
    ``xxxx-xxxx-xxxx-`` plus the group at index 3, whatever its length.
    A null card stays null; callers divert such rows before masking.
    """
    parts = F.split(F.regexp_replace(card, r"-+\z", ""), "-")
    return (F.when(card.isNull(), F.lit(None).cast("string"))
            .when(F.size(parts) < 4, F.lit(MASK_SHORT))
            .otherwise(F.concat(F.lit(MASK_PREFIX), F.get(parts, 3))))


def is_valid_card(card: Column) -> Column:
    """True when the whole text is dddd-dddd-dddd-dddd; false for null or empty."""
    return F.coalesce(card.rlike(CARD_PATTERN), F.lit(False))
