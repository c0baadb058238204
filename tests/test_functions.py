import pytest
from pyspark.sql import functions as F

from marketstream.functions import (is_valid_card, mask_card,
                                    parse_purchase_date)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("card,masked", [
    ("1234-5678-9012-3456", "xxxx-xxxx-xxxx-3456"),
    ("1234567890123456", "xxxx"),
    ("1-2-3-", "xxxx"),
    ("1-2-3-4-5", "xxxx-xxxx-xxxx-4"),
    ("1-2-3--5", "xxxx-xxxx-xxxx-"),
    ("", "xxxx"),
    ("1234 5678 9012 3456", "xxxx"),
    ("xxxx-xxxx-xxxx-3456", "xxxx-xxxx-xxxx-3456"),
])
def test_mask_card(spark, card, masked):
    assert one(spark, mask_card, card, "string") == masked


@pytest.mark.parametrize("card,valid", [
    ("1234-5678-9012-3456", True), ("1234567890123456", False), ("", False), (None, False),
    ("1234-5678-9012-3456-", False), ("1234-5678-9012-345", False),
    ("1234-5678-9012-3456\n", False), ("１２３４-5678-9012-3456", False),
])
def test_card_format(spark, card, valid):
    assert one(spark, is_valid_card, card, "string") is valid


@pytest.mark.parametrize("text,iso", [
    ("Mar 3, 2026 1:02:03 PM", "2026-03-03T13:02:03"),
    ("Mar 3, 2026, 1:02:03 PM", "2026-03-03T13:02:03"),
    ("Mar 13, 2026 12:00:07 AM", "2026-03-13T00:00:07"),
    ("Mar 3, 2026, 1:02:03\u202fPM", "2026-03-03T13:02:03"),
    ("Mar 3, 2026, 11:02:03?PM", None),
    ("2026-03-03 13:02:03", None),
    ("Mar 3, 2026 1:02:03 PM junk", None),
])
def test_parse_purchase_date(spark, text, iso):
    got = one(spark, parse_purchase_date, text, "string")
    assert (got.strftime("%Y-%m-%dT%H:%M:%S") if got else None) == iso
