"""Small hand-made inputs.  All names, cards and payloads here are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json

from marketstream.schemas import ENVELOPE_SCHEMA, TRADE_SCHEMA

DAY = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss)


def wire_date(t: dt.datetime) -> str:
    """Wire date text of the older style: 'Mar 3, 2026 10:00:00 AM'."""
    hour = t.hour % 12 or 12
    return f"{t:%b} {t.day}, {t.year} {hour}:{t:%M:%S} {'AM' if t.hour < 12 else 'PM'}"


def payload(**fields) -> bytes:
    return json.dumps({k: v for k, v in fields.items() if v is not None}).encode("utf-8")


def envelopes(spark, values, start=None):
    """Envelope rows in arrival order: partition 0, offsets 0.., one second apart."""
    start = start or at(12, 0)
    rows = [(i, 0, None, v, "transactions", start + dt.timedelta(seconds=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def purchase(first, last, cid, dept, item, qty, price, when, card="1111-2222-3333-4444",
             employee="123", store="100001", zip_code="97666"):
    return payload(firstName=first, lastName=last, customerId=cid, creditCardNumber=card,
                   itemPurchased=item, department=dept, employeeId=employee, quantity=qty,
                   price=price, purchaseDate=wire_date(when), zipCode=zip_code, storeId=store)


def trades(spark, rows):
    """rows: (seq, symbol, sector, industry, shares, price, customer, time, purchase)."""
    return spark.createDataFrame(rows, TRADE_SCHEMA)
