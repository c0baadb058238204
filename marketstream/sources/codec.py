"""Purchase payload codec: JSON bytes on the wire <-> typed purchase rows.

Decoding never stops on bad input.  Every envelope gets a ``status``: null for
a good purchase, otherwise the first reason that applies, in this order:

* ``null_value`` - the payload is null
* ``not_utf8``   - the bytes are not valid UTF-8
* ``not_json``   - the text is not one JSON object (truncated, plain text, arrays ...)
* ``bad_field``  - quantity or price of the wrong kind, an object or array in a text
  field, or unreadable purchaseDate
* ``no_card``    - decodes, but has no creditCardNumber (masking needs one)

Numbers are read leniently, as the wire format's writers expect: bare or quoted, an absent
number reads as 0, and an integral double such as ``1.0`` is a valid int.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from marketstream.functions.cards import mask_card
from marketstream.functions.time import PURCHASE_DATE_OUTPUT_PATTERN, parse_purchase_date
from marketstream.schemas import PURCHASE_COLUMNS, PURCHASE_WIRE_SCHEMA

STRING_FIELDS = [c for c in PURCHASE_COLUMNS if c not in ("quantity", "price", "purchaseDate")]
ENVELOPE_KEEP = ["topic", "partition", "offset", "timestamp"]
DECODED_COLUMNS = ["partition", "offset", "timestamp"] + PURCHASE_COLUMNS

# A field that holds an object or array; a quote inside a string has a backslash before it.
_NESTED_FIELD = '(?<!\\\\)"(' + "|".join(STRING_FIELDS) + ')"[ \\t\\r\\n]*:[ \\t\\r\\n]*[\\[{]'
_INT_LIMITS = (-2147483648.0, 2147483647.0)


def _int_value(text: Column, as_double: Column) -> tuple[Column, Column]:
    """(value, is_bad) of an int field read from JSON text; absent gives 0."""
    integral = (~F.isnan(as_double)) & (as_double == F.floor(as_double)) \
        & (as_double >= F.lit(_INT_LIMITS[0])) & (as_double <= F.lit(_INT_LIMITS[1]))
    bad = text.isNotNull() & ~F.coalesce(integral, F.lit(False))
    value = F.when(text.isNull() | bad, F.lit(0)).otherwise(as_double.cast("int"))
    return value, bad


def _parse(value: Column) -> Column:
    """Wire fields of a payload (``wire``), whether it is one JSON object, and
    whether a text field holds an object or array.

    The parser stops after the first value and ignores the rest.  The payload is
    therefore read as the first item of an array; a second one, made of its
    checksum, is only found where the first one ends the text.
    """
    text, mark = value.cast("string"), F.crc32(value).cast("string")
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"storeId":"'), mark, F.lit('"}]')),
                        T.ArrayType(PURCHASE_WIRE_SCHEMA), {"allowSingleQuotes": "false"})

    def checked(items: Column) -> Column:
        wire = items[0]
        # A nested field is read as its JSON text; only payloads with such a text are searched.
        looks_nested = reduce(Column.__or__, [F.coalesce(F.substring(wire[name], 1, 1).isin("{", "["), F.lit(False))
                                              for name in STRING_FIELDS])
        return F.struct(wire.alias("wire"),
                        F.coalesce((F.size(items) == 2) & wire.isNotNull() & (items[1]["storeId"] == mark), F.lit(False)).alias("object"),
                        (looks_nested & text.rlike(_NESTED_FIELD)).alias("nested"))
    return F.transform(F.array(items), checked)[0]


def may_hold(value: Column, text: str) -> Column:
    """Whether a payload may hold ``text`` in some field, in letters of either case.

    A look at the bytes, much cheaper than decoding them; it never misses a
    payload, as one with escaped letters passes too.
    """
    payload = value.cast("string")
    return payload.rlike(f"(?iu)\\Q{text}\\E") | F.contains(payload, F.lit("\\u"))


def parse_purchases(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode every envelope; adds the twelve typed fields and ``status``.

    Keeps topic, partition, offset and timestamp of the envelope, and the
    envelope columns named in ``keep``.  Fields of a
    row whose status is not null or ``no_card`` are meaningless.

    The payload is parsed once per record: the parsed struct is produced by a
    one-element ``explode``, which the optimizer does not inline into each
    field reference (inlining would re-parse the JSON for every field).
    """
    keep = [*ENVELOPE_KEEP, *keep]
    parsed = envelopes.select(
        *keep,
        F.col("value").isNull().alias("_null"),
        F.coalesce(F.is_valid_utf8("value"), F.lit(False)).alias("_utf8"),
        F.explode(F.array(_parse(F.col("value")))).alias("_p"),
    )
    fields = parsed.withColumn("_w", F.col("_p.wire")).select(
        *keep, "_null", "_utf8", F.col("_p.object").alias("_object"), F.col("_p.nested").alias("_nested"),
        *[F.col(f"_w.{name}").alias(name) for name in STRING_FIELDS],
        F.col("_w.quantity").alias("_q"), F.col("_w.quantity").try_cast("double").alias("_qd"),
        F.col("_w.price").alias("_p"), F.col("_w.price").try_cast("double").alias("_pd"),
        F.col("_w.purchaseDate").alias("_d"),
        parse_purchase_date(F.col("_w.purchaseDate")).alias("purchaseDate"),
    )
    quantity, quantity_bad = _int_value(F.col("_q"), F.col("_qd"))
    price_bad = F.col("_p").isNotNull() & F.col("_pd").isNull()
    date_bad = F.col("_d").isNotNull() & F.col("purchaseDate").isNull()
    status = (F.when(F.col("_null"), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("not_utf8"))
              .when(~F.col("_object"), F.lit("not_json"))
              .when(quantity_bad | price_bad | date_bad | F.col("_nested"), F.lit("bad_field"))
              .when(F.col("creditCardNumber").isNull(), F.lit("no_card")))
    typed = {name: F.col(name) for name in STRING_FIELDS}
    typed.update(quantity=quantity, price=F.coalesce(F.col("_pd"), F.lit(0.0)),
                 purchaseDate=F.col("purchaseDate"))
    return fields.select(*keep, *[typed[c].alias(c) for c in PURCHASE_COLUMNS],
                         status.alias("status"))


def dedup_records(df: DataFrame, mode: str | None = "batch") -> DataFrame:
    """Drop envelope copies (same topic, partition, offset) with an aggregate on
    the record id; ``None`` keeps all rows (input already distinct, e.g. a
    landed table)."""
    return df if mode is None else df.dropDuplicates(["topic", "partition", "offset"])


def decode_purchases(envelopes: DataFrame, dedup: str | None = "batch") -> DataFrame:
    """Typed purchases of every decodable envelope (cardless ones included)."""
    good = parse_purchases(envelopes).where(
        F.col("status").isNull() | (F.col("status") == "no_card"))
    return dedup_records(good, dedup).select("topic", *DECODED_COLUMNS)


def masked_purchases(envelopes: DataFrame, dedup: str | None = "batch") -> DataFrame:
    """Decoded purchases that have a card, with the card masked."""
    good = parse_purchases(envelopes).where(F.col("status").isNull())
    return (dedup_records(good, dedup)
            .withColumn("creditCardNumber", mask_card(F.col("creditCardNumber")))
            .select("topic", *DECODED_COLUMNS))


def quarantine(envelopes: DataFrame, dedup: str | None = "batch") -> DataFrame:
    """Records that cannot become a masked purchase, with a reason.

    Only envelope coordinates and the reason are kept: never the payload or
    any decoded field, so no unmasked card can leak into the quarantine.
    """
    bad = parse_purchases(envelopes).where(F.col("status").isNotNull())
    return dedup_records(bad.select("topic", "partition", "offset", "timestamp", "status"), dedup) \
        .select("partition", "offset", "timestamp", F.col("status").alias("reason"))


def row_json(columns: Sequence[str]) -> Column:
    """The named columns as one JSON object (text).

    Null fields are omitted; times are UTC wire text with a plain space before
    AM/PM.
    """
    return F.to_json(F.struct(*columns), {"timestampFormat": PURCHASE_DATE_OUTPUT_PATTERN, "timeZone": "UTC",
                                          "ignoreNullFields": "true"})


def purchase_json(df: DataFrame) -> Column:
    """The twelve purchase fields of ``df`` as one JSON object (text)."""
    return row_json(PURCHASE_COLUMNS)


def encode_purchases(masked: DataFrame) -> DataFrame:
    """Masked purchases as UTF-8 JSON payloads keyed by their source record."""
    return masked.select("partition", "offset", F.encode(purchase_json(masked), "UTF-8").alias("value"))
