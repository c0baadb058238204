import json

from pyspark.sql import functions as F

from marketstream.sources import codec
from tests.builders import at, envelopes, purchase, wire_date


def statuses(spark, values):
    df = codec.parse_purchases(envelopes(spark, values))
    return [r["status"] for r in df.orderBy("offset").collect()]


def test_reasons_in_order(spark):
    good = purchase("Ann", "Lee", "c1", "Coffee", "Mocha", 1, 5.0, at(10, 0))
    values = [
        None,                                        # null_value
        b"\xff\xfe{\"a\": 1}",                       # not_utf8
        b"PING 0001",                                # not_json
        good[:40],                                   # truncated: not_json
        b"[" + good + b"]",                          # array: not_json
        good + b" trailing",                         # not one object: not_json
        b'{"quantity": "many", "creditCardNumber": "1"}',     # bad_field
        b'{"quantity": 1.5, "creditCardNumber": "1"}',        # bad_field
        b'{"price": "cheap", "creditCardNumber": "1"}',       # bad_field
        b'{"purchaseDate": "Mar 3, 2026, 1:02:03?PM", "creditCardNumber": "1"}',  # bad_field
        b'{"firstName": "Ann"}',                     # no_card
        b'{"creditCardNumber": ""}',                 # empty card is fine
        good,
    ]
    assert statuses(spark, values) == [
        "null_value", "not_utf8", "not_json", "not_json", "not_json", "not_json",
        "bad_field", "bad_field", "bad_field", "bad_field", "no_card", None, None]


def test_only_one_whole_object_is_a_purchase(spark):
    good = b'{"creditCardNumber": "1"}'
    bad = [good + good, good + b" x }", good + b"," + good, good + b"],[" + good, good + b",{}],[" + good, b"{} {}", b"", b"  ", b"null", b"3", b'"{}"',
           b"{", b"}", good + b",", b"," + good, b"[]", b"{},"]
    fine = [b" \t\r\n" + good + b"\n ", b'{"creditCardNumber": "1", "x": [1, {"y": "}{"}]}']
    assert statuses(spark, bad + fine) == ["not_json"] * len(bad) + [None] * len(fine)


def test_objects_and_arrays_in_text_fields_are_bad(spark):
    values = [b'{"creditCardNumber": {"n": "1"}}', b'{"creditCardNumber": "1", "storeId" : [1]}', b'{"creditCardNumber": "1", "lastName":[]}',
              b'{"creditCardNumber": "1", "firstName": "{not an object}", "zipCode": 7}',
              b'{"creditCardNumber": "1", "itemPurchased": "[a \\"storeId\\": {b"}']
    assert statuses(spark, values) == ["bad_field"] * 3 + [None] * 2


def test_lenient_numbers(spark):
    values = [b'{"creditCardNumber": "1", "quantity": "3", "price": "4.5"}',
              b'{"creditCardNumber": "1", "quantity": 2.0, "price": 7}',
              b'{"creditCardNumber": "1"}',
              b'{"creditCardNumber": "1", "quantity": "2147483647", "price": "NaN"}']
    rows = codec.decode_purchases(envelopes(spark, values)).orderBy("offset").collect()
    assert [(r["quantity"], r["price"]) for r in rows[:3]] == [(3, 4.5), (2, 7.0), (0, 0.0)]
    assert rows[3]["quantity"] == 2147483647 and rows[3]["price"] != rows[3]["price"]


def test_strings_kept_exactly(spark):
    value = purchase(" Ann ", "LEE", "0001", " Coffee", 'Say "hi"', 1, 3.0, at(9, 5),
                     zip_code="00123")
    row = codec.decode_purchases(envelopes(spark, [value])).first()
    assert (row["firstName"], row["lastName"], row["department"], row["itemPurchased"],
            row["zipCode"]) == (" Ann ", "LEE", " Coffee", 'Say "hi"', "00123")
    assert row["purchaseDate"].strftime("%H:%M:%S") == "09:05:00"


def test_copies_count_once_resends_stay(spark):
    value = purchase("Ann", "Lee", "c1", "Coffee", "Mocha", 1, 5.0, at(10, 0))
    env = envelopes(spark, [value, value])
    doubled = env.unionByName(env.where("offset = 0"))
    assert codec.decode_purchases(doubled).count() == 2


def test_quarantine_holds_no_payload(spark):
    values = [b'{"firstName": "Ann", "quantity": "x", "creditCardNumber": "1234-5678-9012-3456"}',
              b'{"firstName": "Ann"}', None]
    q = codec.quarantine(envelopes(spark, values))
    assert q.columns == ["partition", "offset", "timestamp", "reason"]
    text = " ".join(str(r) for r in q.collect())
    assert "1234" not in text and "Ann" not in text


def test_encode_round_trip(spark):
    values = [purchase("Ann", None, "c1", "Coffee", 'Mug "big"', 2, 5.25, at(13, 7, 9),
                       card="1234-5678-9012-3456"),
              purchase("Bo", "Ng", "c2", "Books", "Atlas", 1, 30.5, at(0, 0, 1), card="")]
    masked = codec.masked_purchases(envelopes(spark, values))
    encoded = codec.encode_purchases(masked)
    texts = [json.loads(r["value"].decode("utf-8")) for r in encoded.orderBy("offset").collect()]
    assert "lastName" not in texts[0]
    assert texts[0]["purchaseDate"] == wire_date(at(13, 7, 9))
    assert texts[0]["creditCardNumber"] == "xxxx-xxxx-xxxx-3456"
    assert isinstance(texts[0]["quantity"], int)
    again = encoded.select("partition", "offset", F.col("value"), F.lit("transactions").alias("topic"),
                           F.lit(None).cast("binary").alias("key"),
                           F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = codec.decode_purchases(again).drop("timestamp", "topic")
    assert sorted(decoded.collect()) == sorted(masked.drop("timestamp", "topic").collect())
