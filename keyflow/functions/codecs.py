"""JSON payload codecs with strict decoding.

Decoding follows the record classes: a payload is valid only when it is a
JSON object with known fields of the right JSON types.  Anything else decodes
to null -- on a changelog, a delete -- and is flagged corrupt so it can be
quarantined with its raw text.  Validation runs on Spark's variant type
(``try_parse_json`` and ``schema_of_variant``), so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shot payload: {"playerName": STRING or null, "score": INT}; both optional.
SHOT_FIELDS = ("playerName", "score")

# Purchase payload field names, in the order they are written.
PURCHASE_FIELDS = {
    "firstName": "first_name",
    "lastName": "last_name",
    "customerId": "customer_id",
    "creditCardNumber": "credit_card_number",
    "itemPurchased": "item_purchased",
    "department": "department",
    "quantity": "quantity",
    "price": "price",
    "purchaseDate": "purchase_date",
    "zipCode": "zip_code",
}
PURCHASE_SCHEMA = ("firstName STRING, lastName STRING, customerId STRING, creditCardNumber STRING, "
                   "itemPurchased STRING, department STRING, quantity INT, price DOUBLE, "
                   "purchaseDate TIMESTAMP, zipCode STRING")
# ISO-8601 with milliseconds and offset, e.g. 2026-06-01T00:00:02.440+00:00.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"
# Dates are written in UTC whatever the session time zone.
JSON_OPTIONS = {"timestampFormat": ISO_MILLIS, "ignoreNullFields": "false", "timeZone": "UTC"}


# One object without objects in it, and nothing but white space around it.
FLAT_OBJECT = r'^\s*+\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*$'


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_payload(value: Column) -> Column:
    """The payload parsed once into a variant (null when it is not JSON)."""
    return F.try_parse_json(value)


def decode_shot(value: Column, parsed: Column | None = None) -> Column:
    """Struct ``(player_name, score)`` for a valid shot payload, else null.

    Valid: an object whose fields are only playerName (string or null) and
    score (an integer in the 32-bit range).  A missing name is null, a missing
    score is 0.  Truncated text, 'null', unknown fields and string scores are
    invalid, as is any text after the object.  Pass ``parsed`` (a column holding ``parse_payload(value)``) to
    parse each payload once.
    """
    v = parse_payload(value) if parsed is None else parsed
    keys = F.json_object_keys(value)
    name_type = _type_of(v, "$.playerName")
    score_type = _type_of(v, "$.score")
    score = F.try_variant_get(v, "$.score", "int")
    valid = (v.isNotNull() & value.rlike(FLAT_OBJECT)
             & F.schema_of_variant(v).startswith("OBJECT<")
             & (F.size(F.array_except(keys, F.array(*[F.lit(f) for f in SHOT_FIELDS]))) == 0)
             & (name_type.isNull() | name_type.isin("STRING", "VOID"))
             & (score_type.isNull() | ((score_type == "BIGINT") & score.isNotNull())))
    decoded = F.struct(F.variant_get(v, "$.playerName", "string").alias("player_name"),
                       F.coalesce(score, F.lit(0)).alias("score"))
    return F.when(F.coalesce(valid, F.lit(False)), decoded)


def encode_purchase(masked_card: Column) -> Column:
    """JSON text of a purchase row, nulls written, dates as ISO text with offset."""
    fields = [F.col(src).alias(name) for name, src in PURCHASE_FIELDS.items()
              if name != "creditCardNumber"]
    fields.insert(3, masked_card.alias("creditCardNumber"))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def decode_purchase(text: Column) -> Column:
    """Typed purchase struct (wire names) from its JSON text."""
    return F.from_json(text, PURCHASE_SCHEMA, {"timestampFormat": ISO_MILLIS, "timeZone": "UTC"})
