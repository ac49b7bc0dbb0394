"""Reading the two fields of a submission body or a topic message.

Two dialects meet here:

* Submission bodies are strict JSON. A field is reduced to an integer the way
  the ingest endpoint's ``parseInt(x, 10)`` does: numbers are truncated toward
  zero, strings give the integer spelled by their leading sign and digits.
  Parsing goes through ``try_parse_json`` into a VARIANT, which rejects
  duplicate keys and unquoted names, and the field's variant type picks the
  rule, so ``12345678.9`` gives 12345678 and ``true`` is not a number.
* Topic messages are relaxed JSON (unquoted or single-quoted names, the last
  of repeated names wins). ``from_json`` with string-typed fields keeps each
  field's text, which is then checked to be a decimal number and cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that JavaScript's parseInt skips before the digits: the ASCII
# blanks plus the Unicode space separators, line separators and the BOM.
JS_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
LEADING_INTEGER = r"^" + JS_SPACE + r"*([+-]?[0-9]+)"

# A decimal number with optional sign, fraction and exponent, white space
# allowed around it. NaN, Infinity and hexadecimal forms do not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def whole_number(text, name: str, scale: int, options: dict | None = None) -> Column:
    """The integer part of a JSON object's number, as a bigint.

    Read as a decimal of 38 digits, ``scale`` of them after the point, as a
    double would round ``1.99999999999999999`` up. Null for larger numbers.
    """
    return F.from_json(text, f"{name} decimal(38,{scale})", options or {})[name].try_cast("bigint")


def parse_body(body) -> Column:
    """Strict JSON body as VARIANT; null for anything that is not one object.

    The parser ignores text after the first value. The body is therefore parsed
    as the first item of an array that ends in the body's own checksum: only if
    the checksum is read back as the second item was the body one whole value.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    is_object = F.regexp_like(body, F.lit(r"^[ \t\r\n]*\{")) & (F.try_variant_get(whole, "$[1]", "string") == F.md5(body))
    return F.when(is_object, F.try_variant_get(whole, "$[0]", "variant"))


def int_like_field(variant, name: str, body=None) -> Column:
    """Reduce a field of a parsed body to a 64-bit integer, or null.

    Numbers (integer, decimal or double, exponent forms included) truncate
    toward zero; strings give their leading base-10 integer after white
    space. Booleans, objects, arrays, null, absent fields and results beyond
    64 bits give null. With ``body``, the digits of exponent forms are read from
    its text, as the parsed value is a double.
    """
    field = F.try_variant_get(variant, f"$.{name}", "variant")
    kind = F.schema_of_variant(field)
    is_number = kind.isin(*_NUMERIC_VARIANTS) | F.startswith(kind, F.lit("DECIMAL"))
    as_number = F.try_variant_get(field, "$", "bigint")
    if body is not None:
        exact = F.coalesce(whole_number(body, name, 28), whole_number(body, name, 18))
        as_number = F.when(kind.isin("FLOAT", "DOUBLE"), exact).otherwise(as_number)
    text = F.try_variant_get(field, "$", "string")
    digits = F.regexp_extract(text, LEADING_INTEGER, 1)
    as_text = F.when(digits != "", digits.try_cast("bigint"))
    return (F.when(is_number, as_number)
            .when(kind == "STRING", as_text)
            .otherwise(F.lit(None).cast("bigint")))


RELAXED_JSON = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}

MESSAGE_FIELDS = "organizationId string, value string, timestamp string"


def parse_message(value) -> Column:
    """Relaxed JSON message as a struct of field texts, null if not an object.

    Surrounding white space is ignored; anything else around the object
    (a second value, trailing text, an enclosing array) rejects it. As the
    parser ignores what follows the first value, the message is read as the
    first of two objects in an array; the second holds the message's checksum,
    which must come back.
    """
    trimmed = F.trim(value, F.lit(" \t\r\n"))
    looks_like_object = F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))
    both = F.from_json(F.concat(F.lit("["), trimmed, F.lit(',{"checksum":"'), F.md5(trimmed), F.lit('"}]')),
                       f"array<struct<{MESSAGE_FIELDS}, checksum string>>", RELAXED_JSON)
    complete = (F.size(both) == 2) & (F.get(both, F.lit(1))["checksum"] == F.md5(trimmed))
    return F.when(looks_like_object & complete, F.get(both, F.lit(0)))


def has_field(value, name: str) -> Column:
    """Whether a message that `parse_message` accepts has a field of this name, null or not."""
    fields = F.from_json(F.trim(value, F.lit(" \t\r\n")), "map<string,string>", RELAXED_JSON)
    return F.coalesce(F.map_contains_key(fields, name), F.lit(False))


def decimal_text_to_double(text) -> Column:
    """A field text that spells a decimal number, as a double; else null."""
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))


_BUILT: dict = {}


def _once(key: str, build):
    """Build column expressions once per Spark context and reuse them.

    Building an expression costs a round trip to the JVM per function call;
    a stream decodes every micro-batch with the same expressions.
    """
    from pyspark import SparkContext
    context = SparkContext._active_spark_context
    k = (key, context.applicationId if context else None)
    if k not in _BUILT:
        _BUILT[k] = build()
    return _BUILT[k]


def decode_stages(value: str = "value") -> list[dict[str, Column]]:
    return _once(f"stages:{value}", lambda: _decode_stages(value))


def decoded_fields() -> dict[str, Column]:
    return _once("fields", _decoded_fields)


def _decode_stages(value: str) -> list[dict[str, Column]]:
    """Decoding as a sequence of projections, each naming what it adds.

    Every stage refers to the columns of the one before by name, so no part
    of the parse is repeated inside a larger expression: the plan stays
    small and each intermediate is evaluated once per row. The last stage
    gives ``organization_id`` (int), ``value`` (double), ``accepted`` and
    ``reason`` (null on accepted rows).
    """
    c = F.col
    return [
        {"_m": parse_message(c(value))},
        {"_org_text": c("_m.organizationId"), "_val_text": c("_m.value"),
         "payload_timestamp": c("_m.timestamp"), "_is_object": c("_m").isNotNull()},
        {"_org_num": decimal_text_to_double(c("_org_text")), "_val_num": decimal_text_to_double(c("_val_text"))},
        # Only a fraction that the double lost can have moved the id to the next integer.
        {"_org_long": F.when(c("_org_num").isNotNull(), F.coalesce(
            c("_org_text").try_cast("bigint"),
            F.when(c("_org_num") == F.floor(c("_org_num")), whole_number(c(value), "organizationId", 28, RELAXED_JSON)),
            c("_org_num").try_cast("bigint"))),
         "_val_finite": c("_val_num").isNotNull() & ~F.isnan(c("_val_num"))
         & (F.abs(c("_val_num")) != float("inf"))},
        {"reason": F.when(c(value).isNull(), F.lit("null message"))
            .when(~c("_is_object"), F.lit("not a JSON object"))
            .when(c("_org_text").isNull(), F.lit("missing organizationId"))
            .when(c("_val_text").isNull(), F.lit("missing value"))
            .when(c("_org_num").isNull(), F.lit("organizationId is not a number"))
            .when(~F.coalesce(c("_org_long").between(-2147483648, 2147483647), F.lit(False)),
                  F.lit("organizationId out of range"))
            .when(c("_val_num").isNull(), F.lit("value is not a number"))
            .when(~c("_val_finite"), F.lit("value is not finite"))},
        {"accepted": c("reason").isNull()},
    ]


def _decoded_fields() -> dict[str, Column]:
    """The public decoded columns, from the last decoding stage."""
    c = F.col
    return {
        "organization_id": F.when(c("accepted"), c("_org_long").cast("int")),
        "value": F.when(c("accepted"), c("_val_num")),
        "accepted": c("accepted"),
        "reason": c("reason"),
        "payload_timestamp": c("payload_timestamp"),
    }


PAYLOAD_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"


def payload_time(text) -> Column:
    """Payload ``timestamp`` field as a UTC wall-clock time, or null."""
    body = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(F.regexp_like(text, F.lit(PAYLOAD_TIME)),
                  body.try_cast("timestamp_ntz"))
