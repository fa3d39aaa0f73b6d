"""Ingest rules for click messages, as column expressions.

A message is valid when its value is a UTF-8 JSON object whose fields have
the wire types below, none null or absent:

* ``event_id``, ``product``, ``action``, ``timestamp``, ``session_id``,
  ``category``: JSON strings;
* ``user_id``: a JSON integer that fits 32 bits;
* ``price``: a JSON number that, rounded half-up to cents, fits decimal(10,2);
* ``quantity``: a JSON integer that fits 32 bits.

``timestamp`` must be ISO-8601 date and time with ``T``, an optional fraction
and an optional ``Z`` or ``+hh:mm`` offset (none means UTC) that names a real
instant.  Text limits follow the events table: ``event_id``, ``product`` and
``session_id`` at most 255 characters; ``action``, ``category``, ``country``
and ``city`` at most 100.  ``location`` counts only when it is an object;
unknown keys are ignored.

The JSON is parsed once into a VARIANT, whose scalar types keep the JSON
distinction between integers, decimals, doubles and strings, so every rule
is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.once import evaluate_once

# Wire fields that must be JSON strings.
STRING_FIELDS = ("event_id", "product", "action", "timestamp", "session_id", "category")
# Longest accepted text per stored column (characters).
MAX_CHARS = {
    "event_id": 255,
    "product": 255,
    "session_id": 255,
    "action": 100,
    "category": 100,
    "country": 100,
    "city": 100,
}
# ISO-8601 date-time with T, optional fraction, optional Z or +hh:mm.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# decimal(10,2) holds magnitudes below 10^8.
PRICE_LIMIT = 100_000_000

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "product",
    "action",
    "event_ts",
    "session_id",
    "price",
    "quantity",
    "category",
    "country",
    "city",
)


# Fields taken out of the JSON object, and out of its location, in one pass each.
FIELDS = (*STRING_FIELDS, "user_id", "price", "quantity", "location")
PLACE_FIELDS = ("country", "city")


def _fields(value: str, names: tuple[str, ...]) -> Column:
    """The named fields of a JSON object, each as a VARIANT; NULL when ``value`` is no object."""
    return F.expr(f"try_variant_get({value}, '$', 'struct<{', '.join(f'{n}: variant' for n in names)}>')")


def _kind(field: str) -> Column:
    """JSON type name of a field (NULL when absent)."""
    return F.expr(f"schema_of_variant({field})")


def _get(field: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get({field}, '$', '{type_name}')")


def parse_click_messages(messages: DataFrame, keep: str = "all") -> DataFrame:
    """Decode and check each message.

    Keeps ``partition``, ``offset``, ``timestamp`` (broker arrival) and adds
    ``raw_value`` (UTF-8 text), the typed event columns (NULL where a rule
    fails) and ``reasons``, an array naming every failed rule (empty when
    the message is valid).  ``keep`` selects ``all`` messages, only the
    ``valid`` or only the ``invalid`` ones; the choice is applied in the same
    step that evaluates the rules, so no later filter can re-run them.
    """
    if keep not in ("all", "valid", "invalid"):
        raise ValueError("keep is all, valid or invalid")
    df = messages.select(
        "partition",
        "offset",
        "timestamp",
        F.col("value").isNull().alias("_null"),
        F.expr("is_valid_utf8(cast(value as string))").alias("_utf8"),
        F.expr("make_valid_utf8(cast(value as string))").alias("raw_value"),
    ).withColumn(
        "_v", F.when(F.col("_utf8"), F.expr("try_parse_json(raw_value)"))
    )
    df = df.withColumn("_o", _fields("_v", FIELDS)).withColumn("_place", _fields("_o.location", PLACE_FIELDS))
    df = df.select(
        "*",
        *[_kind(f"_o.{f}").alias(f"_k_{f}") for f in STRING_FIELDS + ("user_id", "price", "quantity")],
        *[_kind(f"_place.{f}").alias(f"_k_{f}") for f in PLACE_FIELDS],
    ).withColumn("_ts_text", F.when(F.col("_k_timestamp") == "STRING", _get("_o.timestamp", "string")))

    strings = {
        f: F.when(F.col(f"_k_{f}") == "STRING", _get(f"_o.{f}", "string")) for f in STRING_FIELDS if f != "timestamp"
    }
    ts_text = F.col("_ts_text")
    # An ISO text without an offset has no sign six characters before its end.
    has_zone = ts_text.endswith("Z") | F.substring(ts_text, -6, 1).isin("+", "-")
    ts_zoned = F.when(has_zone, ts_text).otherwise(F.concat(ts_text, F.lit("Z")))
    user_id = F.when(F.col("_k_user_id") == "BIGINT", _get("_o.user_id", "int"))
    quantity = F.when(F.col("_k_quantity") == "BIGINT", _get("_o.quantity", "int"))
    price_kind = F.col("_k_price")
    is_number = (price_kind == "BIGINT") | (price_kind == "DOUBLE") | price_kind.startswith("DECIMAL")
    price_raw = F.when(is_number, _get("_o.price", "decimal(38,18)"))
    price_cents = F.round(price_raw, 2)
    country = F.when(F.col("_k_country") == "STRING", _get("_place.country", "string"))
    city = F.when(F.col("_k_city") == "STRING", _get("_place.city", "string"))

    df = df.select(
        "partition",
        "offset",
        "timestamp",
        "raw_value",
        "_null",
        "_utf8",
        "_v",
        *[c.alias(f) for f, c in strings.items()],
        "_ts_text",
        F.when(ts_text.rlike(ISO_TIMESTAMP), ts_zoned).alias("_tsz"),
        user_id.alias("user_id"),
        quantity.alias("quantity"),
        price_kind.alias("_k_price"),
        price_cents.alias("_price"),
        country.alias("country"),
        city.alias("city"),
        *[F.col(f"_k_{f}") for f in STRING_FIELDS + ("user_id", "quantity")],
    ).withColumn("event_ts", F.expr("try_cast(_tsz as timestamp)"))

    # One condition tells the sound messages, so only the others get the texts of their reasons.
    price_in_range = F.abs(F.col("_price")) < PRICE_LIMIT
    sound = price_in_range & F.col("event_ts").isNotNull() & F.col("user_id").isNotNull() & F.col("quantity").isNotNull()
    for field in STRING_FIELDS:
        sound = sound & (F.col(f"_k_{field}") == "STRING")
    for field, longest in MAX_CHARS.items():
        sound = sound & (F.coalesce(F.char_length(field), F.lit(0)) <= longest)
    df = df.withColumn("_sound", F.coalesce(sound, F.lit(False)))
    columns = (
        *("partition", "offset", "timestamp", "raw_value", "event_id", "user_id", "product", "action", "event_ts"),
        *("session_id", F.when(price_in_range, F.col("_price").cast("decimal(10,2)")).alias("price")),
        *("quantity", "category", "country", "city"),
    )
    none = F.array().cast("array<string>")
    if keep == "valid":
        return evaluate_once(df.select(*columns, F.when(F.col("_sound"), none).alias("reasons")), F.col("reasons").isNotNull())

    def missing_or_type(field: str, expected: str, ok: Column) -> Column:
        kind = F.col(f"_k_{field}")
        return (
            F.when(kind.isNull(), F.lit(f"{field} is missing"))
            .when(kind == "VOID", F.lit(f"{field} is null"))
            .when(~ok, F.lit(f"{field} is not {expected}"))
        )

    field_reasons = [
        missing_or_type(f, "a string", F.col(f"_k_{f}") == "STRING") for f in STRING_FIELDS
    ] + [
        missing_or_type("user_id", "a 32-bit integer", F.col("user_id").isNotNull()),
        missing_or_type("price", "a number", is_number),
        missing_or_type("quantity", "a 32-bit integer", F.col("quantity").isNotNull()),
        F.when(
            (F.col("_k_timestamp") == "STRING") & ~F.col("_ts_text").rlike(ISO_TIMESTAMP),
            F.lit("timestamp is not ISO-8601 date and time"),
        ),
        F.when(
            F.col("_ts_text").rlike(ISO_TIMESTAMP) & F.col("event_ts").isNull(),
            F.lit("timestamp is not a real instant"),
        ),
        F.when(
            is_number & (F.col("_price").isNull() | (F.abs(F.col("_price")) >= PRICE_LIMIT)),
            F.lit("price out of decimal(10,2) range"),
        ),
    ] + [
        F.when(F.char_length(F.col(f)) > n, F.lit(f"{f} longer than {n} characters"))
        for f, n in MAX_CHARS.items()
    ]

    # The object check builds a type string of the whole value, so it runs
    # only for messages that already failed a field rule.
    failed = F.array_compact(F.array(*field_reasons))
    reasons = (
        F.when(F.col("_sound"), none)
        .when(F.col("_null"), F.array(F.lit("value is null")))
        .when(~F.col("_utf8"), F.array(F.lit("value is not valid UTF-8")))
        .when(F.col("_v").isNull(), F.array(F.lit("value is not JSON")))
        .when(
            ~F.expr("startswith(schema_of_variant(_v), 'OBJECT')"),
            F.array(F.lit("value is not a JSON object")),
        )
        .otherwise(failed)
    )

    checked = df.select(*columns, reasons.alias("reasons"))
    if keep == "all":
        return evaluate_once(checked)
    return evaluate_once(checked, F.size("reasons") > 0)
