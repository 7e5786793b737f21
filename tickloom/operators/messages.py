"""Encode bars as JSON quote messages, and decode messages into raw table rows."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.payloads import let, member_types, parse_fields, parse_members
from tickloom.functions.times import format_bar_time, utc_date
from tickloom.operators.evaluation import with_column_evaluated_once
from tickloom.schemas import BAR_VALUE_COLUMNS, MESSAGE_FIELDS, QUOTE_COLUMNS

# The only prices accepted as strings, since JSON cannot represent them as numbers.
NON_FINITE_PRICES = ("NaN", "Infinity", "-Infinity")

# Fast path: nearly all messages have exactly the seven keys, in order, with simple values. A regex
# match proves them valid, so they can be parsed without per-value type checks, three times as fast.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17}+)"
_SIMPLE_STRING_PATTERN = r'"[ !#-\[\]-~]{0,%d}+"'
_SIMPLE_VALUE_PATTERNS = {
    "symbol": _SIMPLE_STRING_PATTERN % schemas.MAX_SYMBOL_LENGTH,
    "timestamp": _SIMPLE_STRING_PATTERN % schemas.MAX_TIME_LENGTH,
    **dict.fromkeys(
        ("open", "high", "low", "close"), rf"{_INTEGER_PATTERN}(?:\.\d{{1,30}}+)?+"
    ),
    "volume": _INTEGER_PATTERN,
}
_SIMPLE_MEMBERS_PATTERN = ", ?".join(
    f'"{key}": ?{value}' for key, value in _SIMPLE_VALUE_PATTERNS.items()
)
_SIMPLE_MESSAGE_PATTERN = rf"\A\{{{_SIMPLE_MEMBERS_PATTERN}\}}\z"


def bar_to_quote(bars: DataFrame) -> DataFrame:
    """Convert bars to the seven quote columns, dropping bars with a null volume since they cannot be sent."""
    bars_with_volume = bars.where(F.col("volume").isNotNull())
    return bars_with_volume.select(
        "symbol", format_bar_time("bar_time").alias("record_time"), *BAR_VALUE_COLUMNS
    )


def bar_to_message(bars: DataFrame) -> DataFrame:
    """Apply ``bar_to_quote`` and rename the columns to the message keys."""
    return bar_to_quote(bars).toDF(*MESSAGE_FIELDS)


def encode_message(messages: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in the ``value`` column, including null fields."""
    return messages.select(
        F.to_json(F.struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"}).alias(
            "value"
        )
    )


def message_to_raw(message: Column) -> list[Column]:
    """Return the fields of a message struct, aliased to the raw table's column names."""
    return [message[key].alias(column) for key, column in MESSAGE_FIELDS.items()]


def with_ingest_time(quotes: DataFrame, now: datetime) -> DataFrame:
    """Select the eight columns of the raw table, setting ``ingest_at`` to ``now`` for all rows."""
    return quotes.select(*QUOTE_COLUMNS, F.lit(now).alias("ingest_at"))


def _has_expected_type(key: str, value: Column) -> Column:
    json_type = F.schema_of_variant(value)
    if key in ("symbol", "timestamp"):
        return json_type.isin("STRING", "VOID")
    if key == "volume":
        return json_type.isin("BIGINT", "VOID")
    is_number = json_type.rlike("^(DECIMAL|DOUBLE|BIGINT|VOID)")
    return is_number | value.try_cast("string").isin(*NON_FINITE_PRICES).eqNullSafe(
        True
    )


def _parse_and_validate(fields: Column) -> Column:
    """Build a struct of the typed ``message`` and its rejection ``reason`` from an object's variant fields."""
    field_types = schemas.column_types(schemas.MESSAGE)
    values = {key: fields[key].try_cast(field_types[key]) for key in MESSAGE_FIELDS}
    type_mismatches = (
        fields[key].isNotNull() & ~_has_expected_type(key, fields[key])
        for key in MESSAGE_FIELDS
    )
    is_too_long = (F.length(values["symbol"]) > schemas.MAX_SYMBOL_LENGTH) | (
        F.length(values["timestamp"]) > schemas.MAX_TIME_LENGTH
    )
    reason = (
        F.when(reduce(or_, type_mismatches, fields.isNull()), "malformed")
        .when(
            reduce(or_, (fields[key].isNull() for key in MESSAGE_FIELDS)), "missing_key"
        )
        .when(is_too_long, "too_long")
    )
    message = F.struct(*(value.alias(key) for key, value in values.items()))
    return F.struct(message.alias("message"), reason.alias("reason"))


def decode_message(records: DataFrame) -> DataFrame:
    """Parse each ``payload`` and add the seven quote columns and a rejection ``reason``.

    The reason is null for a valid message. Otherwise it is the first match among ``malformed``
    (not exactly one UTF-8 JSON object, or a value of the wrong type), ``missing_key`` and
    ``too_long``. Values may be null and unknown keys are ignored.
    """
    payload = F.col("payload")
    payload_text = F.col("payload").cast("string")
    null_reason = F.lit(None).cast("string").alias("reason")
    fast_path_result = F.struct(
        F.from_json(payload_text, schemas.MESSAGE).alias("message"), null_reason
    )
    fields = parse_fields(payload, MESSAGE_FIELDS)
    parse_result = F.when(
        payload_text.rlike(_SIMPLE_MESSAGE_PATTERN), fast_path_result
    ).otherwise(let(fields, _parse_and_validate))
    decoded = with_column_evaluated_once(records, "_outcome", parse_result)
    return decoded.select(
        *records.columns, *message_to_raw(F.col("_outcome.message")), "_outcome.reason"
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages that ``decode_message`` accepted."""
    return decoded.where(F.col("reason").isNull())


def filter_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their original payload and rejection reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "message_id", "sent_at", "payload", "reason"
    )


def message_schema_drift(records: DataFrame) -> DataFrame:
    """Count messages per day, top-level key and JSON type."""
    field_types = let(parse_members(F.col("payload")), member_types)
    message_fields = records.select(
        utc_date("sent_at").alias("sent_date"), "message_id", F.inline(field_types)
    )
    field_counts = message_fields.groupBy("sent_date", "field_name", "json_type").agg(
        F.count("*").alias("message_count"),
        F.min("message_id").alias("first_message_id"),
    )
    return field_counts.withColumn(
        "known_field", F.col("field_name").isin(*MESSAGE_FIELDS)
    )
