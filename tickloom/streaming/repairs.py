"""Reprocess quarantined messages, repairing those that can be parsed unambiguously."""

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators.messages import decode_message
from tickloom.sources.appends import ParquetTable
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import AppendTable, append_raw
from tickloom.streaming.batches import MicroBatch, start_foreach_batch

REPAIRS_SCHEMA = f"{schemas.REJECTS}, outcome string, {schemas.QUOTES}"

_PRICE_KEYS = ("open", "high", "low", "close")
_QUOTED_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_MAX_VOLUME_DIGITS = 20


def mend(payload: bytes | None) -> bytes | None:
    """Normalize a payload: lowercase its keys, cast quoted prices to numbers and truncate the volume to an integer.

    Returns None if the payload is not a JSON object. Numbers are parsed as decimals because
    Spark's parser would round them before they could be truncated.
    """
    try:
        members = json.loads(
            payload.decode(),
            object_pairs_hook=tuple,
            parse_float=Decimal,
            parse_int=Decimal,
        )
    except (AttributeError, ArithmeticError, ValueError, RecursionError):
        return None
    if not isinstance(members, tuple):
        return None
    values = {key.lower(): value for key, value in members if key.isascii()}
    return f"{{{', '.join(_format_json_member(key, values[key]) for key in schemas.MESSAGE_FIELDS if key in values)}}}".encode()


def _format_json_member(key: str, value: object) -> str:
    if (
        key in _PRICE_KEYS
        and isinstance(value, str)
        and _QUOTED_NUMBER.fullmatch(value)
    ):
        value = float(value)
    if (
        key == "volume"
        and isinstance(value, Decimal)
        and (not value or value.adjusted() < _MAX_VOLUME_DIGITS)
    ):
        value = int(value)
    return f'"{key}": {value if isinstance(value, Decimal) else json.dumps(value, default=str)}'


def repair_messages(rejects: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each rejected message, plus the quote columns if it is valid after repair."""

    def repair_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(map(mend, payloads.to_pylist()), pa.binary())

    repaired_payload = F.arrow_udf(repair_payloads, "binary")("payload").alias(
        "payload"
    )
    decoded = decode_message(
        rejects.select(
            F.struct(*schemas.column_types(schemas.REJECTS)).alias("original"),
            repaired_payload,
        )
    )
    is_valid = F.col("reason").isNull()
    return decoded.select(
        "original.*",
        F.when(is_valid, "repaired").otherwise("rejected").alias("outcome"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in schemas.QUOTE_COLUMNS),
    )


def repair_rejected_messages(
    quarantine: ParquetTable, raw_table: AppendTable, path: str
) -> StreamingQuery:
    """Repair messages quarantined since the last run and append the valid ones to ``raw_table`` exactly once.

    Every processed message is recorded in ``path/outcomes`` with its original payload.
    """
    raw_table.create_if_absent()
    (
        outcomes_table := ParquetTable(
            quarantine.spark, f"{path}/outcomes", REPAIRS_SCHEMA
        )
    ).create_if_absent()

    def repair_batch(batch: MicroBatch) -> None:
        outcomes = materialize(repair_messages(batch.rows))
        if not (repaired := outcomes.where(F.col("outcome") == "repaired")).isEmpty():
            append_raw(raw_table, repaired, batch.label)
        outcomes_table.append_once(outcomes, batch.label)

    return start_foreach_batch(quarantine.stream(), repair_batch, f"{path}/progress")
