"""Order payloads: JSON objects from order id to amount, judged and totalled per row.

A payload is valid when, after trimming outer white space, it parses as one JSON
object whose values are all JSON numbers.  A key repeated inside the object keeps
its last value.  Everything is computed row-locally with built-in expressions:
the text is parsed into a VARIANT, which keeps each value's JSON type, so a
quoted ``"12.5"`` is told apart from the number ``12.5``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REASON_NULL = "null"
REASON_MALFORMED = "malformed"
REASON_NON_NUMERIC = "non_numeric_amount"

_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

PAYLOAD_FIELDS = "reason string, n_orders bigint, total_order_value double, entries array<struct<order_id:string,amount:double>>"


@contextmanager
def last_value_json(spark: SparkSession):
    """Parse JSON objects with repeated keys keeping the last value.

    The setting is captured when a plan is analysed, so frames built inside the
    block keep it after the block restores the session's value.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def order_payload(payload: Column) -> Column:
    """Struct of ``reason`` (NULL when valid), ``n_orders``, ``total_order_value``
    and ``entries`` (order id, amount) of a payload text column.

    Build frames using it inside :func:`last_value_json`.
    """
    parsed = F.try_parse_json(payload)
    # The parser stops after one value; inside brackets and as a field, whatever follows it shows.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))), "$", "array<variant>")
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    alone = F.coalesce(F.size(listed) == 1, F.lit(False)) & as_field.isNotNull()
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT")) & alone
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    entries = F.map_entries(as_map)
    all_numbers = F.forall(
        entries, lambda e: F.schema_of_variant(e["value"]).rlike(_NUMERIC_TYPE)
    )
    typed = F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("order_id"),
            F.variant_get(e["value"], "$", "double").alias("amount"),
        ),
    )
    reason = (
        F.when(payload.isNull(), F.lit(REASON_NULL))
        .when(parsed.isNull() | ~is_object, F.lit(REASON_MALFORMED))
        .when(~all_numbers, F.lit(REASON_NON_NUMERIC))
    )
    valid = reason.isNull()
    total = F.aggregate(typed, F.lit(0.0), lambda acc, e: acc + e["amount"])
    return F.struct(
        reason.alias("reason"),
        F.when(valid, F.size(as_map).cast("bigint")).alias("n_orders"),
        F.when(valid, total).alias("total_order_value"),
        F.when(valid, typed).alias("entries"),
    )


def judged_payloads(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Add column ``judged`` (see :func:`order_payload`) to a frame with ``payload``."""
    with last_value_json(spark):
        return messages.withColumn("judged", order_payload(F.col("payload")))
