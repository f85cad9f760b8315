"""The declaration topic: bare JSON messages, one declaration each.

``classify_messages`` turns a DataFrame of messages (the columns a Kafka consumer delivers:
``value`` binary plus ``partition``, ``offset``, ``timestamp`` ...) into typed declaration
columns and a ``reason`` that is null for a readable message. It works on batch and streaming
DataFrames alike. Validation is done on the parsed JSON value itself (Spark's VARIANT type), so
JSON types are checked exactly: ``"12,50"`` is a string and rejects an amount field, ``2022.0``
is not an integer, a field in other case (``anio``) is simply another field and is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantonal.operators.fence import projection_fence
from cantonal.schema import AMOUNT, MEASURES, WIRE_FIELDS

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NULL_TYPE = "VOID"
#: Wide enough to compare any amount of a message with the stored one without rounding it to cents.
BY_VALUE = "decimal(38,18)"

_KIND = {
    "id": "integer",
    "year": "integer",
    "month": "integer",
    "sector": "string",
    "province": "string",
    "canton": "string",
    **{m: "number" for m in MEASURES},
}


#: The kinds of JSON values that fit a field of each kind.
_FITTING = {"integer": ["integer"], "string": ["string"], "number": ["integer", "fraction"]}


def _json_kind(t: Column) -> Column:
    """``integer``, ``fraction``, ``string`` or ``other`` for the name of a JSON value's type; null for a JSON null."""
    return (
        F.when(t == "STRING", "string")
        .when(t.isin(_INTEGER_TYPES), "integer")
        .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), "fraction")
        .when(t != _NULL_TYPE, "other")
    )


def _record_type() -> str:
    fields = []
    for wire, col in WIRE_FIELDS:
        kind = _KIND[col]
        sql = {"integer": "bigint" if col == "id" else "int", "string": "string"}.get(kind, AMOUNT.simpleString())
        fields.append(f"`{wire}`: {sql}")
    return "struct<" + ", ".join(fields) + ">"


def _opened(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Parse each message's text once: ``_w`` is a one-element VARIANT array that holds its value."""
    text = F.col("value").cast("string")
    # The text is parsed inside brackets and inside an object. Content after the object either
    # makes one of the two fail or shows up as a second element: what closes one kind of wrapper
    # early leaves the other open. Text without a closing bracket can't close the first.
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return messages.select(
        *keep,
        F.col("value").isNull().alias("_null"),
        F.is_valid_utf8(text).alias("_utf8"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_w"),
        F.when(F.contains(text, F.lit("]")), closed).otherwise(True).alias("_closed"),
    )


def _one_object(fields: Column) -> Column:
    """Whether an opened message is exactly one JSON object, ``fields`` being its map of fields."""
    return fields.isNotNull() & F.variant_get("_w", "$[1]", "variant").isNull() & F.col("_closed")


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each message; add typed declaration columns and ``reason`` (null when accepted).

    ``keep`` lists message columns to carry through (default: partition, offset, timestamp, value).
    Each message is parsed once into a VARIANT; one struct cast gives the JSON value of every field, for
    its kind, and another every typed value (a field that does not cast is null on its own).
    The steps are kept short, as the JVM doesn't compile long methods and would interpret every message.
    """
    keep = ["partition", "offset", "timestamp", "value"] if keep is None else keep
    parsed = _opened(messages, keep)
    v = F.variant_get("_w", "$[0]", "variant")
    fields = F.try_variant_get(v, "$", "struct<" + ", ".join(f"`{wire}`: variant" for wire, _ in WIRE_FIELDS) + ">")
    typed = projection_fence(
        parsed.select(
            *keep, "_null", "_utf8", "_w", "_closed", fields.alias("_f"), F.try_variant_get(v, "$", _record_type()).alias("_rec")
        )
    )
    types = F.array(*[F.schema_of_variant(F.col("_f")[wire]) for wire, _ in WIRE_FIELDS])
    single = _one_object(F.col("_f")).alias("_single")
    typed = projection_fence(typed.select(*keep, "_null", "_utf8", single, "_rec", F.transform(types, _json_kind).alias("_kinds")))
    kinds = [F.col("_kinds")[i].alias(f"_kind_{col}") for i, (_, col) in enumerate(WIRE_FIELDS)]
    typed = projection_fence(typed.select(*keep, "_null", "_utf8", "_single", "_rec", *kinds))
    values = {col: F.col("_rec")[wire] for wire, col in WIRE_FIELDS}
    # CODIGO is informative only: a non-integer id gives a null id, not a reject.
    values["id"] = F.when(F.col("_kind_id") == "integer", values["id"])
    checks: list[Column] = [
        F.when(F.col("_null"), F.lit("null value")),
        F.when(~F.col("_utf8"), F.lit("invalid utf-8")),
        F.when(~F.col("_single"), F.lit("not one json object")),
    ]
    for wire, col in WIRE_FIELDS[1:]:
        kind = F.col(f"_kind_{col}")
        problem = F.when(~kind.isin(_FITTING[_KIND[col]]), F.lit(f"wrong type: {wire}"))
        if _KIND[col] != "string":
            problem = problem.when(kind.isNotNull() & values[col].isNull(), F.lit(f"out of range: {wire}"))
        checks.append(problem)
    # A last fence: filters on ``reason`` then test one column instead of every check.
    return projection_fence(
        typed.select(
            *keep,
            *[values[col].alias(col) for _, col in WIRE_FIELDS],
            F.coalesce(*checks).alias("reason"),
        )
    )


def published_values(messages: DataFrame) -> DataFrame:
    """What each message says, compared by value rather than fitted to the declaration's types.

    Returns ``partition``, ``offset``, ``id``, ``reason`` (why a message can't be read as one with an
    id, else null), ``typed`` (no field is of another JSON type) and ``said``, which equals
    ``declared_values`` of the declaration if the message is true to it.
    """
    keep = ["partition", "offset"]
    fields = F.try_variant_get(F.variant_get("_w", "$[0]", "variant"), "$", "map<string,variant>")
    opened = projection_fence(
        _opened(messages, keep).select(*keep, "_null", "_utf8", fields.alias("_f"), _one_object(fields).alias("_single"))
    )
    said, typed, number = [], F.lit(True), ["DOUBLE", "FLOAT", *_INTEGER_TYPES]
    for wire, col in WIRE_FIELDS[1:]:
        value, kind = F.col("_f")[wire], F.schema_of_variant(F.col("_f")[wire])
        text = _KIND[col] == "string"
        fits = kind == "STRING" if text else kind.isin(number) | kind.startswith("DECIMAL")
        typed = typed & F.coalesce(fits | (kind == _NULL_TYPE), F.lit(True))
        said.append(F.when(fits, F.try_variant_get(value, "$", "string" if text else BY_VALUE)).alias(col))
    code = F.col("_f")[WIRE_FIELDS[0][0]]
    number_id = F.when(F.schema_of_variant(code).isin(_INTEGER_TYPES), F.try_variant_get(code, "$", "bigint"))
    reason = (
        F.when(F.col("_null"), "null value")
        .when(~F.col("_utf8"), "invalid utf-8")
        .when(~F.coalesce("_single", F.lit(False)), "not one json object")
        .when(number_id.isNull(), "no integer id")
    )
    return opened.select(
        *keep, F.when(reason.isNull(), number_id).alias("id"), reason.alias("reason"), typed.alias("typed"),
        F.struct(*said).alias("said"),
    )


def declared_values() -> Column:
    """The fields of a declaration in the form of ``published_values``."""
    columns = [col for _, col in WIRE_FIELDS[1:]]
    return F.struct(*[F.col(c) if _KIND[c] == "string" else F.col(c).cast(BY_VALUE).alias(c) for c in columns])


def accepted_declarations(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed declaration rows of the readable messages, keeping partition, offset and timestamp."""
    classified = classify_messages(messages, keep=["partition", "offset", "timestamp"])
    return accepted_declarations(classified)


def message_rejects(messages: DataFrame) -> DataFrame:
    """The messages that cannot be read as a declaration, with a short reason."""
    return rejected_messages(classify_messages(messages, keep=["partition", "offset", "value"]))
