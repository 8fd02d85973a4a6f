"""JSON message bodies: encoding rows and decoding typed fields.

Decoding works on the message bytes with Spark's VARIANT type, so that the
JSON type of every value is known: a string ``"17"``, a fraction ``17.5`` and
an integer ``17`` stay distinguishable, which a plain ``from_json`` into a
string map cannot tell apart. Body keys match a field when their canonical
forms are equal, so export headers (``Airport.Code``), underscored names
(``Airport_Code``) and lower-case names all fill ``airport_code``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.names import canonical_key
from tarmac.schema import canonical_name

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

REASON_EMPTY = "empty"
REASON_NOT_JSON = "not_json"
REASON_BAD_TYPE = "bad_type"


def encode_json(columns: Sequence[Column]) -> Column:
    """One JSON object per row; NULL cells are left out of the object."""
    return F.to_json(F.struct(*columns))


def decode_messages(
    messages: DataFrame,
    fields: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
    value: str = "value",
    with_reason: bool = True,
    with_corrupt: bool = True,
) -> DataFrame:
    """Typed fields, a corrupt flag and a reason decoded from each message body.

    ``fields`` pairs each output field name with its type (``string``, ``int``
    or ``bigint``); the body key that fills it is the one whose canonical form
    equals the canonical form of the field name. A text field takes only JSON
    strings; a number field takes only JSON integers within the type's range.
    A value of another JSON type gives NULL and marks the message corrupt.
    Missing keys and JSON null give NULL without marking it. ``reason`` is
    ``empty`` (NULL or zero bytes), ``not_json`` (not UTF-8, not JSON or not
    one object) or ``bad_type``; it is NULL for a good message.

    The work is split into successive projections (parse, canonical keys,
    one cell per field, its JSON type) so that each intermediate is computed
    once per row; the optimizer keeps such projections apart because their
    outputs are reused. The decoded row is emitted through ``inline``: filters
    on decoded columns stay above that generator instead of being pushed
    into the decoding, where they would repeat the parse for every use.
    """
    keep = list(keep)
    text = F.col(value).cast("string")
    # The parser stops after one value. Text after an object shows only inside an array that
    # must end with the body's own hash, which a body cannot bring itself.
    seal = F.xxhash64(F.col(value))
    parsed = messages.select(
        *keep,
        F.col(value).alias("_value"),
        (F.col(value).isNull() | (F.octet_length(F.col(value)) == 0)).alias("_empty"),
        F.try_variant_get(
            F.try_parse_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")))),
            "$", "array<variant>",
        ).alias("_values"),
        seal.alias("_seal"),
    ).select(
        *keep, "_value", "_empty",
        F.when((F.size("_values") == 2) & F.try_variant_get(F.get("_values", F.lit(1)), "$", "bigint").eqNullSafe(F.col("_seal")), F.try_variant_get(F.get("_values", F.lit(0)), "$", "map<string,variant>")).alias("_body"),
    )
    keyed = parsed.select(
        *keep, "_value", "_empty", "_body",
        F.transform(F.map_keys("_body"), canonical_key).alias("_keys"),
        F.map_values("_body").alias("_vals"),
    )
    names = [n for n, _ in fields]
    cells = keyed.select(
        *keep, "_value", "_empty", F.col("_body").isNull().alias("_not_object"),
        *[
            F.get(F.col("_vals"), (F.array_position("_keys", F.lit(canonical_name(n))) - 1).cast("int")).alias(f"_c{i}")
            for i, n in enumerate(names)
        ],
    )
    typed = cells.select(
        *keep, "_value", "_empty", "_not_object",
        *[F.col(f"_c{i}") for i in range(len(names))],
        *[F.schema_of_variant(f"_c{i}").alias(f"_t{i}") for i in range(len(names))],
    )
    out_cols, bad_flags = [], []
    for i, (name, kind) in enumerate(fields):
        cell, json_type = F.col(f"_c{i}"), F.col(f"_t{i}")
        if kind == "string":
            decoded = F.when(json_type == "STRING", cell.cast("string"))
            bad = ~json_type.isin("STRING", "VOID")
        else:
            decoded = F.when(json_type == "BIGINT", cell.cast("bigint"))
            bad = ~json_type.isin("BIGINT", "VOID")
            if kind == "int":
                bad = bad | ~decoded.between(INT_MIN, INT_MAX)
                decoded = F.when(decoded.between(INT_MIN, INT_MAX), decoded.cast("int"))
        out_cols.append(decoded.alias(name))
        bad_flags.append(bad)  # NULL, which counts as no, for a missing key
    any_bad = bad_flags[0]
    for flag in bad_flags[1:]:
        any_bad = any_bad | flag
    reason = (
        F.when(F.col("_empty"), F.lit(REASON_EMPTY))
        .when(F.col("_not_object"), F.lit(REASON_NOT_JSON))
        .when(any_bad, F.lit(REASON_BAD_TYPE))
    )
    with_reason_df = typed.select(*keep, "_value", *out_cols, reason.alias("_reason"))
    final = [F.col(c) for c in [*keep, *names]]
    if with_corrupt:
        final.append(F.col("_reason").isNotNull().alias("corrupt"))
    if with_reason:
        final.append(F.col("_reason").alias("reason"))
    final.append(F.col("_value").alias("_value"))
    return with_reason_df.select(F.inline(F.array(F.struct(*final))))
