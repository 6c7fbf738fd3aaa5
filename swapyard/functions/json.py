"""Schema-on-read access to JSON payloads.

Payloads are stored as JSON text.  Each query parses the payload once into a
``VARIANT`` column and reads keys from it; Spark's subexpression elimination
shares the repeated key lookups inside one projection.

Three situations must stay distinguishable, because the dashboards default
differently on each:

* the key is missing (``variant_get`` gives SQL NULL),
* the key holds JSON ``null`` (``is_variant_null``),
* the key holds a value of the wrong kind (text such as ``"x"`` where a
  number is expected).

A *number* is a JSON number, or a JSON string holding a finite decimal
number such as ``"36000"``.  Booleans, ``"NaN"``, ``"inf"`` and other text are
not numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written as text: optional sign, digits with an
# optional fraction, optional exponent, optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Unsigned decimal digits, the only text accepted as a whole number of seconds.
DIGITS_TEXT = r"^[0-9]+\z"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Keys the operators read.  Payloads are parsed into a struct holding each of
# these keys as a VARIANT: JSON null stays distinguishable from a missing key,
# a repeated key keeps its last value as JSON readers do, and Catalyst prunes
# the struct to the keys a query actually uses.
KNOWN_KEYS = (
    "p_total",
    "active_load",
    "energy",
    "hw_energy",
    "hw",
    "v1",
    "v2",
    "v3",
    "i1",
    "i2",
    "i3",
    "gen1_mask",
    "gen2_mask",
    "sw_calculated_energy",
    "energy_difference",
    "sw_energy",
    "sw",
    "uptime",
    "system",
    "bms_id",
    "soc",
    "bms_v",
    "bms_i",
    "bms_temp",
    "status",
)


METER_KEYS = KNOWN_KEYS[:17]
HEARTBEAT_KEYS = ("uptime", "system")
SLOT_KEYS = ("bms_id", "soc", "bms_v", "bms_i", "bms_temp", "status")


def _ddl_name(key: str) -> str:
    return "`" + key.replace("`", "``") + "`"


def parse(payload: Column, keys: Sequence[str] = KNOWN_KEYS) -> Column:
    """Parse a JSON object into a struct of ``keys``, each a VARIANT.  A key
    that is absent is SQL NULL; text that is not a JSON object gives NULL."""
    schema = "struct<" + ", ".join(f"{_ddl_name(k)}: variant" for k in keys) + ">"
    return F.from_json(payload, schema)


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL NULL when the key is missing."""
    return v.getField(key)


def _get(v: Column, key: str, type_name: str) -> Column:
    return F.try_variant_get(field(v, key), "$", type_name)


def kind(v: Column, key: str) -> Column:
    """JSON kind of the value under ``key``: the variant type name
    (``STRING``, ``BOOLEAN``, ``VOID`` for JSON null, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``OBJECT<...>``, ``ARRAY<...>``), NULL when missing."""
    return F.schema_of_variant(field(v, key))


def is_missing(v: Column, key: str) -> Column:
    """The key is absent (JSON null counts as present)."""
    return field(v, key).isNull()


def is_present(v: Column, key: str) -> Column:
    """The key exists and does not hold JSON null."""
    f = field(v, key)
    return f.isNotNull() & ~F.is_variant_null(f)


def _is_numeric_kind(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def number(v: Column, key: str) -> Column:
    """Double value of a JSON number or numeric string; NULL otherwise
    (missing, JSON null, booleans, non-numeric or non-finite text)."""
    t = kind(v, key)
    text = _get(v, key, "string")
    from_text = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    value = F.when(_is_numeric_kind(t), _get(v, key, "double")).when(
        t == "STRING", from_text
    )
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def number_or(v: Column, key: str, default: float) -> Column:
    """``number`` with ``default`` when the key is missing.  A present JSON null
    or non-numeric value stays NULL: the default covers absence only."""
    return F.when(is_missing(v, key), F.lit(float(default))).otherwise(number(v, key))


def whole_number(v: Column, key: str) -> Column:
    """Integer part of a JSON number, or the integer written as a string of
    decimal digits; NULL for anything else (JSON null, ``"12.9"``, ``"x"``)."""
    t = kind(v, key)
    text = _get(v, key, "string")
    return F.when(_is_numeric_kind(t), _get(v, key, "bigint")).when(
        (t == "STRING") & text.rlike(DIGITS_TEXT), text.try_cast("bigint")
    )


def string(v: Column, key: str) -> Column:
    """Value of a JSON string; NULL for missing keys and any other kind."""
    return F.when(kind(v, key) == "STRING", _get(v, key, "string"))


def text(v: Column, key: str) -> Column:
    """Text of a scalar value: strings as they are, numbers and booleans as
    written in JSON; NULL for missing keys and JSON null."""
    return _get(v, key, "string")


def is_true_or_one(v: Column, key: str) -> Column:
    """True when the value is the JSON number 1 (1.0 included) or JSON true.
    The string ``"1"`` and other numbers are not."""
    t = kind(v, key)
    return F.coalesce(
        F.when(_is_numeric_kind(t), _get(v, key, "double") == F.lit(1.0))
        .when(t == "BOOLEAN", _get(v, key, "boolean"))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def first_present_number(v: Column, keys: Sequence[str], default: float) -> Column:
    """Number under the first key that is present and not JSON null, else
    ``default``.  A present value that is not a number gives NULL and does not
    fall through to the next key."""
    out = F.lit(float(default))
    for key in reversed(list(keys)):
        out = F.when(is_present(v, key), number(v, key)).otherwise(out)
    return out


def is_object_text(text_col: Column) -> Column:
    """The JSON text (known to be valid) is an object."""
    return text_col.rlike(r"^[ \t\n\r]*\{")


def exactly_one_json_value(text_col: Column) -> Column:
    """True when the text is exactly one JSON value, optionally surrounded by
    white space.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the text is parsed inside a wrapper.  ``[ text ]`` with one element rejects
    trailing text unless it starts with ``]``.  Only text that has a ``]`` is
    parsed again, as ``{"v": text }``, which rejects trailing text unless it
    starts with ``}`` or continues an object.  No trailing text satisfies both.
    The parser already rejects NaN and Infinity tokens, single quotes and
    repeated keys.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), text_col, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text_col, F.lit("}")))
    one = F.coalesce(F.size(F.try_variant_get(as_array, "$", "array<variant>")) == 1, F.lit(False))
    return one & (~text_col.contains("]") | as_member.isNotNull())


def number_literal_variant(value: Column) -> Column:
    """A double as a JSON-number VARIANT, for writing derived keys."""
    return F.parse_json(value.cast("string"))


def object_entries(payload: Column, drop: Sequence[str] = ()) -> Column:
    """Entries ``(key, value VARIANT)`` of a JSON object in text order, a
    repeated key keeping only its last occurrence, without the ``drop``
    keys.  Objects without repeated keys (nearly all) skip the quadratic
    last-occurrence filter."""

    def of(m: Column) -> Column:
        entries = F.map_entries(m)
        keys = F.map_keys(m)
        last_only = F.filter(
            entries,
            lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o["key"] == e["key"]),
        )
        unique = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_only)
        return F.filter(unique, lambda e: ~e["key"].isin(*sorted(set(drop)))) if drop else unique

    # As an element of an array the object is parsed once, however often it is used.
    return F.transform(F.array(F.from_json(payload, "map<string,variant>")), of)[0]


def set_keys(payload: Column, values: dict[str, Column], remove: Sequence[str] = ()) -> Column:
    """Rewrite a JSON object: drop ``remove`` keys, then set each key of
    ``values`` to a number, or drop it where the value is NULL.  All other keys
    keep their values (a repeated key its last one)."""
    kept = object_entries(payload, tuple(remove) + tuple(values))
    added = F.filter(
        F.array(
            *[
                F.struct(F.lit(key).alias("key"), F.when(col.isNotNull(), number_literal_variant(col)).alias("value"))
                for key, col in values.items()
            ]
        ),
        lambda e: e["value"].isNotNull(),
    )
    return F.to_json(F.map_from_entries(F.concat(kept, added)))


def canonical_object(payload: Column, drop: Sequence[str] = ()) -> Column:
    """Text of a JSON object with keys sorted, numbers compared by value and
    other values re-serialised, for comparing objects whatever their key
    order, spacing and number formatting."""
    def value_text(v):
        t = F.schema_of_variant(v)
        number = F.try_variant_get(v, "$", "double").cast("string")
        return F.when(_is_numeric_kind(t), F.concat(F.lit("n:"), number)).otherwise(F.to_json(v))

    pairs = F.transform(
        object_entries(payload, drop), lambda e: F.struct(e["key"].alias("k"), value_text(e["value"]).alias("v"))
    )
    return F.to_json(F.array_sort(pairs))
