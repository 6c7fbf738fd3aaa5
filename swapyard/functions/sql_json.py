"""SQL text fragments for DuckDB that state the payload rules in plain SQL.

They are used only to write the reference SQL that tests compare the Spark
operators with.  A repeated key keeps its last value, as in JSON readers, so
values are looked up from the end of the object's key list.
"""

from __future__ import annotations

# Same number text rule as the Spark side: optional sign, digits with an
# optional fraction, optional exponent, optional surrounding white space.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def value(p: str, key: str) -> str:
    """JSON value of ``key`` (last occurrence); NULL when missing."""
    return f"list_reverse(json_extract({p}, '$.*'))[list_position(list_reverse(json_keys({p})), '{key}')]"


def jtype(p: str, key: str) -> str:
    """``BIGINT``, ``UBIGINT``, ``DOUBLE``, ``VARCHAR``, ``BOOLEAN``, ``NULL``...;
    NULL when missing."""
    return f"json_type({value(p, key)})"


def text_of(p: str, key: str) -> str:
    """Text of the value (strings unquoted, numbers as written)."""
    return f"json_extract_string({value(p, key)}, '$')"


def number(p: str, key: str) -> str:
    """Double of a JSON number or a string holding a finite decimal number; NULL otherwise."""
    t = jtype(p, key)
    s = text_of(p, key)
    raw = (
        f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{DECIMAL_TEXT}') THEN TRY_CAST(trim({s}) AS DOUBLE) END)"
    )
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def number_or(p: str, key: str, default: float) -> str:
    """``number`` with ``default`` when the key is missing."""
    return f"(CASE WHEN {jtype(p, key)} IS NULL THEN {float(default)!r} ELSE {number(p, key)} END)"


def first_present(p: str, keys, default: float) -> str:
    """Number under the first key present and not null, else ``default``; a non-numeric
    value stops the chain as NULL."""
    branches = " ".join(
        f"WHEN {jtype(p, k)} IS NOT NULL AND {jtype(p, k)} <> 'NULL' THEN {number(p, k)}" for k in keys
    )
    return f"(CASE {branches} ELSE {float(default)!r} END)"


def whole_number(p: str, key: str) -> str:
    """Integer part of a JSON number, or a string of decimal digits; NULL otherwise."""
    t = jtype(p, key)
    s = text_of(p, key)
    return (
        f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(CAST({s} AS DOUBLE)) AS BIGINT) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"
    )


def present(p: str, key: str) -> str:
    """The key exists and is not JSON null."""
    return f"coalesce({jtype(p, key)} <> 'NULL', false)"


def string(p: str, key: str) -> str:
    """Value of a JSON string; NULL for other kinds."""
    return f"(CASE WHEN {jtype(p, key)} = 'VARCHAR' THEN {text_of(p, key)} END)"


def scalar_text(p: str, key: str) -> str:
    """Text of any value that is not JSON null."""
    return f"(CASE WHEN {jtype(p, key)} <> 'NULL' THEN {text_of(p, key)} END)"


def is_one(p: str, key: str) -> str:
    """The value is the JSON number 1 or JSON true."""
    t = jtype(p, key)
    s = text_of(p, key)
    return (
        f"coalesce(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) = 1 "
        f"WHEN {t} = 'BOOLEAN' THEN {s} = 'true' ELSE false END, false)"
    )


def utc_date(ts: str) -> str:
    """UTC calendar date of a timestamp."""
    return f"CAST(timezone('UTC', {ts}) AS DATE)"
