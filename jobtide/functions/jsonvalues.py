"""Column functions over JSON values held as Spark VARIANT.

Feeds are loosely typed: a salary may arrive as text, a number or `true`, a
title as a number.  Parsing records into VARIANT keeps the JSON type of every
value, so the rules that depend on it (type checks, "wrong types become
null", Python-style rendering of values) stay exact and run in the JVM.

The helpers work on column names and are written as SQL expressions, so a
wide projection is built with a handful of calls instead of one call per
expression node.  `*_sql` functions return SQL text; the others return
Columns.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def field_sql(record: str, key: str) -> str:
    """The VARIANT value under top-level `key` of a VARIANT column; NULL when the key is absent."""
    path = f"$.{key}" if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key) else '$["' + key.replace('"', '\\"') + '"]'
    return f"try_variant_get({q(record)}, '{path}', 'variant')"


def field(record: str, key: str) -> Column:
    return F.expr(field_sql(record, key))


def kind_sql(value: str) -> str:
    """JSON type of a VARIANT column, named as Python's json module would type it.

    One of str, int, float, bool, list, dict, null (JSON null), or NULL when
    the value is absent.  JSON integers parse to BIGINT (DECIMAL(p,0) with
    p > 18 when larger); a number written with a fraction or a trailing `.0`
    parses to DECIMAL, and one with an exponent to DOUBLE.
    """
    v = q(value)
    t = f"schema_of_variant({v})"
    return (
        f"CASE WHEN {v} IS NULL THEN NULL "
        f"WHEN {t} = 'STRING' THEN 'str' "
        f"WHEN {t} = 'BOOLEAN' THEN 'bool' "
        f"WHEN {t} = 'VOID' THEN 'null' "
        f"WHEN {t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'int' "
        f"WHEN {t} IN ('DOUBLE', 'FLOAT') THEN 'float' "
        f"WHEN {t} RLIKE '^DECIMAL\\\\((19|[2-9][0-9]),0\\\\)$' THEN 'int' "
        f"WHEN {t} LIKE 'DECIMAL%' THEN 'float' "
        f"WHEN {t} LIKE 'ARRAY%' THEN 'list' "
        f"WHEN {t} LIKE 'OBJECT%' THEN 'dict' "
        f"ELSE 'other' END"
    )


def kind(value: str) -> Column:
    return F.expr(kind_sql(value))


def with_kinds(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add `<c>_kind` for each VARIANT column `c`, in its own projection.

    Kinds are computed once; expressions built on them stay small, and
    Catalyst keeps the projection instead of copying the type test into
    every use.
    """
    return df.selectExpr("*", *[f"{kind_sql(c)} AS {q(c + '_kind')}" for c in columns])


def as_string_sql(value: str, kind_col: str) -> str:
    return f"CASE WHEN {q(kind_col)} = 'str' THEN try_variant_get({q(value)}, '$', 'string') END"


def as_double_sql(value: str, kind_col: str) -> str:
    return f"CASE WHEN {q(kind_col)} IN ('int', 'float') THEN try_variant_get({q(value)}, '$', 'double') END"


def as_int_sql(value: str, kind_col: str) -> str:
    return f"CASE WHEN {q(kind_col)} = 'int' THEN try_variant_get({q(value)}, '$', 'int') END"


def as_string(value: str, kind_col: str | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.expr(as_string_sql(value, kind_col or value + "_kind"))


def as_double(value: str, kind_col: str | None = None) -> Column:
    """The value when it is a JSON number (never a boolean), else NULL."""
    return F.expr(as_double_sql(value, kind_col or value + "_kind"))


def as_int(value: str, kind_col: str | None = None) -> Column:
    """The value when it is a JSON integer, else NULL."""
    return F.expr(as_int_sql(value, kind_col or value + "_kind"))


def as_string_array_sql(value: str) -> str:
    """The value when it is a JSON list, with non-string elements as NULL."""
    v = q(value)
    return (
        f"CASE WHEN schema_of_variant({v}) LIKE 'ARRAY%' THEN transform("
        f"try_variant_get({v}, '$', 'array<variant>'), "
        f"e -> CASE WHEN schema_of_variant(e) = 'STRING' THEN try_variant_get(e, '$', 'string') END) END"
    )


def as_string_array(value: str) -> Column:
    return F.expr(as_string_array_sql(value))


def string_at(record: str, key: str) -> Column:
    """A key's value when it is a JSON string, else NULL."""
    f = field_sql(record, key)
    return F.expr(f"CASE WHEN schema_of_variant({f}) = 'STRING' THEN try_variant_get({f}, '$', 'string') END")


def python_text_sql(value: str, kind_col: str) -> str:
    """Render a JSON value as Python's `str()` renders the decoded value.

    Strings stay as they are, integers print their digits, floats print their
    shortest form with at least one decimal (`95000.0`), booleans print
    `True`/`False`, JSON null gives NULL.  Doubles in [1e7, 1e16) print
    positionally in Python but in E-notation in Java, so they go through a
    decimal with trailing zeros trimmed.
    """
    v, k = q(value), q(kind_col)
    text = f"try_variant_get({v}, '$', 'string')"
    dbl = f"try_variant_get({v}, '$', 'double')"
    positional = (
        f"regexp_replace(regexp_replace(CAST(try_variant_get({v}, '$', 'decimal(38,10)') AS STRING), "
        f"'0+$', ''), '\\\\.$', '.0')"
    )
    as_float = (
        f"CASE WHEN schema_of_variant({v}) LIKE 'DECIMAL%' AND NOT contains({text}, '.') THEN concat({text}, '.0') "
        f"WHEN schema_of_variant({v}) IN ('DOUBLE', 'FLOAT') AND abs({dbl}) >= 1e7 AND abs({dbl}) < 1e16 "
        f"THEN {positional} ELSE {text} END"
    )
    return (
        f"CASE WHEN {k} IN ('str', 'int') THEN {text} "
        f"WHEN {k} = 'float' THEN {as_float} "
        f"WHEN {k} = 'bool' THEN CASE WHEN try_variant_get({v}, '$', 'boolean') THEN 'True' ELSE 'False' END "
        f"WHEN {k} IN ('list', 'dict') THEN to_json({v}) END"
    )


def python_text(value: str, kind_col: str | None = None) -> Column:
    return F.expr(python_text_sql(value, kind_col or value + "_kind"))


def is_truthy_sql(value: str, kind_col: str) -> str:
    """Python truthiness of a JSON value: absent, null, "", 0, false, [] and {} are falsy."""
    v, k = q(value), q(kind_col)
    return (
        f"CASE WHEN {v} IS NULL OR {k} = 'null' THEN false "
        f"WHEN {k} = 'str' THEN try_variant_get({v}, '$', 'string') != '' "
        f"WHEN {k} IN ('int', 'float') THEN try_variant_get({v}, '$', 'double') != 0 "
        f"WHEN {k} = 'bool' THEN try_variant_get({v}, '$', 'boolean') "
        f"WHEN {k} = 'list' THEN size(try_variant_get({v}, '$', 'array<variant>')) > 0 "
        f"WHEN {k} = 'dict' THEN to_json({v}) != '{{}}' "
        f"ELSE true END"
    )


def is_truthy(value: str, kind_col: str | None = None) -> Column:
    return F.expr(is_truthy_sql(value, kind_col or value + "_kind"))


def with_fields(df: DataFrame, record: str, keys: list[str], prefix: str = "_v_") -> DataFrame:
    """Add `<prefix><key>` (VARIANT) and its kind for each key of a VARIANT record column."""
    staged = df.selectExpr("*", *[f"{field_sql(record, k)} AS {q(prefix + k)}" for k in keys])
    return with_kinds(staged, [prefix + k for k in keys])
