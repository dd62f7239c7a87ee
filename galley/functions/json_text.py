"""Strict JSON parsing for input that may be truncated, surrounded by extra text, or not JSON at all."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = secrets.token_hex(8)
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "'"
_TYPE_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def struct_ddl(fields: dict[str, str]) -> str:
    """Build a struct DDL string from a mapping of field names to types."""
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def parse_json_strict(text: Column, schema: str, condition: str = "true") -> Column:
    """Parse `text`, returning null unless the entire string is a single JSON value matching `schema`.

    A missing or mistyped field nulls only that field. `condition` is a SQL predicate that `{value}` must also satisfy.

    Plain `from_json` ignores content after the first value and returns partial results on a syntax error. To detect
    both, the text is wrapped in an envelope object that must parse intact. The envelope's last key is a random
    sentinel, so input that closes the envelope early is also rejected.
    """
    envelope = concat(lit('{"":'), text, lit(f',"{_SENTINEL}":null}}'))
    parsed = from_json(envelope, f"map<string, {schema}>", _STRICT_JSON_OPTIONS)
    intact_sql = f"size(e) = 2 AND map_keys(e)[1] = '{_SENTINEL}'"
    value_sql = "e['']"
    unwrap = expr(
        f"e -> IF({intact_sql}, IF({condition.format(value=value_sql)}, {value_sql}, NULL), NULL)"
    )
    # Transform a single-element array so the envelope can be referenced several times without being reparsed.
    return get(call_function("transform", array(parsed), unwrap), 0)


def field_types(text: Column) -> Column:
    """Return the top-level fields of a JSON object, in order, as an array of (field_name, json_type).

    Parsing a value as a string loses its quotes, so every string literal is prefixed with a marker first.
    """
    marked_json = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')

    def infer_field_type(entry: Column) -> Column:
        json_type = when(entry["value"].isNull(), "null")
        for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
            json_type = json_type.when(entry["value"].startswith(first_char), type_name)
        field_name = substr(entry["key"], lit(2))
        return struct(
            field_name.alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
        )

    return transform(
        map_entries(parse_json_strict(marked_json, "map<string, string>")),
        infer_field_type,
    )
