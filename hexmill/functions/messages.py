"""Strict JSON decoding and lossless JSON encoding of feed messages."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The envelope's final key. It is random so that a message cannot forge a complete envelope.
_SENTINEL_TOKEN = secrets.token_hex(8)

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def decode_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a single JSON value, returning null unless it fully matches ``data_type``.

    On its own, ``from_json`` ignores trailing text and silently nulls fields of the wrong type.
    Wrapping the text in an envelope makes both detectable. The envelope uses a map so that injected
    keys are visible; a struct would ignore them.
    """
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":{"":['), text, F.lit(f'],"{_SENTINEL_TOKEN}":null}}}}')
        ),
        f"parts map<string, array<{data_type}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid_envelope(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["parts"]) == F.lit(["", _SENTINEL_TOKEN])
        return (
            parsed["unreadable"].isNull()
            & has_expected_keys
            & (F.size(parsed["parts"][""]) == 1)
        )

    return F.get(F.filter(F.array(envelope), is_valid_envelope), 0)["parts"][""][0]


def encode_json(record: Column) -> Column:
    """Serialize a struct as a JSON object, preserving null fields and microsecond precision."""
    return F.to_json(record, _LOSSLESS_JSON_OPTIONS)


def quote_json(text: Column) -> Column:
    """Encode text as a JSON string, via an array because ``to_json`` rejects plain strings."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote_json(text: Column) -> Column:
    """Decode a quoted JSON string. Unquoted text is returned unchanged."""
    return F.when(text.rlike(r'^\s*+"'), decode_json(text, "string")).otherwise(text)


def extract_json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_json_true(value: Column) -> Column:
    """Check whether a variant is the JSON boolean ``true``; 1 and "true" do not match."""
    is_truthy = F.coalesce(value.try_cast("boolean"), F.lit(False))
    return is_truthy & (F.schema_of_variant(value) == "BOOLEAN")
