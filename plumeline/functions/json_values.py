"""Type-preserving parsing of JSON with an unknown schema.

`from_json` can read any value as a string, but then "7" and 7 are indistinguishable. Every string
in a document, including keys, is therefore first tagged with a leading underscore, which no other
JSON value starts with. The other functions in this module expect tagged JSON.

Spark's variant type also preserves types, but it rejects duplicate keys and corrupts non-ASCII
text on a JVM whose default charset is not UTF-8.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "_"

# Matches an opening quote and captures the rest of the string literal.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Maps a value's first character to its JSON type. Any other character indicates a number.
_TYPE_BY_START = {
    _TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def tag_strings(document: Column) -> Column:
    """Tag every string in the document. This does not change whether it is valid JSON."""
    return F.regexp_replace(document, _STRING, f'"{_TAG}$1')


def is_json(document: Column) -> Column:
    """Return whether the document is exactly one valid JSON value."""
    return _parse_strict(document, "string").isNotNull() | document.rlike(
        r"\A\s*null\s*\z"
    )


def parse_object_list(document: Column, key: str, schema: str) -> Column:
    """Parse a JSON array at the top level or under `key`; return null for other documents.

    Objects are parsed with the struct or map type `schema`. Non-object items and mismatched fields
    become null. Spark treats those as malformed JSON, so such arrays are reparsed item by item.
    """
    per_item = F.transform(
        _parse_list_items(document, key, "string"), lambda x: as_object(x, schema)
    )
    return F.coalesce(_parse_list_items(document, key, schema), per_item)


def as_object(value: Column, schema: str) -> Column:
    """Parse a raw JSON value with the struct or map type `schema`; return null for non-objects."""
    return F.from_json(F.when(value.startswith("{"), value), schema)


def json_type(value: Column) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    type_cases = [
        F.when(value.startswith(prefix), name)
        for prefix, name in _TYPE_BY_START.items()
    ]
    return F.when(value.isNull(), "null").otherwise(
        F.coalesce(*type_cases, F.lit("number"))
    )


def as_text(value: Column) -> Column:
    """Return the untagged content of a string or key, or null for any other type."""
    return F.when(value.startswith(_TAG), F.substr(value, F.lit(len(_TAG) + 1)))


def unquoted(value: Column) -> Column:
    """Return the untagged content of a string, or the raw text of any other value."""
    return F.coalesce(as_text(value), value)


def deduplicate_entries(fields: Column) -> Column:
    """Return the entries of a map parsed from a JSON object, keeping the last entry per key."""
    keys = F.map_keys(fields)
    entries = F.map_entries(fields)
    size = F.array_size(keys)
    deduplicated = F.filter(
        entries, lambda e, i: F.array_position(F.reverse(keys), e.key) == size - i
    )
    return F.when(F.array_size(F.array_distinct(keys)) == size, entries).otherwise(
        deduplicated
    )


def _parse_list_items(document: Column, key: str, schema: str) -> Column:
    top_level = _parse_strict(document, f"array<{schema}>")
    wrapped = _parse_strict(document, f"struct<{_TAG}{key}: array<{schema}>>")
    return F.when(document.rlike(r"\A\s*\["), top_level).otherwise(wrapped[_TAG + key])


def _parse_strict(document: Column, schema: str) -> Column:
    """Parse the document as `schema`; return null if it does not match or has trailing content.

    Spark ignores anything after the first value. To detect trailing content, the document is
    wrapped in a single-item array inside an envelope whose last field must match a checksum.
    """
    checksum = F.xxhash64(document)
    text = F.concat(
        F.lit('{"items": ['), document, F.format_string('], "end": %d}', checksum)
    )
    envelope = F.from_json(
        text, f"items array<{schema}>, end bigint, error string", _STRICT
    )

    def unwrap_envelope(parsed: Column) -> Column:
        is_complete = (parsed["end"] == checksum) & (F.array_size(parsed["items"]) == 1)
        return F.when(is_complete & parsed["error"].isNull(), parsed["items"][0])

    # Passing the envelope through a lambda makes Spark parse it once rather than once per use.
    return F.transform(F.array(envelope), unwrap_envelope)[0]
