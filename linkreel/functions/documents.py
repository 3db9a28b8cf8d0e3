"""Strict JSON parsing and schemaless editing of JSON documents.

Spark's parsers stop after the first JSON value and ignore trailing content. To detect it, the input
is parsed as the first element of an array whose second element is a checksum of the input. The
checksum appears in that position only if the input contains exactly one value.

Validated documents are edited as strings. They are split into raw members, so numbers of any size
and duplicate keys are preserved exactly.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkreel.functions.columns import let

# Disable the non-standard JSON extensions that Spark's reader accepts by default.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches objects and arrays up to six levels deep. For deeper values, brackets become separate
# tokens that are counted to track depth.
_NESTED_PATTERN = (
    rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|' * 6 + "(?!)" + r")*+[\]}]" * 6
)
_TOKEN_PATTERN = (
    rf'(?:[^"\[\]{{}},]++|{_STRING_PATTERN}|{_NESTED_PATTERN})++|[\[\]{{}},]'
)
_WHITESPACE = " \t\r\n"
# Safe as a delimiter because valid JSON never contains this character unescaped.
_SPLIT_MARKER = "\x01"


def from_json_sql(text: str, schema: str, options: Mapping[str, str]) -> str:
    """Build a ``from_json`` call as SQL, the only form that a persistent view can reuse."""
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{schema}', map({options_sql}))"


def parse_object_sql(column: str, fields: str) -> str:
    """Build SQL that parses ``fields``, such as ``"id string"``, from a JSON object.

    Evaluates to null if the input is not exactly one JSON object or a requested field has the wrong
    type. A ``string`` field accepts any value. Other fields are validated but not decoded, which
    makes this the cheapest way to validate the whole document.
    """
    checksum = f"string(xxhash64({column}))"
    parsed = from_json_sql(
        f"""concat('{{"pair":[', {column}, ',{{"seal":"', {checksum}, '"}}]}}')""",
        f"pair array<struct<{fields}, seal string>>, damage string",
        STRICT_OPTIONS | {"columnNameOfCorruptRecord": "damage"},
    )
    is_valid = f"sealed.damage IS NULL AND get(sealed.pair, 1).seal = {checksum}"
    return (
        f"transform(array({parsed}), sealed -> if({is_valid}, sealed.pair[0], NULL))[0]"
    )


def is_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type."""
    checksum = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    return F.get(F.from_json(pair, "array<string>", STRICT_OPTIONS), 1).eqNullSafe(
        checksum
    )


def parts(container: Column) -> Column:
    """Split a valid JSON object or array into its raw top-level members or elements."""
    body = let(
        _trim_whitespace(container),
        lambda text: F.substring(text, 2, F.length(text) - 2),
    )

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        fragment = F.when(
            (token == ",") & (state["depth"] == 0), _SPLIT_MARKER
        ).otherwise(token)
        return _build_parser_state(
            state["depth"] + depth_delta, F.concat(state["text"], fragment)
        )

    def group_tokens(tokens: Column) -> Column:
        delimited = F.aggregate(
            tokens, _build_parser_state(F.lit(0), F.lit("")), consume_token
        )["text"]
        is_deep = F.exists(tokens, lambda token: token.isin("[", "{"))
        items = F.transform(
            F.when(is_deep, F.split(delimited, _SPLIT_MARKER)).otherwise(tokens),
            _trim_whitespace,
        )
        return F.filter(items, lambda item: ~item.isin(",", ""))

    return let(F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), 0), group_tokens)


def member_has_name(member: Column, *names: str) -> Column:
    """Check whether a member's key is one of ``names``, allowing for Unicode escapes.

    The names must contain only ASCII word characters.
    """
    patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in names
    )
    return member.rlike(rf'\A"(?:{"|".join(patterns)})"')


def get_member_name(member: Column) -> Column:
    """Return a member's decoded key."""
    return unquote_json_string(F.regexp_extract(member, _STRING_PATTERN, 0))


def get_member_value(member: Column) -> Column:
    """Return a member's value as raw JSON."""
    return F.regexp_replace(member, rf"\A{_STRING_PATTERN}\s*:\s*", "")


def get_last_value(members: Column, name: str) -> Column:
    """Return the raw value for a key. As in JSON parsers, the last duplicate takes precedence."""
    matches = F.filter(members, lambda member: member_has_name(member, name))
    return get_member_value(F.try_element_at(matches, F.lit(-1)))


def upsert_string_members(members: Column, **updates: Column) -> Column:
    """Append string members, replacing any existing members with the same keys."""
    unchanged = F.filter(members, lambda member: ~member_has_name(member, *updates))
    return F.concat(
        unchanged,
        F.array(
            *(
                _build_member(name, quote_json_string(text))
                for name, text in updates.items()
            )
        ),
    )


def update_member(
    members: Column, name: str, prefix: str, update_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``update_fn`` to each raw value of key ``name`` that starts with ``prefix``."""

    def apply_update(value: Column) -> Column:
        return _build_member(
            name, F.when(value.startswith(prefix), update_fn(value)).otherwise(value)
        )

    return F.transform(
        members,
        lambda x: F.when(
            member_has_name(x, name), let(get_member_value(x), apply_update)
        ).otherwise(x),
    )


def to_json_object(members: Column) -> Column:
    """Build a JSON object string from raw members."""
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def remove_line_breaks(document: Column) -> Column:
    """Remove line breaks from valid JSON, where they can only occur between tokens."""
    return F.regexp_replace(document, r"[\r\n]\s*", "")


def quote_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote_json_string(json_string: Column) -> Column:
    """Decode a JSON string literal."""
    return F.get_json_object(F.concat(F.lit("["), json_string, F.lit("]")), "$[0]")


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITESPACE))


def _build_member(name: str, value: Column) -> Column:
    return F.concat(F.lit(f'"{name}":'), value)


def _build_parser_state(depth: Column, text: Column) -> Column:
    return F.struct(depth.alias("depth"), text.alias("text"))
