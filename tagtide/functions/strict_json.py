"""Strict JSON parsing that rejects malformed input accepted by ``from_json``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.evaluation import evaluate_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# String and number tokens, as defined by the JSON grammar.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Spark's parser has a nesting limit of 1,000 levels.
_SAFE_DEPTH = 500
_BRACKET_OR_RUN = r"""(?s)(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++)++|."""


def parse_json(
    text: Column | str,
    data_type: str,
    validator: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Parse ``text``; return null unless it is exactly one JSON value of ``data_type`` that passes ``validator``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in a
    single-element array followed by a sentinel, which the parser reaches only if the value ends where expected.
    """
    sentinel = F.xxhash64(text)
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit('],"seal":'), sentinel, F.lit("}")
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_well_formed = (
            F.isnull(parsed["damage"])
            & (parsed["seal"] == sentinel)
            & (F.size(items) == 1)
        )
        value = F.get(items, 0)
        return F.when(is_well_formed & validator(value), value)

    schema = f"items ARRAY<{data_type}>, seal BIGINT, damage STRING"
    return evaluate_once(F.from_json(envelope, schema, _OPTIONS), unwrap)


def may_exceed_max_depth(text: Column) -> Column:
    """Check whether ``text`` has enough opening brackets that it might exceed the parser's nesting limit."""
    return F.regexp_count(text, F.lit(r"[\[{]")) > _SAFE_DEPTH


def limit_json_depth(text: Column) -> Column:
    """Reduce ``text`` to within the parser's nesting limit, preserving its outer levels and whether it is valid JSON.

    A single pass uses a stack to isolate the values that start at every 500th level. Each is validated separately
    when it closes and, if valid, replaced with a numeric placeholder.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        buf = state["current"]
        stack = state["outer"]
        opens = token.isin("[", "{")
        closes = token.isin("]", "}")
        new_depth = depth + opens.cast("int") - closes.cast("int")
        is_valid = parse_json(
            F.concat(F.lit('{"value":'), buf, token, F.lit("}")), "STRUCT<unused: INT>"
        ).isNotNull()
        parent = F.concat(F.get(stack, 0), F.when(is_valid, " 0 ").otherwise("!"))
        return (
            F.when(
                opens & (new_depth % _SAFE_DEPTH == 0),
                _scan_state(new_depth, token, F.array_prepend(stack, buf)),
            )
            .when(
                closes & (depth % _SAFE_DEPTH == 0),
                _scan_state(new_depth, parent, F.slice(stack, 2, F.size(stack))),
            )
            .otherwise(_scan_state(new_depth, F.concat(buf, token), stack))
        )

    initial = _scan_state(F.lit(0), F.lit(""), F.expr("CAST(array() AS ARRAY<STRING>)"))
    tokens = F.regexp_extract_all(text, F.lit(_BRACKET_OR_RUN), 0)
    return F.aggregate(
        tokens,
        initial,
        consume_token,
        lambda state: F.when(state["depth"] == 0, state["current"]),
    )


def mask_json_values(text: Column) -> Column:
    """Replace string values with empty strings and numbers with 0, preserving whether ``text`` is valid JSON.

    Each match is anchored to the end of the previous one, so string contents are never mistaken for values.
    """
    strings_masked = F.regexp_replace(
        text, rf'\G((?:{_STRING}\s*+:|[^"]++)*+){_STRING}', '$1""'
    )
    return F.regexp_replace(
        strings_masked, rf'\G((?:{_STRING}|[^"\d-]++)*+){_NUMBER}', "$1 0 "
    )


def is_text_or_null(value: Column) -> Column:
    """Check whether a VARIANT is missing, null or a JSON string. A STRING field would accept any JSON value."""
    return F.isnull(value) | F.schema_of_variant(value).isin("STRING", "VOID")


def as_integer(value: Column) -> Column:
    """Cast a VARIANT to BIGINT if it is a JSON integer; return null for values such as ``"2"``, ``2.5`` or ``true``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def _scan_state(depth: Column, buf: Column, stack: Column) -> Column:
    return F.struct(depth.alias("depth"), buf.alias("current"), stack.alias("outer"))
