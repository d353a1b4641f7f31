"""Column expressions that parse raw app-event log lines.

A log line looks like ``2026-03-01 00:04:44.778 INFO [api-5] {...}``: a
prefix, then usually one JSON object (the *envelope*). The envelope holds
``device_id`` and ``events``; ``events`` is normally a string that itself
holds a JSON array of event objects, and location events carry
``segmentation.address`` text such as ``province:P\\ncity:C\\n``.

Every function here returns a Column built from Spark built-ins (string
functions, ``try_parse_json`` variants, higher-order array functions and
Java regular expressions), so parsing stays inside whole-stage codegen and
works the same in batch and streaming plans. Nothing raises on bad input:
each stage yields null and ``reject_reason`` names the first stage that
failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The location pattern: "province", optional ASCII white space, a colon, any
# text (greedy, across lines), "city", optional white space, a colon, the
# shortest text up to the next newline. Java's \s is ASCII white space.
LOCATION_PATTERN = r"(?s)province\s*:(.*)city\s*:(.*?)\n"

# Characters trimmed from both ends of the province: the Unicode white space
# set (tab, newline, vertical tab, form feed, CR, the four information
# separators U+001C-U+001F, space, U+0085, no-break space, U+1680,
# U+2000-U+200A, line and paragraph separators, U+202F, U+205F and the
# ideographic space U+3000).
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
_STRIP_PATTERN = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+\z"

# Outcomes of judging one line, in the order the checks apply.
REJECT_REASONS = (
    "no_envelope",
    "bad_envelope",
    "no_events",
    "bad_events",
    "no_address",
    "bad_address",
    "incomplete_location",
    "no_device",
)
ACCEPTED = "accepted"


def extract_envelope(line: Column) -> Column:
    """Text from the first ``{"`` through the last ``"}`` after it, or null.

    The span is greedy and unchecked: it may hold two objects, broken JSON
    or trailing text. Built from string positions, so long lines cost one
    linear scan and no regex backtracking.
    """
    start = F.instr(line, '{"')
    # Position of the quote of the last '"}' = length - (index of '}"' in the reversed line).
    last_quote = F.length(line) - F.instr(F.reverse(line), '}"')
    has_span = (start > 0) & (F.instr(F.reverse(line), '}"') > 0) & (last_quote > start + 1)
    return F.when(has_span, line.substr(start, last_quote + 2 - start))


def parse_strict_json(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one strict JSON value, else null.

    ``try_parse_json`` rejects single quotes, missing values, NaN, control
    characters, truncation and duplicate keys but ignores trailing text,
    which ``nothing_after_value`` rules out.
    """
    return F.when(nothing_after_value(text), F.try_parse_json(text))


def nothing_after_value(text: Column) -> Column:
    """True when no text but white space follows the first JSON value in ``text``.

    Pairs with ``try_parse_json`` (which parses the first value strictly and
    ignores what follows): ``[t]`` must hold one element and ``[t,0]`` two.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def variant_string(v: Column) -> Column:
    """The string held by a variant when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def envelope_field(envelope_variant: Column, name: str) -> Column:
    """Top-level field of the decoded envelope as a variant (null when absent)."""
    return F.try_variant_get(envelope_variant, f"$.{name}", "variant")


def count_objects(events: Column) -> Column:
    """Number of elements of an ``array<variant>`` that are JSON objects."""
    return F.size(F.filter(events, lambda e: F.schema_of_variant(e).startswith("OBJECT")))


def typed_event(event: Column, pos: Column) -> Column:
    """pos, event_key, n, total, address of an event that is a JSON object, else null."""
    field = lambda name: F.try_variant_get(event, f"$.{name}", "variant")
    count, total = field("count"), field("sum")
    is_number = F.schema_of_variant(total).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(
        F.schema_of_variant(event).startswith("OBJECT"),
        F.struct(
            pos.alias("pos"),
            variant_string(field("key")).alias("event_key"),
            F.when(F.schema_of_variant(count) == "BIGINT", F.try_variant_get(count, "$", "bigint")).alias("n"),
            F.when(is_number, F.try_variant_get(total, "$", "double")).alias("total"),
            variant_string(_address_value(event)).alias("address"),
        ),
    )


def _address_value(e: Column) -> Column:
    return F.try_variant_get(e, "$.segmentation.address", "variant")


def address_values(events: Column) -> Column:
    """Per event that carries ``segmentation.address`` (any value), that value.

    Returns ``array<variant>`` in event order; non-object events and events
    whose segmentation is not an object are skipped.
    """
    return F.transform(F.filter(events, lambda e: _address_value(e).isNotNull()), _address_value)


def address_strings(addresses: Column) -> Column:
    """The address values as text, null where a value is not a JSON string."""
    return F.transform(addresses, variant_string)


def first_location_address(address_texts: Column) -> Column:
    """The first address string that contains a match of the location pattern."""
    matching = F.filter(address_texts, lambda a: a.isNotNull() & a.rlike(LOCATION_PATTERN))
    return F.get(matching, 0)


def strip_space(text: Column) -> Column:
    """``text`` without Unicode white space at both ends."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def province_of(address: Column) -> Column:
    """Province part of a matching address, Unicode white space trimmed."""
    return strip_space(F.regexp_extract(address, LOCATION_PATTERN, 1))


def city_of(address: Column) -> Column:
    """City part of a matching address, exactly as written (no trimming)."""
    return F.regexp_extract(address, LOCATION_PATTERN, 2)


def reject_reason(
    envelope: Column,
    envelope_ok: Column,
    events_kind: Column,
    events: Column,
    n_address: Column,
    location_address: Column,
    province: Column,
    city: Column,
    device_id: Column,
) -> Column:
    """First reason a line cannot be used, or null when it is accepted."""
    return (
        F.when(envelope.isNull(), F.lit("no_envelope"))
        .when(~envelope_ok, F.lit("bad_envelope"))
        .when(events_kind == "absent", F.lit("no_events"))
        .when(events.isNull(), F.lit("bad_events"))
        .when(n_address == 0, F.lit("no_address"))
        .when(location_address.isNull(), F.lit("bad_address"))
        .when((province == "") | (city == ""), F.lit("incomplete_location"))
        .when(device_id.isNull(), F.lit("no_device"))
    )
