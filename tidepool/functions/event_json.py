"""Strict parsing of ad-event JSON messages.

A message parses when it is exactly one JSON object whose members ``eventId`` and
``eventTime`` are integers (fitting 64 bits) or null, ``eventType`` a string or null, and
``eventInfo`` an object of string or null values, or null.  Other members are ignored and a
missing member is null; a repeated member name, trailing text, a number with a fraction or
exponent, or a wrong type makes the message fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """``text`` as a variant when it is exactly one JSON value, else null.

    The parser stops at the end of the first value and ignores what follows.  Put inside an array
    and inside an object, text with anything beyond one value breaks at least one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_variant_get(in_array, "$[0]", "variant"))


def _has_type(value: Column, kind: str) -> Column:
    """True for a variant of the type, a JSON null or a missing member."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin(kind, "VOID")


def parse_ad_event(text: Column) -> Column:
    """Struct ``ok, eventTime, eventId, eventType, eventInfo`` (a map) parsed from JSON text."""
    doc = whole_json(text)
    member = {name: F.try_variant_get(doc, f"$.{name}", "variant") for name in ("eventTime", "eventId", "eventType", "eventInfo")}
    info = F.try_variant_get(doc, "$.eventInfo", "map<string,variant>")
    no_info = F.coalesce(F.schema_of_variant(member["eventInfo"]), F.lit("VOID")) == "VOID"
    ok = (
        F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
        & _has_type(member["eventTime"], "BIGINT")
        & _has_type(member["eventId"], "BIGINT")
        & _has_type(member["eventType"], "STRING")
        & (no_info | F.coalesce(F.forall(F.map_values(info), lambda v: _has_type(v, "STRING")), F.lit(False)))
    )
    types = {"eventTime": "bigint", "eventId": "bigint", "eventType": "string", "eventInfo": "map<string,string>"}
    fields = [F.when(ok, F.try_variant_get(doc, f"$.{name}", kind)).alias(name) for name, kind in types.items()]
    return F.struct(ok.alias("ok"), *fields)
