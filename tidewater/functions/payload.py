"""Payload decoding and JSON parsing.

JSON text is parsed once into a VARIANT with ``try_parse_json`` and fields
are read from it.  The variant keeps a JSON number's decimal digits (so an
epoch of ``1771592373.5`` stays that text and a price keeps its exact value),
reports the JSON type of every value, and yields NULL rather than an error for
payloads that are not valid JSON.  Key lookups are exact, so ``TradeId`` is
not ``tradeId``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.schemas import (MONEY, ORDER_LINE_FIELDS, ORDER_LINE_INT_FIELDS,
                               ORDER_LINE_MONEY_FIELDS, TRADE_FIELDS)

# A whole string, or a well-formed number that is no key. Escapes are hidden before, so a string ends at the next quote.
_STRING_OR_NUMBER = (r'("[^"]*+")|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|\s*+:)')
# First character of a number that was made a text; no message can hold it, since Unicode gives it no meaning.
_NUMBER = "﷐"
# A number that a VARIANT may write differently: with a fraction or exponent, a negative zero, or too long for a bigint.
_INEXACT_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _path(prefix: str, key: str) -> str:
    return f"{prefix}['{key}']"


def decode_payload(payload: Column | str) -> Column:
    """Binary payload as UTF-8 text; invalid byte sequences become U+FFFD.

    NULL stays NULL and empty bytes give an empty string.  Never raises.
    """
    return F.make_valid_utf8(_col(payload).cast("string"))


def json_object(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not exactly one valid JSON value.

    Spark's parser stops at the end of the value and ignores what follows.  The
    text is therefore parsed as the first of two elements, and the second, a
    checksum of the text, has to arrive too.  Of repeated keys the last one
    counts, if the session allows them (see :func:`tidewater.session.allow_repeated_keys`).
    """
    def sealed(x: Column) -> Column:
        seal = F.xxhash64(x["text"]).cast("string")
        return F.struct(F.try_parse_json(F.concat(F.lit("["), x["text"], F.lit(',"'), seal, F.lit('"]'))).alias("both"),
                        seal.alias("seal"))

    return once(once(F.struct(_col(text).alias("text")), sealed), lambda x: F.when(
        F.try_variant_get(x["both"], "$[1]", "string") == x["seal"], F.try_variant_get(x["both"], "$[0]", "variant")))


def json_texts(text: Column | str) -> Column:
    """Like :func:`json_object`, but every number is a text, digit for digit as written.

    A VARIANT drops trailing zeros (``130.0`` would become ``130``).  These
    texts start with a mark that :func:`trade_message` removes.  A message whose
    numbers are all short integers comes out as written anyway and is left as it is.
    """
    def mark(text: Column) -> Column:
        plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01\x01")), F.lit('\\"'), F.lit("\x01\x02"))
        marked = F.regexp_replace(plain, _STRING_OR_NUMBER, "$1\x03$2\x04")
        for sign, meaning in (("\x03\x04", ""), ("\x03", f'"{_NUMBER}'), ("\x04", '"'), ("\x01\x02", '\\"'), ("\x01\x01", "\\\\")):
            marked = F.replace(marked, F.lit(sign), F.lit(meaning))
        # Control characters are not allowed in JSON; such a text must not become valid by the replacements.
        return F.when(~text.rlike("[\x01-\x04]"), marked)

    return json_object(once(_col(text), lambda text: F.when(text.rlike(_INEXACT_NUMBER), mark(text)).otherwise(text)))


def _struct_of_strings(names: list[str]) -> str:
    return "struct<" + ",".join(f"`{n}`:string" for n in names) + ">"


def trade_message(variant: Column | str) -> Column:
    """The eight trade fields of :func:`json_texts` as text, or NULL when the payload is not an object.

    A string gives its unescaped text; a number, boolean, object or array gives
    its JSON text, with numbers as written and without white space between
    elements; JSON null and missing keys give NULL; other keys are ignored.
    """
    message = F.try_variant_get(_col(variant), "$", _struct_of_strings(TRADE_FIELDS))
    bare = lambda value: F.when(value.contains(_NUMBER), F.regexp_replace(value, f'"?{_NUMBER}([^"]*)"?', "$1")).otherwise(value)
    return once(message, lambda m: F.when(
        m.isNotNull(), F.struct(*[bare(m.getField(name)).alias(name) for name in TRADE_FIELDS])))


def object_has_key(variant: Column | str, prefix: str = "$") -> Column:
    """True when the value at ``prefix`` is a JSON object."""
    probe = F.try_variant_get(_col(variant), prefix, "struct<`__probe__`:string>")
    return probe.isNotNull()


def _json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def _int_value(variant: Column, path: str) -> Column:
    """A JSON integer within int range; anything else (text, 5.0, 3e9) is NULL."""
    return F.when(_json_type(variant, path) == "BIGINT",
                  F.try_variant_get(variant, path, "int"))


def _money_value(variant: Column, path: str) -> Column:
    """A JSON number as decimal(38,10), rounded half away from zero.

    Integers and decimals are converted from their exact decimal digits;
    numbers written with an exponent are read from their shortest text.
    Quoted numbers and other types give NULL.
    """
    kind = _json_type(variant, path)
    exact = F.try_variant_get(variant, path, MONEY.simpleString())
    from_text = F.try_variant_get(variant, path, "string").try_cast(MONEY)
    return (F.when((kind == "BIGINT") | kind.startswith("DECIMAL"), exact)
            .when(kind == "DOUBLE", from_text))


def _date_value(variant: Column, path: str) -> Column:
    """A JSON string holding a valid yyyy-MM-dd date; anything else is NULL."""
    text = F.try_variant_get(variant, path, "string")
    return F.when((_json_type(variant, path) == "STRING") & text.rlike(_ISO_DATE),
                  F.try_to_date(text, "yyyy-MM-dd"))


def _row_image(variant: Column, prefix: str) -> Column:
    fields = []
    for name in ORDER_LINE_FIELDS:
        path = _path(prefix, name)
        if name in ORDER_LINE_INT_FIELDS:
            value = _int_value(variant, path)
        elif name in ORDER_LINE_MONEY_FIELDS:
            value = _money_value(variant, path)
        else:
            value = _date_value(variant, path)
        fields.append(value.alias(name))
    return F.when(object_has_key(variant, prefix), F.struct(*fields))


def envelope_row_image(variant: Column | str) -> Column:
    """The typed row image under key ``data``; NULL when there is no data object.

    Ids and quantity need JSON integers in int range, money fields JSON
    numbers, ORDER_DATE a valid yyyy-MM-dd text; a value that does not fit is
    NULL on its own.
    """
    return _row_image(_col(variant), "$['data']")


def flat_row_image(variant: Column | str) -> Column:
    """The typed row image read from the top level of the payload object."""
    return _row_image(_col(variant), "$")


def envelope_metadata_map(variant: Column | str) -> Column:
    """The envelope's ``metadata`` object as a text map; whole numbers keep all their digits."""
    return F.try_variant_get(_col(variant), "$['metadata']", "map<string,string>")


def pick_field(variant: Column | str, name: str) -> Column:
    """Text of the exactly-cased key ``name`` of the payload object, else NULL."""
    return F.try_variant_get(_col(variant), _path("$", name), "string")
