"""Typed fields from ``key=value&key=value`` payload strings.

A field ``k`` is the text after the first ``k=`` that stands at the start of
the payload or right after ``&``, up to the next ``&`` or the end:

* keys are case-sensitive and matched whole (``tchannel=`` is not ``channel=``);
* a later repeat of the key is ignored (first occurrence wins);
* ``k=`` gives the empty string, an absent key or a NULL payload gives NULL;
* values are not decoded and may contain ``=``.

``str_to_map`` cannot be used: it fails on repeated keys.  Instead the
payload is prefixed with ``&`` so every key follows the separator, ``locate``
finds the first ``&k=``, and ``substring_index`` cuts the value at the next
``&``.  These are plain string functions inside whole-stage code generation;
on real payloads they run several times faster than an anchored regular
expression per field, with the same results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.text import bounded, fill_missing

# Longer than any string value, so a substring from a position runs to the end.
_LONGEST = 2**31 - 1
# An optionally signed run of digits; anything else is not a whole number.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def payload_field(
    payload: Column | str,
    key: str,
    width: int | None = None,
    default: str | None = None,
    pair_sep: str = "&",
    kv_sep: str = "=",
) -> Column:
    """Value of ``key`` in ``payload``; optionally cut to ``width`` and defaulted."""
    p = F.col(payload) if isinstance(payload, str) else payload
    text = F.concat(F.lit(pair_sep), p)
    tag = f"{pair_sep}{key}{kv_sep}"
    pos = F.locate(tag, text)
    value = F.when(pos > 0, F.substring_index(F.substring(text, pos + len(tag), _LONGEST), pair_sep, 1))
    if width is not None:
        value = bounded(value, width)
    if default is not None:
        value = fill_missing(value, default)
    return value


def payload_long(payload: Column | str, key: str, default: int | None = None) -> Column:
    """Field ``key`` as a 64-bit whole number.

    NULL (or ``default``) when the field is absent, is not an optionally signed
    run of digits, or does not fit in 64 bits.
    """
    text = payload_field(payload, key)
    value = F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))
    if default is not None:
        value = F.coalesce(value, F.lit(default).cast("bigint"))
    return value


def payload_fields(
    df: DataFrame,
    fields: Mapping[str, str | tuple],
    payload: str = "payload",
) -> DataFrame:
    """Widen ``df`` with one column per payload field.

    ``fields`` maps an output column to a key, or to ``(key, width, default)``.
    """
    cols = {}
    for name, spec in fields.items():
        if isinstance(spec, str):
            cols[name] = payload_field(payload, spec)
        else:
            key, width, default = (tuple(spec) + (None, None))[:3]
            cols[name] = payload_field(payload, key, width, default)
    return df.withColumns(cols)
