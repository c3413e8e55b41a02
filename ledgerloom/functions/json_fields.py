"""Typing top-level JSON keys of a landed line, all inside the JVM.

``parse_json`` stops at the end of the first value and ignores anything after it, so a line
such as ``{"a":1} tail`` would pass. Each line is therefore parsed once inside a fixed wrapper,
``{"v": <line>, "~": 0}``: a line that is exactly one JSON value keeps the wrapper intact (two
keys, the end marker present), while a truncated line, trailing text or an injected key breaks
it. The same parsed wrapper then serves every field read, so a line is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END_KEY = "~"
_TS_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"
_INTEGER_TEXT = r"^\s*-?\d+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def wrapped(raw: Column) -> Column:
    """The line parsed inside the wrapper object; NULL when it is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit(',"' + _END_KEY + '":0}')))


def is_object_line(raw: Column, probe: Column) -> Column:
    """True when the line is exactly one JSON object (leading and trailing blanks allowed)."""
    return F.coalesce(
        probe.isNotNull()
        & (F.size(F.try_variant_get(probe, "$", "map<string,variant>")) == 2)
        & (F.try_variant_get(probe, f"$.{_END_KEY}", "int") == 0)
        & raw.rlike(r"^[ \t\r\n]*\{"),
        F.lit(False),
    )


def _path(key: str) -> str:
    return f"$.v.{key}"


def json_id(probe: Column, key: str) -> Column:
    """An id given as a JSON integer or as a string holding one, as bigint."""
    text = json_text(probe, key)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def json_text(probe: Column, key: str) -> Column:
    """A string value, unchanged (no trimming, case kept)."""
    return F.try_variant_get(probe, _path(key), "string")


def json_rounded(probe: Column, key: str, scale: int) -> Column:
    """A number or numeric string, rounded half away from zero to ``scale`` decimals."""
    exact = F.try_variant_get(probe, _path(key), "decimal(38,18)")
    return F.round(F.when(json_text(probe, key).rlike(_NUMBER_TEXT), exact), scale)


def json_timestamp(probe: Column, key: str) -> Column:
    """Text ``YYYY-MM-DD``, ``T`` or a blank, ``HH:MM:SS`` and optional fraction, no zone."""
    text = json_text(probe, key)
    return F.when(text.rlike(_TS_TEXT), text.try_cast("timestamp_ntz"))


def json_date(probe: Column, key: str) -> Column:
    """Text ``YYYY-MM-DD`` as a date."""
    text = json_text(probe, key)
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))
