"""Read tagged values out of the ``event_params`` key/value list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.schemas import WEB_EVENTS

SLOTS = ("string_value", "int_value", "float_value", "double_value")
# Element type of the event parameter list.
PARAM = WEB_EVENTS["event_params"].dataType.elementType


def param_keys(params: Column) -> Column:
    """The keys of ``params`` in order (empty for a NULL list).

    Read through ``coalesce`` rather than as ``params.key`` directly: a bare
    nested-field read lets nested-column pruning keep only the keys below an
    exchange while the value lookups still need the whole list, which fails
    the plan on repartitioned input.
    """
    return F.coalesce(params, F.array().cast(T.ArrayType(PARAM)))["key"]


def param_position(params: Column, key: str) -> Column:
    """1-based position of the first element with ``key`` (exact, case-sensitive); 0 if absent.

    A plain ``array_position`` over the key array inside generated code; no
    lambda is evaluated per element.
    """
    return F.array_position(param_keys(params), F.lit(key))


def first_param(params: Column, key: str, slot: str) -> Column:
    """Value slot of the first element with ``key``; NULL when the key is absent."""
    return F.get(params, (param_position(params, key) - 1).cast("int"))["value"][slot]


def has_param(params: Column, key: str) -> Column:
    """True when the list holds at least one element with ``key``."""
    return F.array_contains(param_keys(params), F.lit(key))


def unrepeated_params(params: Column, keys: Iterable[str]) -> Column:
    """TRUE for an event in which none of ``keys`` occurs twice; otherwise the job fails.

    A scalar lookup of a key that occurs twice in one event is ambiguous, so
    the job stops with an error naming the problem instead of picking one.
    Keys outside ``keys`` (for example a repeated ``page_location``) are
    ignored. Occurrences of ``keys`` (key list minus the list with them
    removed) must equal the number of distinct ones present. It is meant to
    be the first conjunct of a filter so every scanned event is checked.
    """
    keys = list(keys)
    names = param_keys(params)
    rest = names
    for k in keys:
        rest = F.array_remove(rest, F.lit(k))
    occurrences = F.size(names) - F.size(rest)
    distinct = F.size(F.array_intersect(names, F.array(*[F.lit(k) for k in keys])))
    return F.when(
        occurrences != distinct,
        F.raise_error(F.concat(F.lit("event parameter repeated within one event: "), F.array_join(names, ","))),
    ).otherwise(F.lit(True))


def visitor_key(user: Column, stream: Column) -> Column:
    """User id immediately followed by stream id; NULL when either is NULL.

    Used as the distinct-visitor key of session counts: a visitor on two
    streams counts twice, and a NULL user counts as nothing.
    """
    return F.concat(user, stream.cast("string"))
