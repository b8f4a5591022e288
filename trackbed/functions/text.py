"""Expressions for parsing and normalizing OSM tags, record keys, URLs and timestamps."""

from __future__ import annotations


def parse_integer_tag(text: str) -> str:
    """Parse an integer tag such as ``' 60 '``. Values like ``'3000;25000'`` or ``'50 mph'`` become null."""
    return (
        rf"IF({text} RLIKE r'\A *[+-]?[0-9]{{1,9}} *\z', try_cast({text} AS int), NULL)"
    )


def parse_record_key(text: str) -> str:
    """Parse a numeric shapefile field as an integer, allowing an all-zero fraction. Other values become null."""
    return (
        rf"try_cast(regexp_extract({text}, r'\A([+-]?[0-9]+)(\.0*)?\z', 1) AS bigint)"
    )


def parse_route_number(ref: str) -> str:
    """Parse a timetable number from a ``ref`` tag: ``'-'`` gives null, ``'0 10'`` gives 10, ``'010'`` is unchanged."""
    normalized = rf"regexp_replace(replace({ref}, ' '), r'\A0+(?=[0-9])', '')"
    return f"IF(contains({ref}, ' '), {normalized}, nullif({ref}, '-'))"


def is_invalid_route_number(ref: str, max_chars: int) -> str:
    """Check whether a ``ref`` tag contains spaces and is non-numeric, or its parsed value exceeds ``max_chars``."""
    is_non_numeric = (
        rf"contains({ref}, ' ') AND replace({ref}, ' ') NOT RLIKE r'\A[0-9]+\z'"
    )
    return f"({is_non_numeric} OR length({parse_route_number(ref)}) > {max_chars})"


def file_name(url: str) -> str:
    return f"substring_index({url}, '/', -1)"


def strip_extension(name: str) -> str:
    return rf"regexp_replace({name}, r'\.[^.]*\z', '')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday that starts the timestamp's UTC week."""
    return f"date_sub({utc_date(timestamp)}, weekday({utc_date(timestamp)}))"
