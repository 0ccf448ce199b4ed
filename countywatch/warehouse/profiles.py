"""Load profiles: the two supported sets of loading rules.

``COMPAT`` is for warehouses populated under the legacy rules. It preserves their defects so that
old and new rows stay comparable. Use ``CORRECTED`` for new warehouses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from countywatch.functions.counties import OUTSIDE_MARKER, loose_key, strict_key
from countywatch.functions.text import as_column
from countywatch.warehouse.schema import COUNTY_WAGES

KeyFunction = Callable[[Column | str], Column]


@dataclass(frozen=True)
class LoadProfile:
    """The settings that differ between sets of loading rules.

    Attributes:
        match_key: normalizes stored county names, air counties and wage headers into join keys.
        water_key: builds the join key for the counties of water records.
        offers_last_header: whether the last wage column's county is added to the county dimension.
        wage_header_word: only wage columns whose header contains this substring are loaded.
        wage_key: the columns used to deduplicate county wages.
        wage_order: the sort columns that determine which duplicate cell is kept (the first).
        drops_long_remarks: whether a ``date_created`` over the length limit is set to null,
            instead of the wage line being rejected.
        rejects_unmatched_wages: whether a wage whose header matches no county is quarantined,
            rather than skipped.
        outside_marker: the text in a county name that marks it as out of state.
    """

    match_key: KeyFunction
    water_key: KeyFunction
    offers_last_header: bool
    wage_header_word: str
    wage_key: tuple[str, ...]
    wage_order: tuple[str, ...]
    drops_long_remarks: bool
    rejects_unmatched_wages: bool
    outside_marker: str = OUTSIDE_MARKER


COMPAT = LoadProfile(
    match_key=loose_key,
    water_key=as_column,
    offers_last_header=False,
    wage_header_word="County",
    wage_key=("wage_for_county",),
    wage_order=("column_no", "line"),
    drops_long_remarks=False,
    rejects_unmatched_wages=False,
)

CORRECTED = LoadProfile(
    match_key=strict_key,
    water_key=strict_key,
    offers_last_header=True,
    wage_header_word="",
    wage_key=COUNTY_WAGES.key,
    wage_order=("line", "column_no"),
    drops_long_remarks=True,
    rejects_unmatched_wages=True,
)

PROFILES = {"compat": COMPAT, "corrected": CORRECTED}
