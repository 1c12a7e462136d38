"""Spec-table rows to a key/value map, as native array and map expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pieces(row_texts: Column) -> Column:
    # "\nKEY\nVALUE\n" splits into ['', 'KEY', 'VALUE', '']; piece 1 is the key.
    return F.transform(row_texts, lambda r: F.split(r, "\n", -1))


def spec_map(row_texts: Column | str) -> Column:
    """Map of spec key to value from a card's spec-row texts.

    Each text is split on newlines; piece 1 is the key and piece 2 the value.
    Texts without a piece 2 are dropped, and of repeated keys the later row
    wins.  Keys and values are kept exactly as found.  NULL or empty input
    gives an empty map.
    """
    pieces = F.filter(_pieces(F.coalesce(_col(row_texts), F.array().cast("array<string>"))),
                      lambda p: F.size(p) >= 3)
    entries = F.transform(pieces, lambda p: F.struct(F.get(p, 1).alias("key"),
                                                     F.get(p, 2).alias("value")))
    return F.get(F.transform(F.array(entries), _last_of_each_key), 0)


def _last_of_each_key(entries: Column) -> Column:
    # As a lambda's argument, the entries are made once for a card and not again for each entry.
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries) - i - 1),
        lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def dropped_rows(row_texts: Column | str) -> Column:
    """Number of spec-row texts that hold no value (fewer than three pieces)."""
    pieces = _pieces(F.coalesce(_col(row_texts), F.array().cast("array<string>")))
    return F.size(F.filter(pieces, lambda p: F.coalesce(F.size(p), F.lit(-1)) < 3)).cast("int")


def spec_value(specs: Column | str, key: str) -> Column:
    """Value of ``key`` in a spec map, NULL when absent."""
    return F.try_element_at(_col(specs), F.lit(key))
