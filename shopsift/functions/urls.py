"""Page-number extraction from listing-page addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_number(url: Column | str, param: str = "page") -> Column:
    """Integer value of the ``param`` query parameter, NULL if absent or not decimal.

    Leading zeros are allowed (``page=03`` is 3); the parameter name is exact.
    """
    value = F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(param))
    return F.when(value.rlike("^[0-9]+$"), value.try_cast("int"))


def listing_page(url: Column | str, first: int = 1, last: int = 12, param: str = "page") -> Column:
    """Page number when it lies in ``[first, last]``, else NULL."""
    n = page_number(url, param)
    return F.when(n.between(first, last), n)
