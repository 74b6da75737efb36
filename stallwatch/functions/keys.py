"""Name keys: names compare ignoring case and trailing spaces.

History holds names that differ only in case or trailing spaces
(``usp_GetOrder``, ``USP_GETORDER``, ``usp_GetOrder ``).  They form one group;
the group is shown under its smallest original spelling in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def name_key(col: str | Column) -> Column:
    """Grouping key of a name: lower case with trailing spaces removed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def display_name(col: str | Column) -> Column:
    """Aggregate giving a group's smallest original spelling (binary order)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.min(c)
