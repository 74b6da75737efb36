"""Display text for reports: digit grouping with spaces and placeholders."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def grouped(col: Column) -> Column:
    """Integer digits in threes from the right, separated by one space; sign first."""
    return F.replace(F.format_number(col, 0), F.lit(","), F.lit(" "))


def grouped_or_blank(col: Column, null_text: str = "0") -> Column:
    """Grouped digits; zero shows as an empty string and NULL as ``null_text``."""
    return (F.when(col.isNull(), F.lit(null_text))
            .when(col == 0, F.lit(""))
            .otherwise(grouped(col)))


def seconds_text(micros: Column) -> Column:
    """Microseconds as seconds rounded half up to two decimals, integer part grouped."""
    secs = F.round(micros.cast("decimal(38,6)") / F.lit(1000000), 2)
    return F.when(micros.isNull(), F.lit("0")).otherwise(
        F.replace(F.format_number(secs, 2), F.lit(","), F.lit(" ")))


def html_escape(col: Column) -> Column:
    """Escape text for HTML element content: ``&`` first, then ``<`` and ``>``."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))
