"""Text helpers: whitespace stripping, title case and ids taken from URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.functions.numeric import try_cast

# Whitespace, as a line strip removes it.
_SPACE = " \t\n\x0b\f\r"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing whitespace, carriage returns included."""
    return F.btrim(c, F.lit(_SPACE))


def url_id(url: Column) -> Column:
    """The integer second-to-last '/' piece of a URL such as '.../type/18/'; null if absent."""
    return try_cast(F.try_element_at(F.split(url, "/"), F.lit(-2)), "int")


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    'ho-oh' gives 'Ho-Oh' and "mr. tide" gives 'Mr. Tide'.  Letters are
    Unicode letters.  The text is split into letter runs and separators with a
    regular expression and the runs are capitalised with array functions, so
    the whole expression stays on the JVM.
    """
    pieces = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    capped = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))
