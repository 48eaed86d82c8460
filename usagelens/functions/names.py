"""The join key that matches catalog names to names in usage reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a name key may keep; everything else (spaces, dots, accented
# letters, other punctuation) is deleted after lower-casing.
KEY_DROP_PATTERN = "[^a-z0-9-]"
KEY_DROP_PATTERN_NO_HYPHEN = "[^a-z0-9]"


def name_key(col: Column | str, keep_hyphen: bool = True) -> Column:
    """Lower-case a name and delete every character other than a-z, 0-9 and '-'.

    With ``keep_hyphen=False`` hyphens are deleted too, so that 'frost owl'
    and 'frost-owl' share one key.  A null name gives a null key and a blank
    name the empty key.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = KEY_DROP_PATTERN if keep_hyphen else KEY_DROP_PATTERN_NO_HYPHEN
    return F.regexp_replace(F.lower(c), pattern, "")
