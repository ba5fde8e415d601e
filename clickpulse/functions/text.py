"""Text normalisation for dirty categorical columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of landed text: space and tab.
PAD_CHARS = " \t"


def strip_pad(col: Column | str) -> Column:
    """Remove spaces and tabs at both ends.

    Text without a tab, so nearly all of it, only needs its spaces removed, which is much faster.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.when(F.contains(text, F.lit("\t")), F.btrim(text, F.lit(PAD_CHARS))).otherwise(F.trim(text))


def norm(col: Column | str) -> Column:
    """Strip spaces and tabs, lower-case; empty text becomes NULL."""
    return F.nullif(F.lower(strip_pad(col)), F.lit(""))
