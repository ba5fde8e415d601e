"""One-way pseudonyms for identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_sha256(col: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt followed by the value's text; NULL stays NULL."""
    value = F.col(col) if isinstance(col, str) else col
    return F.when(value.isNotNull(), F.sha2(F.concat(F.lit(salt), value.cast("string")), 256))
