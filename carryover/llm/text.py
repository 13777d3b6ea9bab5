"""Column expressions over whole texts, evaluated inside Spark's JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII takes the quick built-in way."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def whole_row(df) -> Column:
    """All columns as one struct, so that added columns never clash with them."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])
