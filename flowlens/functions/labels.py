"""Label spelling and the binary target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.schema import BENIGN

# A run of characters above U+007F (mis-encoded dashes, no-break spaces, ...).
NON_ASCII_RUN = r"[^\x00-\x7F]+"
# A run of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def normalize_label(label: Column | str) -> Column:
    """Each non-ASCII run becomes ' - ', white-space runs become one space, then trim.

    Case is kept, null stays null and a blank label becomes ''.  Applying it
    twice gives the same result as applying it once.
    """
    c = F.col(label) if isinstance(label, str) else label
    dashed = F.regexp_replace(c, NON_ASCII_RUN, " - ")
    spaced = F.regexp_replace(dashed, WHITESPACE_RUN, " ")
    return F.trim(spaced)


def is_benign(label: Column | str, benign: str = BENIGN) -> Column:
    """True on an exact, case-sensitive match with the benign label; null for null."""
    c = F.col(label) if isinstance(label, str) else label
    return c == F.lit(benign)


def binary_target(label: Column | str, benign: str = BENIGN) -> Column:
    """0.0 for the benign label, 1.0 for anything else, a null label included."""
    return F.when(is_benign(label, benign), F.lit(0.0)).otherwise(F.lit(1.0))
