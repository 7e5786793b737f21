"""Ticker symbol normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_symbol(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_symbol(symbol: Column | str) -> Column:
    """Convert share classes to the quote providers' format: ``ABC.B`` becomes ``ABC-B``."""
    return F.replace(symbol, F.lit("."), F.lit("-"))
