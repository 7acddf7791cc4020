"""Whitespace handling and hash keys."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat_ws, lit, md5

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim all Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return coalesce_empty(strip(text)) == ""


def hash_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns as ``|``-delimited strings, treating nulls as empty."""
    return md5(
        concat_ws("|", *(coalesce_empty(col(name).cast("string")) for name in columns))
    )
