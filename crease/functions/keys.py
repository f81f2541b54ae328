"""Content hashes used as change-capture keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text written for a NULL value inside a surrogate key, so that NULL differs from ''.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(columns: Sequence[str | Column], null_token: str = NULL_TOKEN,
                  separator: str = "-") -> Column:
    """Lower-case hex MD5 of the values as text, in order, joined by ``separator``.

    Integers print in decimal and strings are unchanged; NULL prints as ``null_token``.
    The key depends on column order, and ``("a-b", "c")`` collides with ``("a", "b-c")``.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
             for c in columns]
    return F.md5(F.concat_ws(separator, *parts))
