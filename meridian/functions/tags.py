"""Delimited tag lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(col, sep: str = "|") -> Column:
    """Split a delimited string into an array of tokens, kept exactly as stored (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)
