"""Column expressions shared by the jobs: duration parsing, exact rounding, pairing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone, independent of the session's
    and the Python process's zones (passed as text, then cast)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
