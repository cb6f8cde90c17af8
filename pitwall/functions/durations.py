"""Duration text to integer milliseconds, as column expressions.

Durations stay integer milliseconds through every sum, quantile and comparison, so
results are exact; seconds are produced last by dividing by 1000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap and qualifying times: minutes, colon, two-digit seconds, dot, three digits.
LAP_TIME_PATTERN = r"^(\d+):(\d{2})\.(\d{3})$"
# Pit stop durations: seconds with three decimals, or the lap-time form from a minute up.
PIT_SECONDS_PATTERN = r"^(\d+)\.(\d{3})$"


def _num(text: Column) -> Column:
    return text.try_cast("bigint")


def _seconds_ms(text: Column) -> Column:
    """``SS.mmm`` (already validated) to milliseconds."""
    return _num(F.substring_index(text, ".", 1)) * 1000 + _num(F.substring_index(text, ".", -1))


def lap_time_ms(text: Column) -> Column:
    """``M:SS.mmm`` to milliseconds; anything else (empty, ``58.812``, ``1:21.5``,
    ``1:02:03.456``) gives NULL.

    One regular-expression test validates the form; the parts are then cut with
    plain string functions, which is far cheaper than three regex extractions.
    """
    minutes = _num(F.substring_index(text, ":", 1))
    ms = minutes * 60000 + _seconds_ms(F.substring_index(text, ":", -1))
    return F.when(text.rlike(LAP_TIME_PATTERN), ms.cast("int"))


def pit_duration_ms(text: Column) -> Column:
    """``SS.mmm`` or ``M:SS.mmm`` to milliseconds, read as a decimal number of
    seconds (``1:59.999`` is 119999 ms); other forms give NULL."""
    return (
        F.when(text.rlike(PIT_SECONDS_PATTERN), _seconds_ms(text))
        .when(text.rlike(LAP_TIME_PATTERN), lap_time_ms(text).cast("bigint"))
        .cast("bigint")
    )


def is_unparsed(text: Column, parsed: Column) -> Column:
    """True when a present, non-empty text failed to parse."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def ms_to_seconds(ms: Column) -> Column:
    return ms.cast("double") / F.lit(1000.0)
