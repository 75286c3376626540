"""Calendar dates and moments from delivered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(text: Column | str) -> Column:
    """The date of a text of exactly 8 digits (yyyyMMdd) that names a real day, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"\A[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def moment_seconds(day: Column | str, time: Column | str) -> Column:
    """Seconds since 1970 (UTC) of a yyyyMMdd and a HHmmss text, NULL unless both name a real moment."""
    t = F.col(time) if isinstance(time, str) else time
    real = t.rlike(r"\A([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z")
    part = lambda at: F.substring(t, at, 2).cast("long")
    return F.when(real, F.unix_date(calendar_day(day)).cast("long") * 86_400 + part(1) * 3600 + part(3) * 60 + part(5))
