"""Load calendar: when changes of each batch take effect."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BatchCalendar:
    """Batch 1 is the historical load; batch n >= 2 is the daily change file of
    ``first_change_date + (n - 2)`` days, effective at midnight UTC of that day."""

    first_change_date: dt.date = dt.date(2019, 1, 1)
    first_change_batch: int = 2

    def batch_date(self, batch_id: int) -> dt.date:
        """The as-of date of a batch (batch 1 is as of the first change day)."""
        return self.first_change_date + dt.timedelta(days=max(batch_id - self.first_change_batch, 0))

    def effective(self, batch_id: Column) -> Column:
        """Effective timestamp of the changes of a batch, as a column expression."""
        return F.to_timestamp(self.as_of_date(batch_id))

    def as_of_date(self, batch_id: Column) -> Column:
        days = F.greatest(batch_id - F.lit(self.first_change_batch), F.lit(0))
        return F.date_add(F.to_date(F.lit(self.first_change_date.isoformat())), days.cast("int"))


DEFAULT_CALENDAR = BatchCalendar()
