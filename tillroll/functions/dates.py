"""Calendar month helpers. They use dates only, so results do not depend on the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_column

EPOCH = date(1970, 1, 1)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by 1 across year boundaries."""
    return (F.year(date_col) - EPOCH.year) * 12 + F.month(date_col) - 1


def month_number_to_date(months_since_epoch: Column | str) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return F.add_months(F.lit(EPOCH), as_column(months_since_epoch))


def add_months(start_date: date, months: int) -> date:
    """Add `months` to `start_date` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A range of whole calendar months, beginning with the month of `start`."""

    start: date
    months: int

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(f"a period needs at least one month, not {self.months}")

    @property
    def days(self) -> int:
        return (add_months(self.start, self.months) - add_months(self.start, 0)).days

    def contains(self, date_col: Column | str) -> Column:
        date_col = as_column(date_col)
        return (date_col >= add_months(self.start, 0)) & (
            date_col < add_months(self.start, self.months)
        )

    def shifted(self, months: int) -> "Period":
        return Period(add_months(self.start, months), self.months)

    def following(self) -> "Period":
        """Return the next period with the same number of months."""
        return self.shifted(self.months)
