"""Reporting dates and periods used by the built-in queries."""

from datetime import date

from tillroll.functions.dates import Period

# The last date covered by the exports, used as the reference date for recency.
AS_OF_DATE = date(2020, 9, 22)
LAST_FULL_MONTH = date(2020, 8, 1)

# The first of the two full years of sales data.
FIRST_YEAR = Period(date(2018, 9, 1), 12)

# The spring 2020 downturn and the half year that contains it.
DOWNTURN_PERIOD = Period(date(2020, 3, 1), 4)
DOWNTURN_HALF_YEAR = Period(date(2020, 1, 1), 6)

# Backtests: the inclusive training cutoff for customer models, and the demand forecast horizon.
BACKTEST_CUTOFF = date(2020, 6, 24)
FORECAST_MONTHS = Period(date(2020, 6, 1), 3)
