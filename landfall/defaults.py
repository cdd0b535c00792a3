"""Default dates and periods for the predefined queries."""

from datetime import date

from landfall.periods import Period

YEAR = 2016
REPORT_MONTH = 1
FULL_YEAR = Period.of_year(YEAR)
FIRST_MONTH = Period.of_month(YEAR, 1)
RUN_DATE = date(2016, 5, 1)
