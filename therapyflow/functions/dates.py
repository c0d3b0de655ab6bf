"""Convert between dates, quarter labels and sequential month and quarter indexes.

The standard quarter label is '2017 Q3', which sorts chronologically. The long sales extract and the
historical sales table use the format 'Q3 2017'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return F.add_months(F.expr("DATE '2000-01-01'"), month_index - 2000 * 12)


def to_quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, such as '2017 Q3'."""
    return F.concat(F.year(date_col), F.lit(" Q"), F.quarter(date_col))


def year_first(quarter: Column | str) -> Column:
    """Reformat 'Q3 2017' as '2017 Q3'."""
    return F.concat(F.substring(quarter, 4, 4), F.lit(" "), F.substring(quarter, 1, 2))


def quarter_first(quarter: Column | str) -> Column:
    """Reformat '2017 Q3' as 'Q3 2017'."""
    return F.concat(F.substring(quarter, 6, 2), F.lit(" "), F.substring(quarter, 1, 4))


def quarter_number(quarter: Column | str) -> Column:
    """Convert a label like '2017 Q3' to a sequential index for computing quarter differences."""
    return (
        F.substring(quarter, 1, 4).cast("int") * 4
        + F.substring(quarter, 7, 1).cast("int")
        - 1
    )


def quarter_label_from_number(quarter_index: Column) -> Column:
    """Return the quarter label for an index produced by `quarter_number`."""
    return to_quarter_label(month_start(quarter_index * 3))
