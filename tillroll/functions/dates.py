"""Zone-free parsing of invoice times and calendar columns.

Invoice times carry no zone. Parsing through ``to_timestamp`` would go via
the session time zone (a London session moves 01:30 on a spring-forward
night), so the text is matched against each accepted layout and the fields
are assembled with ``try_make_timestamp_ntz``, which returns null for
impossible dates such as 2022-02-29.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: M/d/yyyy H:mm (the export's own) and yyyy-MM-dd HH:mm:ss.
US_MINUTES = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _between(col: Column, mark: str, number: int) -> Column:
    """The ``number``-th of the parts of a text that ``mark`` separates."""
    return F.substring_index(F.substring_index(col, mark, number), mark, -1)


def parse_invoice_time(col: Column) -> Column:
    """Text to TIMESTAMP_NTZ; text in no accepted layout, or no real time, gives null."""
    # Once the layout is known, plain cuts find the numbers. A regular expression for each would
    # take most of the time of the whole cleaning.
    time = F.substring_index(col, " ", -1)
    us = [F.substring(_between(col, "/", 3), 1, 4), _between(col, "/", 1), _between(col, "/", 2), _between(time, ":", 1), _between(time, ":", 2)]
    iso = [F.substring(col, at, length) for at, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    us = F.try_make_timestamp_ntz(*[part.cast("int") for part in us], F.lit(0))
    iso = F.try_make_timestamp_ntz(*[part.cast("int") for part in iso])
    return (
        F.when(col.rlike(US_MINUTES), us)
        .when(col.rlike(ISO_SECONDS), iso)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


# English month and weekday names, January and Monday first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(month: Column) -> Column:
    # element_at with a null index does not give null here, so nulls are kept out explicitly.
    return F.when(month.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month))


def weekday_name(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(ts) + 1))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """year, month, month_name, quarter, day_of_week, hour; null when ts is null.

    Names come from constant arrays rather than ``date_format``, which would
    run a formatter per row.
    """
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "month_name": month_name(F.month(ts)),
        "quarter": F.quarter(ts).cast("int"),
        "day_of_week": weekday_name(ts),
        "hour": F.hour(ts).cast("int"),
    }


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month (null when either part is null)."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
