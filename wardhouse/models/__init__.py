"""Models trained on visit history: patient segments, expected charges, demand and recalls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from wardhouse.functions.temporal import to_calendar_date
from wardhouse.warehouse.calendar import CALENDAR


def past_visits(extract: DataFrame) -> DataFrame:
    """Return visits from the calendar start date through the day before the extract date.

    ``days_ago`` is the number of days before the extract date, so it is at least 1.
    """
    visit_date = to_calendar_date("visit_ts")
    past_df = extract.filter(
        (visit_date >= lit(CALENDAR.first)) & (visit_date < col("extract_date"))
    )
    return past_df.withColumn("days_ago", datediff("extract_date", visit_date))
