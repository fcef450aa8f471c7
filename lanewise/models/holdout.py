"""Time-based train/test split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from lanewise.functions.times import utc_date

TEST_DAYS = 14


def split_by_time(
    df: DataFrame, test_days: int = TEST_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, holding out the last ``test_days`` calendar days."""
    day = unix_date(utc_date("reading_ts"))
    last_day = df.agg(F.max(day)).collect()[0][0] or 0
    is_test = day > last_day - test_days
    return df.filter(~is_test), df.filter(is_test)
