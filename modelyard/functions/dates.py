"""Date parsing for price feeds."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Supported formats: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and M/d/yyyy.
ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
US_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null for unsupported formats and invalid dates.

    Date-only values are parsed as midnight. The result does not depend on the session time zone.
    """
    normalized = when(text.rlike(ISO_DATETIME_PATTERN), text).when(
        text.rlike(US_DATE_PATTERN), regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2")
    )
    return normalized.try_cast("timestamp_ntz")
