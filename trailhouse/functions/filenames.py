"""Column expressions that extract metadata from source file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file in a landing folder is treated as a feed file if its name contains this substring.
FEED_FILE_MARKER = ".json"


def batch_token(file_name: Column) -> Column:
    """Extract the substring between the last dash and the next dot. It is never cast to a number."""
    return F.substring_index(F.substring_index(file_name, "-", -1), ".", 1)


def batch_date(file_name: Column) -> Column:
    """Parse the batch token as a yyyyMMdd date, returning null for any other token."""
    token = batch_token(file_name)
    iso_date = F.overlay(F.overlay(token, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    return F.when(token.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def file_stem(file_name: Column) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name, ".", 1)


def scanned_file_name() -> Column:
    """Return the decoded base name of the row's source file.

    Spark percent-encodes the name but leaves plus signs unescaped.
    """
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
