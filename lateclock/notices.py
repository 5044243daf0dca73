"""Report data quality warnings without collecting all affected rows to the driver."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from lateclock.workspace import new_persistent_folder

logger = logging.getLogger(__name__)

MAX_LOGGED_EXAMPLES = 20


def write_row_warnings(df: DataFrame, template: str) -> str | None:
    """Write one warning per row as text, filling the `%s` placeholders from the row's columns.

    Logs a few examples, the total count and the output directory. Returns that directory, or None
    if `df` is empty.
    """
    if df.isEmpty():
        return None
    spark = df.sparkSession
    output_dir = new_persistent_folder(spark, "warnings")
    df.select(format_string(template, *df.columns)).write.text(output_dir)
    warnings = spark.read.text(output_dir)
    for (example,) in warnings.take(MAX_LOGGED_EXAMPLES):
        logger.warning("%s", example)
    logger.warning(
        "warnings of this kind: %d, all listed in %s", warnings.count(), output_dir
    )
    return output_dir
