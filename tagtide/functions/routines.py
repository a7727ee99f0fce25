"""SQL UDFs for analysts. Spark inlines their bodies, so they add no overhead over built-in functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagtide import schemas
from tagtide.functions.times import wall_clock_sql


def register_sql_functions(
    spark: SparkSession,
    hour_label: str = "post_hour_label",
    hashtag_text: str = "hashtag_text",
) -> None:
    """Register two session-scoped SQL UDFs under the given names.

    ``post_hour_label(created_at)`` returns a post's wall-clock hour label, or null if the time cannot be parsed.
    ``hashtag_text(hashtag)`` returns the text of one element of a post's hashtag array.
    """
    # Truncate "2024-03-05 06:07:09" to the hour, then strip the zero padding from the month, day and hour.
    padded_hour = f"substr(CAST({wall_clock_sql('created_at')} AS STRING), 1, 13)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_quote_identifier(hour_label)}(created_at STRING) RETURNS STRING "
        rf"RETURN concat(regexp_replace({padded_hour}, r'\b0+(?=\d)', ''), ':00')"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_quote_identifier(hashtag_text)}(hashtag {schemas.HASHTAG}) "
        "RETURNS STRING RETURN hashtag.text"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
