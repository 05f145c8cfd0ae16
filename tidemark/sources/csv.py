"""CSV landing formats: daily bar files, post exports and the Latin-1 news file.

Writers keep leading and trailing spaces and write empty strings as quoted
empties, so a text round trip is exact; readers take an explicit schema so
nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

POSTS_SCHEMA = ("created_at STRING, id_str STRING, text STRING, truncated BOOLEAN, verified BOOLEAN, "
                "followers_count BIGINT, favourites_count BIGINT")
ARTICLES_SCHEMA = "article_id BIGINT, date STRING, headline STRING, ws_content STRING"

_EXACT_TEXT = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = "UTF-8") -> None:
    """Write CSV files with a header that keep spaces and tell empty strings from NULL."""
    (df.write.mode(mode).options(**_EXACT_TEXT).option("encoding", encoding)
     .option("lineSep", "\n").csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | StructType, encoding: str = "UTF-8",
             glob: str = "*.csv") -> DataFrame:
    """Read every CSV file in a folder by the given schema, headers skipped, quoted newlines allowed."""
    return (spark.read.schema(schema)
            .option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("emptyValue", "").option("nullValue", None)
            .option("encoding", encoding).option("pathGlobFilter", glob)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """The seven-column post export, read by position from every file of a folder."""
    return read_csv(spark, path, POSTS_SCHEMA)


def read_articles_csv(spark: SparkSession, path: str) -> DataFrame:
    """The news file, which is Latin-1 encoded."""
    return read_csv(spark, path, ARTICLES_SCHEMA, encoding="ISO-8859-1")
