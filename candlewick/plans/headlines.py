"""Headline jobs over saved headline-service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import headlines as H
from candlewick.sources import tables


def headline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per article of every saved response, in service order."""
    return H.headline_rows(tables.news_responses(spark, data_dir))


def top_headlines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ten headlines of each response with its own fetch time."""
    return H.top_headlines(tables.news_responses(spark, data_dir), n)


# Reference SQL (DuckDB) for the headline jobs, over tables registered as
# views under their names. Used by the tests as an independent statement of
# what each job returns.

# One row per article of every parseable response body that is no error.
HEADLINE_SCAN_SQL = """
WITH a AS (
  SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
         CAST(unnest(generate_series(0, CAST(json_array_length(body, '$.articles') AS BIGINT) - 1)) AS INTEGER) AS pos, body
  FROM news_responses
  WHERE json_valid(body) AND json_type(body, '$.articles') = 'ARRAY'
    AND json_extract_string(body, '$.status') IS DISTINCT FROM 'error'
)
SELECT response_id, fetched_at, pos,
       json_extract_string(body, '$.articles[' || pos || '].source.id') AS source_id,
       json_extract_string(body, '$.articles[' || pos || '].source.name') AS source_name,
       json_extract_string(body, '$.articles[' || pos || '].author') AS author,
       json_extract_string(body, '$.articles[' || pos || '].title') AS title,
       json_extract_string(body, '$.articles[' || pos || '].description') AS description,
       json_extract_string(body, '$.articles[' || pos || '].url') AS url,
       timezone('UTC', TRY_CAST(json_extract_string(body, '$.articles[' || pos || '].publishedAt') AS TIMESTAMPTZ)) AS published_at,
       json_extract_string(body, '$.articles[' || pos || '].content') AS content
FROM a
"""

# The first ten headlines of each response.
TOP_HEADLINES_SQL = f"""
SELECT response_id, pos, title, url, fetched_at FROM ({HEADLINE_SCAN_SQL}) WHERE pos < 10
"""
