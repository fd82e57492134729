"""Saved news-service responses: one row per request, a JSON array body.

Responses may be saved twice (same ``response_id``), fail with an error
status, carry an error object or an empty body, and repeat articles already
served for an earlier window. Flattening keeps every served article once per
response, with its text exactly as served.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.dates import epoch_to_timestamp, local_date
from stockpulse.schemas import NEWS_ITEM

ITEMS = T.ArrayType(NEWS_ITEM)

# White space that may stand before a JSON value.
JSON_SPACE = " \t\n\r"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Collapse saved copies: rows with one response id are one response."""
    return responses.dropDuplicates(["response_id"])


def is_array_body(body: Column) -> Column:
    return F.coalesce(F.ltrim(body, F.lit(JSON_SPACE)).startswith("["), F.lit(False))


def served_items(body: Column) -> Column:
    """The JSON array of a body as ``array<struct>``; NULL unless it is one."""
    return F.when(is_array_body(body), F.from_json(body, ITEMS))


def served_count(body: Column) -> Column:
    """Number of elements of a JSON-array body (NULL for anything else)."""
    return F.when(is_array_body(body), F.json_array_length(body))


def ok(status: Column) -> Column:
    return status == F.lit(200)


def flatten_articles(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per element of every successful JSON-array response.

    ``responses`` must already hold one row per response id. ``date`` is the
    article's calendar date in ``tz``; a missing or JSON-null headline or
    summary becomes ``''``; text is otherwise kept exactly.
    """
    items = (responses.where(ok(F.col("status")))
             .select("response_id", "symbol",
                     F.posexplode(served_items(F.col("body"))).alias("position", "item")))
    published = epoch_to_timestamp(F.col("item.datetime"))
    return items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "symbol",
        F.col("item.id").alias("article_id"),
        published.alias("published_at"),
        local_date(published, tz).alias("date"),
        F.coalesce(F.col("item.headline"), F.lit("")).alias("headline"),
        F.coalesce(F.col("item.summary"), F.lit("")).alias("summary"),
    )


def served_article_ids(responses: DataFrame) -> DataFrame:
    """``(symbol, response_id, query_from, article_id)`` of every served element.

    ``responses`` may hold saved copies. Bodies are cut down to their ids
    before copies collapse, so no article text is shuffled.
    """
    ids = responses.where(ok(F.col("status"))).select(
        "symbol", "response_id", "query_from",
        F.transform(served_items(F.col("body")), lambda x: x["id"]).alias("ids"))
    return distinct_responses(ids).select(
        "symbol", "response_id", "query_from", F.explode("ids").alias("article_id"))
