"""Jobs over captured price-API and crew-roster responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import prices
from larder.operators.prices import DEFAULT_ROSTER, DEFAULT_ROSTER_NUMBER
from larder.session import job_dir
from larder.sinks.lake import write_parquet
from larder.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def keyed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each price response's USD price for the asset it asked for, and whether it is usable."""
    return prices.keyed_prices(_responses(spark, root))


def quote_etl(spark: SparkSession, root: str, asset: str = "bitcoin",
              history: str | None = None) -> DataFrame:
    """Extract usable quotes, render a message and append them to the quote history.

    Returns the rows this run appended.  The history table is Parquet under
    the shared work folder unless ``history`` names another path.
    """
    rows = prices.quotes(_responses(spark, root), asset)
    target = history or job_dir(spark, "tables", f"{asset}_quote_history")
    write_parquet(rows, target, mode="append")
    return rows


def price_threshold_filter(spark: SparkSession, root: str, threshold: float = 75000.0,
                           asset: str = "bitcoin") -> DataFrame:
    """Prices strictly above the threshold, for further processing."""
    return prices.above_threshold(prices.asset_prices(_responses(spark, root), asset), threshold)


def price_high_low_route(spark: SparkSession, root: str, threshold: float = 50000.0,
                         asset: str = "bitcoin", out: str | None = None) -> DataFrame:
    """Route each price high or low and write the rows in one folder per route."""
    routed = prices.asset_prices(_responses(spark, root), asset) \
        .withColumn("route", prices.route_high_low(F.col("usd"), threshold))
    target = out or job_dir(spark, "lake", "routes", f"{asset}_price_route")
    write_parquet(routed, target, mode="overwrite", partition_by=["route"])
    return routed


def price_tier(spark: SparkSession, root: str, asset: str = "bitcoin") -> DataFrame:
    """Label each price high (> 72,000), medium (> 40,000) or low."""
    return prices.asset_prices(_responses(spark, root), asset) \
        .withColumn("tier", prices.tier(F.col("usd")))


def latest_asset_price(spark: SparkSession, root: str) -> DataFrame:
    """The most recent valid USD price of each asset."""
    return prices.latest_prices(prices.keyed_prices(_responses(spark, root)))


def api_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per endpoint, asset and outcome, to watch source health."""
    return prices.outcome_summary(_responses(spark, root))


def roster_people(spark: SparkSession, root: str, greeting: str = prices.DEFAULT_GREETING) -> DataFrame:
    """One row per person in each crew roster response, with the default roster
    standing in for failed calls or payloads."""
    return prices.roster_people(_responses(spark, root), greeting)


# Equivalent SQL (DuckDB), an independent statement of the results, for the price jobs.  A NaN token is not JSON, so it
# is swapped for a marker string before the JSON functions see the body.
_PRICE_BODY = "replace(body, ': NaN', ': \"__nan__\"')"
_USD_PATH = "'$.\"' || asset || '\".usd'"
_USD_VALUE = f"""
  CASE WHEN http_status = 200 AND trim(body) LIKE '{{%}}' AND json_valid({_PRICE_BODY})
   THEN CASE WHEN json_type(json_extract({_PRICE_BODY}, '$."' || asset || '"')) = 'OBJECT'
   THEN CASE json_type(json_extract({_PRICE_BODY}, {_USD_PATH}))
          WHEN 'DOUBLE' THEN CAST(json_extract({_PRICE_BODY}, {_USD_PATH}) AS DOUBLE)
          WHEN 'BIGINT' THEN CAST(json_extract({_PRICE_BODY}, {_USD_PATH}) AS DOUBLE)
          WHEN 'UBIGINT' THEN CAST(json_extract({_PRICE_BODY}, {_USD_PATH}) AS DOUBLE)
          WHEN 'VARCHAR' THEN CASE WHEN json_extract_string({_PRICE_BODY}, {_USD_PATH}) = '__nan__'
                                   THEN CAST('NaN' AS DOUBLE) END
        END
  END END"""

KEYED_PRICES_SQL = f"""
SELECT response_id, asset, requested_at, usd,
       coalesce(usd IS NOT NULL AND NOT isnan(usd) AND NOT isinf(usd), false) AS ok
FROM (SELECT response_id, asset, requested_at, {_USD_VALUE} AS usd
      FROM api_responses WHERE endpoint = 'simple_price')
"""

BITCOIN_PRICES_SQL = f"SELECT response_id, requested_at, usd, ok FROM ({KEYED_PRICES_SQL}) WHERE asset = 'bitcoin'"

PRICE_THRESHOLD_FILTER_SQL = f"""
SELECT response_id, requested_at, usd FROM ({BITCOIN_PRICES_SQL}) WHERE ok AND usd > 75000
"""

PRICE_HIGH_LOW_ROUTE_SQL = f"""
SELECT response_id, requested_at, usd,
       CASE WHEN ok AND usd > 50000 THEN 'high' WHEN ok THEN 'low' END AS route
FROM ({BITCOIN_PRICES_SQL})
"""

PRICE_TIER_SQL = f"""
SELECT response_id, requested_at, usd,
       CASE WHEN ok AND usd > 72000 THEN 'high' WHEN ok AND usd > 40000 THEN 'medium'
            WHEN ok THEN 'low' END AS tier
FROM ({BITCOIN_PRICES_SQL})
"""

LATEST_ASSET_PRICE_SQL = f"""
SELECT asset, response_id, requested_at, usd FROM (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM ({KEYED_PRICES_SQL}) WHERE ok)
WHERE rn = 1
"""

QUOTE_ETL_SQL = f"""
WITH q AS (
  SELECT response_id, requested_at,
    CASE WHEN http_status = 200 AND trim(body) LIKE '{{%}}' AND json_valid({_PRICE_BODY})
         THEN CASE WHEN json_type(json_extract({_PRICE_BODY}, '$.bitcoin.usd')) IN ('DOUBLE','BIGINT','UBIGINT')
                   THEN CAST(json_extract({_PRICE_BODY}, '$.bitcoin.usd') AS DOUBLE) END END AS usd,
    CASE WHEN http_status = 200 AND trim(body) LIKE '{{%}}' AND json_valid({_PRICE_BODY})
         THEN CASE WHEN json_type(json_extract({_PRICE_BODY}, '$.bitcoin.usd_24h_change')) IN ('DOUBLE','BIGINT','UBIGINT')
                   THEN CAST(json_extract({_PRICE_BODY}, '$.bitcoin.usd_24h_change') AS DOUBLE) END END AS change
  FROM api_responses WHERE endpoint = 'simple_price' AND asset = 'bitcoin')
SELECT response_id, requested_at, usd, change,
       'Bitcoin price: ' || CAST(usd AS VARCHAR) || ', change: ' || CAST(change AS VARCHAR) AS message
FROM q WHERE usd IS NOT NULL AND NOT isinf(usd) AND change IS NOT NULL AND NOT isinf(change)
"""

_PEOPLE_OK = """(http_status = 200 AND trim(body) LIKE '{%}'
                 AND coalesce(CASE WHEN json_valid(body)
                                   THEN json_type(json_extract(body, '$.people')) = 'ARRAY' END, false))"""

API_OUTCOME_SUMMARY_SQL = f"""
WITH k AS ({KEYED_PRICES_SQL})
SELECT endpoint, r.asset, CASE WHEN http_status IS NULL THEN 'no_response'
                             WHEN http_status <> 200 THEN 'http_error'
                             WHEN endpoint = 'simple_price' AND NOT coalesce(k.ok, false) THEN 'bad_body'
                             WHEN endpoint <> 'simple_price' AND NOT coalesce({_PEOPLE_OK}, false) THEN 'bad_body'
                             ELSE 'ok' END AS outcome,
       count(*) AS responses
FROM api_responses r LEFT JOIN k USING (response_id)
GROUP BY ALL
"""

_FALLBACK_VALUES = ", ".join(f"({i}, '{craft}', '{name}')" for i, (craft, name) in enumerate(DEFAULT_ROSTER, 1))

ROSTER_PEOPLE_SQL = f"""
WITH r AS (
  SELECT response_id, body, {_PEOPLE_OK} AS good FROM api_responses WHERE endpoint = 'people'),
fallback(position, craft, name) AS (VALUES {_FALLBACK_VALUES}),
listed AS (
  SELECT response_id, body, CAST(json_extract(body, '$.number') AS INT) AS number,
         unnest(range(CAST(json_array_length(json_extract(body, '$.people')) AS BIGINT))) AS i
  FROM r WHERE good),
people AS (
  SELECT response_id, CAST(i + 1 AS INT) AS position, number,
         json_extract_string(body, '$.people[' || i || '].name') AS name,
         json_extract_string(body, '$.people[' || i || '].craft') AS craft, false AS used_fallback
  FROM listed
  UNION ALL
  SELECT r.response_id, CAST(f.position AS INT), {DEFAULT_ROSTER_NUMBER}, f.name, f.craft, true
  FROM r, fallback f WHERE NOT r.good)
SELECT response_id, position, number, name, craft, used_fallback,
       name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM people
"""
