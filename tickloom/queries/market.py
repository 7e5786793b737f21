"""Cross-sectional queries: rankings, sectors, indexes and co-movement."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, market
from tickloom.operators.universe import get_list_members, extract_ticker_sectors
from tickloom.queries import sql_parts as sql
from tickloom.sources.datasets import load

TOP_MOVERS_SQL = f"""
WITH {sql.DAILY_RETURNS_CTE}
SELECT session_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       CAST(row_number() OVER (
           PARTITION BY session_date, daily_return > 0 ORDER BY abs(daily_return) DESC, symbol) AS INTEGER) AS place,
       symbol, close_price, daily_return
FROM returns WHERE daily_return <> 0 QUALIFY place <= 10"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    return market.top_movers(load(spark, data_dir, "provider_bars"))


MARKET_BREADTH_SQL = f"""
WITH {sql.DAILY_RETURNS_CTE},
ranged AS (
    SELECT *, count(*) OVER earlier = 20 AS has_range,
           max(close_price) OVER earlier AS highest, min(close_price) OVER earlier AS lowest
    FROM daily WINDOW earlier AS (
        PARTITION BY symbol ORDER BY session_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)),
counted AS (
    SELECT session_date, count(*) AS symbols, count(*) FILTER (close_price > previous_close) AS advancers,
           count(*) FILTER (close_price < previous_close) AS decliners,
           count(*) FILTER (close_price = previous_close) AS unchanged,
           count(*) FILTER (has_range AND close_price > highest) AS new_highs,
           count(*) FILTER (has_range AND close_price < lowest) AS new_lows
    FROM ranged GROUP BY ALL)
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY session_date) AS BIGINT) AS advance_decline_line
FROM counted"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and new 20-day highs and lows for each trading day."""
    return market.market_breadth(load(spark, data_dir, "provider_bars"))


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns by sector, looking up each ticker's sector in the stored constituent pages."""
    sectors = extract_ticker_sectors(load(spark, data_dir, "listing_pages"))
    return market.sector_returns(sectors, load(spark, data_dir, "provider_bars"))


LIST_INDEX_LEVELS_SQL = f"""
WITH {sql.SYMBOL_LINES_CTE}, {sql.DAILY_RETURNS_CTE},
days AS (
    SELECT list_name, session_date, count(*) AS members, avg(daily_return) AS index_return
    FROM members JOIN returns USING (symbol) GROUP BY ALL)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY list_name ORDER BY session_date) AS index_level
FROM days"""


def list_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound the daily returns of each ticker file's symbols into an equal-weighted index."""
    members = get_list_members(load(spark, data_dir, "symbol_lines"))
    return market.list_index_levels(members, load(spark, data_dir, "provider_bars"))


MARKET_BETA_SQL = f"""
WITH {sql.DAILY_RETURNS_CTE},
paired AS (SELECT *, median(daily_return) OVER (PARTITION BY session_date) AS market FROM returns)
SELECT symbol, count(*) AS day_count,
       CASE WHEN min(market) < max(market) THEN regr_intercept(daily_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) THEN regr_slope(daily_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(daily_return) < max(daily_return)
            THEN corr(daily_return, market) ** 2 END AS r_squared
FROM paired GROUP BY symbol HAVING count(*) >= 20"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta by regressing its daily returns on the median market return."""
    return market.market_beta(load(spark, data_dir, "provider_bars"))


_CORRELATIONS_CTE = f"""{sql.SYMBOL_LINES_CTE}, {sql.DAILY_RETURNS_CTE},
listed AS (SELECT * FROM members JOIN returns USING (symbol)),
correlations AS (
    SELECT list_name, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
           CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM listed AS a JOIN listed AS b USING (list_name, session_date) WHERE a.symbol < b.symbol
    GROUP BY list_name, a.symbol, b.symbol HAVING count(*) >= 20)"""

RETURN_CORRELATIONS_SQL = f"WITH {_CORRELATIONS_CTE} SELECT * FROM correlations"


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns for each ticker file, with one row per symbol pair."""
    members = get_list_members(load(spark, data_dir, "symbol_lines"))
    return correlation.return_correlations(
        members, load(spark, data_dir, "provider_bars")
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_CORRELATIONS_CTE},
links AS (
    SELECT symbol_a AS one, symbol_b AS other FROM correlations WHERE correlation >= 0.7
    UNION SELECT symbol_b, symbol_a FROM correlations WHERE correlation >= 0.7),
reaches AS (
    SELECT symbol, symbol AS reached FROM members
    UNION SELECT symbol, other FROM reaches JOIN links ON reached = one)
SELECT symbol, min(reached) AS group_label, count(DISTINCT reached) AS group_size FROM reaches GROUP BY ALL"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listed symbols into connected components of the graph of highly correlated pairs."""
    members = get_list_members(load(spark, data_dir, "symbol_lines"))
    return correlation.comovement_groups(
        members, load(spark, data_dir, "provider_bars")
    )
