"""Jobs across securities: which move together, what large holders own, and how well closes can be predicted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import securities as S
from kestrel.sources.tables import fresh_path, read_table


def correlated_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every security, the ten others whose daily returns move most closely with its own."""
    return S.most_correlated(S.with_previous(S.daily_closes(read_table(spark, data_dir, "bars"))))


def holder_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each large holder owns per report date at market prices, and what it traded since the report before."""
    return S.holder_portfolios(read_table(spark, data_dir, "holders"), S.daily_closes(read_table(spark, data_dir, "bars")))


def stored_forecasts(spark: SparkSession, bars: DataFrame, year: int = 2024) -> DataFrame:
    """Forecasts of every close of ``year``, written to a new table and read from there."""
    path, forecasts = fresh_path(spark, "close-forecasts"), S.forecast_closes(S.daily_closes(bars), year)
    forecasts.write.parquet(path)
    return spark.read.schema(forecasts.schema).parquet(path)


def next_close_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of forecast closes in each quarter of 2024, as a share of the previous close, against repeating that
    close. Every forecast is stored, so the figures can be traced to their rows."""
    def error(guess: str) -> Column:
        return F.sqrt(F.avg(F.pow((F.col(guess) - F.col("close")) / F.col("previous"), 2)))

    return stored_forecasts(spark, read_table(spark, data_dir, "bars")).groupBy("quarter").agg(
        F.count("*").alias("n_test"), error("previous").alias("baseline_rmse"), error("prediction").alias("rmse"))


CORRELATED_SECURITIES_SQL = """WITH c AS (SELECT code, tran_date, max(close) AS close FROM bars GROUP BY ALL),
b AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY tran_date) AS before FROM c),
r AS (SELECT code, tran_date, close / before - 1 AS r FROM b WHERE before > 0 AND close IS NOT NULL),
p AS (SELECT x.code, y.code AS other_code, count(*) AS n_days, corr(x.r, y.r) AS correlation FROM r x JOIN r y ON x.tran_date = y.tran_date AND x.code <> y.code
  GROUP BY ALL HAVING count(*) >= 60 AND min(x.r) < max(x.r) AND min(y.r) < max(y.r))
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, other_code) AS INTEGER) AS rank, other_code, n_days, correlation
FROM p QUALIFY rank <= 10"""

HOLDER_PORTFOLIOS_SQL = r"""WITH h AS (SELECT DISTINCT * REPLACE (regexp_replace(holder, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS holder) FROM holders),
p AS (SELECT stat_date, holder, code, sum(shares) AS shares FROM h GROUP BY ALL),
d AS (SELECT stat_date, lag(stat_date) OVER (ORDER BY stat_date) AS before FROM (SELECT DISTINCT stat_date FROM holders)),
c AS (SELECT code, tran_date, max(close) AS close FROM bars GROUP BY ALL),
n AS (SELECT d.*, holder, code, shares FROM p JOIN d USING (stat_date)),
o AS (SELECT d.*, holder, code, shares FROM p JOIN d ON p.stat_date = d.before),
b AS (SELECT stat_date, before, holder, code, n.shares AS now, o.shares AS old FROM n FULL JOIN o USING (stat_date, before, holder, code)
  WHERE before IS NOT NULL UNION ALL SELECT stat_date, before, holder, code, shares, NULL FROM n WHERE before IS NULL),
q AS (SELECT b.*, close FROM b ASOF LEFT JOIN c ON b.code = c.code AND b.stat_date >= c.tran_date)
SELECT stat_date, holder, count(now) AS n_positions, count(now) FILTER (close IS NULL) AS n_unpriced, round(coalesce(sum(now * close), 0), 6) AS value,
  CASE WHEN any_value(before) IS NOT NULL THEN round(coalesce(sum((coalesce(now, 0) - coalesce(old, 0)) * close), 0), 6) END AS traded
FROM q GROUP BY stat_date, holder"""
