"""Conforming vendor extracts to store columns.

A layout is a mapping from vendor column names to store column names plus a flag
saying whether nulls are filled (numbers to 0, industry to an empty string). The
conform step is one projection: renames, casts and ``coalesce`` only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple[tuple[str, str], ...]  # (vendor column, store column), in store order
    fill_nulls: bool
    text_columns: tuple[str, ...] = ("code", "name", "industry")
    date_column: str = "stat_date"


# Vendor column names (as delivered by the market-data vendor) -> store column names.
BASICS = Layout(
    "basics",
    (
        ("代码", "code"), ("名称", "name"), ("所处行业", "industry"), ("净利润", "revenue"),
        ("总市值", "market_value"), ("流通市值", "circulation_market_value"), ("市盈率(动)", "pe_ratio"),
        ("市净率", "pb_ratio"), ("ROE", "roe"), ("毛利率", "gross_profit_ratio"), ("净利率", "net_profit_ratio"),
    ),
    fill_nulls=False,
)
PERFORMANCE = Layout(
    "performance",
    (
        ("最新公告日", "stat_date"), ("代码", "code"), ("简称", "name"), ("行业", "industry"),
        ("每股收益", "earnings_per_share"), ("营业收入", "operating_revenue"),
        ("营业收入同比", "operating_revenue_yearly_growth"), ("营业收入季度环比", "operating_revenue_quarterly_growth"),
        ("净利润", "net_profit"), ("净利润同比", "net_profit_yearly_growth"),
        ("净利润季度环比", "net_profit_quarterly_growth"), ("每股净资产", "net_asset_per_share"),
        ("净资产收益率", "ROE"), ("每股经营现金流量", "cash_flow_per_share"), ("销售毛利率", "gross_profit_margin"),
    ),
    fill_nulls=True,
)
BALANCE = Layout(
    "balance",
    (
        ("公告日", "stat_date"), ("代码", "code"), ("简称", "name"), ("货币资金", "cash"), ("应收账款", "receivable"),
        ("存货", "inventory"), ("总资产", "asset"), ("总资产同比", "asset_yearly_growth"), ("应付账款", "payable"),
        ("预收账款", "receive_in_advance"), ("总负债", "debt"), ("总负债同比", "debt_yearly_growth"),
        ("资产负债率", "debt_asset_ratio"), ("股东权益", "holder_equity"),
    ),
    fill_nulls=True,
)
PROFIT = Layout(
    "profit",
    (
        ("公告日", "stat_date"), ("代码", "code"), ("简称", "name"), ("净利润", "net_profit"),
        ("净利润同比", "net_profit_yearly_growth"), ("营业总收入", "operating_revenue"),
        ("营业总收入同比", "operating_revenue_yearly_growth"), ("营业支出", "operating_expense"),
        ("销售费用", "sale_expense"), ("管理费用", "administration_expense"), ("财务费用", "financial_expense"),
        ("营业总支出", "total_expense"), ("营业利润", "operating_profit"), ("利润总额", "total_profit"),
    ),
    fill_nulls=True,
)
CASHFLOW = Layout(
    "cashflow",
    (
        ("公告日", "stat_date"), ("代码", "code"), ("简称", "name"), ("净现金流", "net_cashflow"),
        ("净现金流同比增长", "net_cashflow_yearly_growth"), ("经营性现金流量净额", "operating_cashflow"),
        ("经营性净现金流占比", "operating_cashflow_proportion"), ("投资性现金流量净额", "investment_cashflow"),
        ("投资性净现金流占比", "investment_cashflow_proportion"), ("融资性现金流量净额", "financial_cashflow"),
        ("融资性净现金流占比", "financial_cashflow_proportion"),
    ),
    fill_nulls=True,
)
HOLDERS = Layout(
    "holders",
    (
        ("日期", "stat_date"), ("代码", "code"), ("股东名称", "holder"), ("持股数(亿)", "shares"),
        ("持股比例(%)", "percent"), ("增减", "up_and_down"), ("变动率(%)", "ud_percent"),
    ),
    fill_nulls=False,
    text_columns=("code", "holder", "up_and_down"),
)
DAILY_BARS = Layout(
    "daily_bars",
    (
        ("日期", "tran_date"), ("股票代码", "code"), ("开盘", "open"), ("收盘", "close"), ("最高", "high"),
        ("最低", "low"), ("成交量", "volume"), ("振幅", "amplitude"), ("涨跌幅", "change_rate"), ("换手率", "turnover_rate"),
    ),
    fill_nulls=False,
    text_columns=("code",),
    date_column="tran_date",
)
STATEMENT_LAYOUTS = (BASICS, PERFORMANCE, BALANCE, PROFIT, CASHFLOW)


def conform(df: DataFrame, layout: Layout, stat_date=None) -> DataFrame:
    """Rename and cast a vendor extract to store columns by name.

    Text columns stay strings, the date column becomes a date, everything else a double.
    With ``layout.fill_nulls`` numbers default to 0 (NaN too) and industry to ''. A layout
    without a date column gets ``stat_date`` (the load date) as its ``stat_date``.
    """
    out = []
    store_names = [s for _, s in layout.columns]
    if layout.date_column not in store_names:
        out.append(F.lit(stat_date).cast("date").alias(layout.date_column))
    for vendor, store in layout.columns:
        c = F.col(f"`{vendor}`")
        if store == layout.date_column:
            out.append(F.to_date(c.cast("string")).alias(store))
        elif store in layout.text_columns:
            v = c.cast("string")
            if layout.fill_nulls and store == "industry":
                v = F.coalesce(v, F.lit(""))
            out.append(v.alias(store))
        else:
            v = c.cast("double")
            if layout.fill_nulls:
                v = F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
            out.append(v.alias(store))
    return df.select(*out)


def measures_long(conformed: DataFrame, layout: Layout) -> DataFrame:
    """Unpivot a conformed statement to ``(layout, stat_date, code, name, industry, measure, value)``."""
    store_names = [s for _, s in layout.columns]
    measures = [s for s in store_names if s not in layout.text_columns and s != layout.date_column]
    industry = F.col("industry") if "industry" in store_names else F.lit(None).cast("string")
    base = conformed.select(
        F.lit(layout.name).alias("layout"), layout.date_column, "code", "name", industry.alias("industry"), *measures
    )
    return base.unpivot(
        ["layout", layout.date_column, "code", "name", "industry"], measures, "measure", "value"
    ).withColumnRenamed(layout.date_column, "stat_date")
