"""Independent SQL statements (DuckDB dialect) of the reporting tables, over the same views as
``duckdb_sql``. They ask for every time or day anew where the jobs run along ordered rows."""

from __future__ import annotations

from lakeload.functions import layouts as L
from lakeload.plans import duckdb_sql as base

_WIRE = f"""
{base._WIRE},
by_name AS (
  SELECT company_name, cik FROM cmp WHERE company_name IS NOT NULL AND cik IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
)"""


def _with_cik(record: str, layout) -> str:
    return f"""
  SELECT r.*, CASE WHEN regexp_full_match(co_name_or_cik, '[0-9]{{10}}') THEN co_name_or_cik ELSE b.cik END AS cik
  FROM (SELECT rec_id, pts, {base._wire_fields(layout)} FROM wire WHERE rec_type = '{record}') r
  LEFT JOIN by_name b ON NOT regexp_full_match(co_name_or_cik, '[0-9]{{10}}') AND co_name_or_cik = b.company_name"""


# One version per posting of a company, ended by the next posting.
COMPANY_HISTORY_SQL = f"""
WITH {_WIRE},
kept AS (
  SELECT * FROM cmp WHERE pts IS NOT NULL AND cik IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cik, pts ORDER BY rec_id DESC) = 1
),
ended AS (SELECT k.*, (SELECT min(n.pts) FROM kept n WHERE n.cik = k.cik AND n.pts > k.pts) AS end_ts FROM kept k)
SELECT e.cik, pts AS effective, end_ts, end_ts IS NULL AS is_current, TRY_CAST(e.cik AS BIGINT) AS sk_company_id, company_name, status,
       e.industry_id, i.sector_id AS sector, sp_rating, founding_date, address_line1, address_line2, postal_code, city, state_prov,
       country, ceo_name, description
FROM ended e LEFT JOIN ({base.DIM_INDUSTRY_SQL}) i ON i.industry_id = e.industry_id
"""

# All times at which a security or its company changed, each with the latest record of both.
SECURITY_HISTORY_SQL = f"""
WITH {_WIRE},
company AS ({COMPANY_HISTORY_SQL}),
sec AS (
  SELECT * FROM ({_with_cik('SEC', L.FINWIRE_SEC)}) s WHERE pts IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, pts ORDER BY rec_id DESC) = 1
),
times AS (
  SELECT symbol, pts AS t FROM sec
  UNION
  SELECT s.symbol, c.effective FROM sec s JOIN company c ON c.cik = s.cik AND c.effective > s.pts
  WHERE NOT EXISTS (SELECT 1 FROM sec n WHERE n.symbol = s.symbol AND n.pts > s.pts AND n.pts <= c.effective)
)
SELECT t.symbol, t.t AS effective, lead(t.t) OVER (PARTITION BY t.symbol ORDER BY t.t) AS end_ts,
       lead(t.t) OVER (PARTITION BY t.symbol ORDER BY t.t) IS NULL AS is_current, s.issue_type, s.status, s.name, s.exchange_id,
       s.shares_outstanding, s.first_trade_date, s.first_trade_exchange, s.dividend, s.cik, c.company_name,
       c.status AS company_status, c.industry_id, c.sector, c.ceo_name
FROM times t
JOIN sec s ON s.symbol = t.symbol AND s.pts = (SELECT max(x.pts) FROM sec x WHERE x.symbol = t.symbol AND x.pts <= t.t)
LEFT JOIN company c ON c.cik = s.cik AND c.effective <= t.t AND (c.end_ts IS NULL OR t.t < c.end_ts)
"""

# Financial records with the company and the two days looked up by value.
FINANCIALS_WITH_KEYS_SQL = f"""
WITH f AS ({base.FINWIRE_FINANCIALS_SQL}),
c AS ({base.FINWIRE_COMPANIES_SQL}),
d AS (
  SELECT date_value, sk_date_id FROM ({base.DIM_DATE_SQL}) x
  QUALIFY row_number() OVER (
    PARTITION BY date_value
    ORDER BY (CAST(strftime(date_value, '%Y%m%d') AS INTEGER) = sk_date_id) DESC NULLS LAST, sk_date_id) = 1
)
SELECT f.cik, year, quarter, TRY_CAST(c.cik AS BIGINT) AS sk_company_id, q.sk_date_id, p.sk_date_id AS sk_posting_date_id,
       qtr_start_date, posting_date, revenue, earnings, eps, diluted_eps, margin, inventory, assets, liabilities,
       shares_outstanding, diluted_shares
FROM f LEFT JOIN c ON c.cik = f.cik
LEFT JOIN d q ON q.date_value = f.qtr_start_date
LEFT JOIN d p ON p.date_value = f.posting_date
"""

# Months with cash or completed trades; the closing balance sums all cash up to the month.
ACCOUNT_STATEMENT_SQL = f"""
WITH cash AS (
  SELECT account_id, CAST(date_trunc('month', ct_dts) AS DATE) AS month, CAST(amount AS DECIMAL(28,4)) AS amount
  FROM ({base.CASH_HISTORY_SQL}) c WHERE is_current
),
trade AS (
  SELECT account_id, CAST(date_trunc('month', effective) AS DATE) AS month, is_sell,
         CAST(trade_price AS DECIMAL(18,4)) * CAST(quantity AS DECIMAL(18,0)) AS value,
         coalesce(CAST(charge AS DECIMAL(18,4)), 0) + coalesce(CAST(commission AS DECIMAL(18,4)), 0) AS fees,
         CAST(tax AS DECIMAL(18,4)) AS tax
  FROM ({base.TRADE_HISTORY_SQL}) t LEFT JOIN ({base.DIM_TRADE_TYPE_SQL}) y ON y.trade_type_id = t.trade_type_id
  WHERE is_current AND status_id = 'CMPT' AND account_id IS NOT NULL
),
c AS (
  SELECT account_id, month, coalesce(sum(amount) FILTER (amount > 0), 0) AS cash_in, coalesce(sum(amount) FILTER (amount < 0), 0) AS cash_out
  FROM cash GROUP BY ALL
),
t AS (
  SELECT account_id, month, count(*) AS trades, sum(value) FILTER (NOT is_sell) AS bought, sum(value) FILTER (is_sell) AS sold,
         sum(fees) AS fees, sum(tax) AS tax
  FROM trade GROUP BY ALL
),
m AS (
  SELECT account_id, month, coalesce(cash_in, 0) AS cash_in, coalesce(cash_out, 0) AS cash_out, coalesce(trades, 0) AS trades,
         coalesce(bought, 0) AS bought, coalesce(sold, 0) AS sold, coalesce(fees, 0) AS fees, coalesce(tax, 0) AS tax
  FROM c FULL JOIN t USING (account_id, month)
),
closed AS (
  SELECT m.*, coalesce((SELECT sum(p.cash_in + p.cash_out) FROM c p WHERE p.account_id = m.account_id AND p.month <= m.month), 0) AS closing_cash
  FROM m
)
SELECT account_id, month, closing_cash - cash_in - cash_out AS opening_cash, cash_in, cash_out, closing_cash, trades, bought, sold, fees, tax
FROM closed
"""

# The figures of a day, each asked for from the rows and postings known by its end.
SECURITY_VALUATION_SQL = f"""
WITH {_WIRE},
m AS (SELECT * FROM ({base.DAILY_MARKET_UPSERT_SQL}) x),
s AS (SELECT * FROM ({SECURITY_HISTORY_SQL}) x),
fin AS (
  SELECT * FROM ({_with_cik('FIN', L.FINWIRE_FIN)}) f
  WHERE cik IS NOT NULL AND pts IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL
),
days AS (
  SELECT m.dm_date, m.symbol, m.close_price, s.cik, s.dividend
  FROM m LEFT JOIN s ON s.symbol = m.symbol AND s.effective < m.dm_date + INTERVAL 1 DAY
   AND (s.end_ts IS NULL OR s.end_ts >= m.dm_date + INTERVAL 1 DAY)
),
known AS (
  SELECT d.cik, d.dm_date, f.year, f.quarter, arg_max(CAST(f.eps AS DECIMAL(28,4)), (f.pts, f.rec_id)) FILTER (f.eps IS NOT NULL) AS any_eps,
         max((f.pts, f.rec_id)) = max((f.pts, f.rec_id)) FILTER (f.eps IS NOT NULL) AS has_eps
  FROM (SELECT DISTINCT cik, dm_date FROM days) d JOIN fin f ON f.cik = d.cik AND f.pts < d.dm_date + INTERVAL 1 DAY
  GROUP BY ALL
),
latest AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY cik, dm_date ORDER BY year DESC, quarter DESC) <= 4),
four AS (
  SELECT cik, dm_date, CAST(CASE WHEN count(*) = 4 AND count(*) FILTER (has_eps) = 4 THEN sum(any_eps) END AS DOUBLE) AS eps_4q
  FROM latest GROUP BY ALL
),
extremes AS (
  SELECT m.dm_date, m.symbol, max(y.high_price) AS high_52w, min(y.low_price) AS low_52w
  FROM m JOIN m y ON y.symbol = m.symbol AND y.dm_date BETWEEN m.dm_date - 364 AND m.dm_date
  GROUP BY ALL
),
ranges AS (
  SELECT e.dm_date, e.symbol, high_52w, low_52w, min(y.dm_date) FILTER (y.high_price = high_52w) AS high_52w_date,
         min(y.dm_date) FILTER (y.low_price = low_52w) AS low_52w_date
  FROM extremes e JOIN m y ON y.symbol = e.symbol AND y.dm_date BETWEEN e.dm_date - 364 AND e.dm_date
  GROUP BY ALL
)
SELECT d.dm_date AS market_date, d.symbol, d.close_price, high_52w, high_52w_date, low_52w, low_52w_date, d.cik,
       d.dividend / nullif(d.close_price, 0) * 100 AS dividend_yield, eps_4q, d.close_price / nullif(eps_4q, 0) AS pe_ratio
FROM days d JOIN ranges r ON r.symbol = d.symbol AND r.dm_date = d.dm_date
LEFT JOIN four f ON f.cik = d.cik AND f.dm_date = d.dm_date
"""

REPORT_SQL = {
    "dim_company_history": COMPANY_HISTORY_SQL,
    "dim_security_history": SECURITY_HISTORY_SQL,
    "fact_financials": FINANCIALS_WITH_KEYS_SQL,
    "account_statement": ACCOUNT_STATEMENT_SQL,
    "security_valuation": SECURITY_VALUATION_SQL,
}
