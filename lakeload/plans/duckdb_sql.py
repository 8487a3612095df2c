"""Independent SQL statements (DuckDB dialect) of what several jobs compute.

They restate each job's result directly over the raw input tables, registered as views
under their table names, and serve as the comparison side of the tests. They favour
clarity over speed: self joins and NOT EXISTS where the jobs use windows.
"""

from __future__ import annotations

from lakeload.functions import layouts as L


def _typed_sql(kind: str, v: str) -> str:
    if kind == "string":
        return v
    if kind == "int":
        return f"CASE WHEN {v} ~ '^[+-]?[0-9]+$' THEN TRY_CAST({v} AS INTEGER) END"
    if kind == "bigint":
        return f"CASE WHEN {v} ~ '^[+-]?[0-9]+$' THEN TRY_CAST({v} AS BIGINT) END"
    if kind == "double":
        return f"TRY_CAST({v} AS DOUBLE)"
    if kind == "timestamp":
        return f"try_strptime({v}, '%Y-%m-%d %H:%M:%S')"
    if kind == "date":
        return f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"
    if kind == "date8":
        return f"CAST(try_strptime({v}, '%Y%m%d') AS DATE)"
    if kind == "ts15":
        return f"try_strptime({v}, '%Y%m%d-%H%M%S')"
    if kind == "flag":
        return f"coalesce({v} = '1', false)"
    if kind == "bool":
        return f"coalesce({v} = 'true', false)"
    raise ValueError(kind)


def typed_changes_sql(lay: L.PipeLayout, with_rec_id: bool = False) -> str:
    """Typed, deduplicated change rows of one pipe source."""
    fields = ",\n       ".join(
        f"{_typed_sql(kind, f'nullif(f[off + {i + 1}], {chr(39)}{chr(39)})')} AS {name}" for i, (name, kind) in enumerate(lay.fields)
    )
    rec = "rec_id, " if with_rec_id else ""
    return f"""
WITH split AS (
  SELECT rec_id, batch_id, list_transform(string_split(raw_line, '|'), lambda x: trim(x)) AS f,
         CASE WHEN batch_id >= 2 THEN 2 ELSE 0 END AS off
  FROM {lay.table}
), kept AS (
  SELECT batch_id, array_to_string(f, '|') AS norm, min(rec_id) AS rec_id
  FROM split WHERE len(f) <= off + {lay.width}
  GROUP BY batch_id, array_to_string(f, '|')
), parts AS (
  SELECT rec_id, batch_id, string_split(norm, '|') AS f, CASE WHEN batch_id >= 2 THEN 2 ELSE 0 END AS off FROM kept
)
SELECT {rec}batch_id,
       CASE WHEN off > 0 THEN nullif(f[1], '') ELSE 'I' END AS record_type,
       CASE WHEN off > 0 THEN {_typed_sql('bigint', "nullif(f[2], '')")} END AS cdc_seq,
       {fields}
FROM parts
"""


TRADE_CHANGES_SQL = typed_changes_sql(L.TRADE)
CASH_CHANGES_SQL = typed_changes_sql(L.CASH)
HOLDING_CHANGES_SQL = typed_changes_sql(L.HOLDING)
WATCH_CHANGES_SQL = typed_changes_sql(L.WATCH)
MARKET_CHANGES_SQL = typed_changes_sql(L.MARKET)
ACCOUNT_CHANGES_SQL = typed_changes_sql(L.ACCOUNT)

_TRADE_EVENTS = f"""
events AS (
  SELECT * FROM ({typed_changes_sql(L.TRADE, with_rec_id=True)}) t
  WHERE trade_id IS NOT NULL AND trade_dts IS NOT NULL
)"""

# Trade versions: the end of a version is the time of the next event of the trade, found
# by joining each event to its successor in (time, batch, sequence, line) order.
TRADE_HISTORY_SQL = f"""
WITH {_TRADE_EVENTS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id
           ORDER BY trade_dts, batch_id, cdc_seq NULLS FIRST, rec_id) AS pos
  FROM events
)
SELECT o.trade_id, o.trade_dts AS effective, n.trade_dts AS end_ts, n.trade_dts IS NULL AS is_current,
       o.batch_id, o.status_id, o.trade_type_id, o.is_cash, o.symbol, o.quantity, o.bid_price, o.account_id,
       o.exec_name, o.trade_price, o.charge, o.commission, o.tax
FROM ordered o LEFT JOIN ordered n ON n.trade_id = o.trade_id AND n.pos = o.pos + 1
WHERE o.record_type IN ('I', 'U')
"""

CASH_HISTORY_SQL = f"""
WITH events AS (
  SELECT * FROM ({typed_changes_sql(L.CASH, with_rec_id=True)}) t
  WHERE account_id IS NOT NULL AND ct_dts IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, ct_dts ORDER BY batch_id, cdc_seq NULLS FIRST, rec_id) AS pos
  FROM events
)
SELECT o.account_id, o.ct_dts, o.amount, o.ct_name, o.batch_id, n.batch_id AS superseded_batch,
       n.batch_id IS NULL AS is_current
FROM ordered o LEFT JOIN ordered n ON n.account_id = o.account_id AND n.ct_dts = o.ct_dts AND n.pos = o.pos + 1
WHERE o.record_type IN ('I', 'U')
"""

WATCH_HISTORY_SQL = f"""
WITH events AS (
  SELECT * FROM ({typed_changes_sql(L.WATCH, with_rec_id=True)}) t
  WHERE customer_id IS NOT NULL AND symbol IS NOT NULL AND w_dts IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, symbol ORDER BY w_dts, batch_id, cdc_seq NULLS FIRST, rec_id) AS pos
  FROM events
)
SELECT o.customer_id, o.symbol, o.w_dts AS effective, n.w_dts AS end_ts, n.w_dts IS NULL AS is_current,
       o.action, o.batch_id
FROM ordered o LEFT JOIN ordered n ON n.customer_id = o.customer_id AND n.symbol = o.symbol AND n.pos = o.pos + 1
WHERE o.record_type IN ('I', 'U')
"""

HOLDING_HISTORY_SQL = f"""
WITH h AS ({typed_changes_sql(L.HOLDING)}),
th AS ({TRADE_HISTORY_SQL})
SELECT h.batch_id, h.record_type, h.holding_trade_id, h.trade_id, h.before_qty, h.after_qty,
       h.after_qty - h.before_qty AS qty_change, t.account_id, t.symbol, t.effective AS trade_dts, t.trade_price
FROM h LEFT JOIN th t ON t.trade_id = h.trade_id AND t.is_current
WHERE h.record_type <> 'D'
"""

# Literal batch rule, batch by batch: batch 1 rows all current; each later batch closes the
# current rows of its trades at the batch's earliest time and appends its non-delete rows.
TRADE_HISTORY_BATCH_RULE_SQL = f"""
WITH t AS (SELECT * FROM ({TRADE_CHANGES_SQL}) x WHERE trade_id IS NOT NULL),
s1 AS (
  SELECT trade_id, trade_dts AS effective, CAST(NULL AS TIMESTAMP) AS end_ts, true AS is_current,
         batch_id, status_id, account_id, quantity, trade_price
  FROM t WHERE batch_id = 1
),
m2 AS (SELECT trade_id, min(trade_dts) AS m FROM t WHERE batch_id = 2 GROUP BY trade_id),
s2 AS (
  SELECT s.trade_id, s.effective,
         CASE WHEN m2.trade_id IS NOT NULL AND s.is_current THEN m2.m ELSE s.end_ts END AS end_ts,
         CASE WHEN m2.trade_id IS NOT NULL AND s.is_current THEN false ELSE s.is_current END AS is_current,
         s.batch_id, s.status_id, s.account_id, s.quantity, s.trade_price
  FROM s1 s LEFT JOIN m2 USING (trade_id)
  UNION ALL
  SELECT trade_id, trade_dts, NULL, true, batch_id, status_id, account_id, quantity, trade_price
  FROM t WHERE batch_id = 2 AND record_type <> 'D'
),
m3 AS (SELECT trade_id, min(trade_dts) AS m FROM t WHERE batch_id = 3 GROUP BY trade_id)
SELECT s.trade_id, s.effective,
       CASE WHEN m3.trade_id IS NOT NULL AND s.is_current THEN m3.m ELSE s.end_ts END AS end_ts,
       CASE WHEN m3.trade_id IS NOT NULL AND s.is_current THEN false ELSE s.is_current END AS is_current,
       s.batch_id, s.status_id, s.account_id, s.quantity, s.trade_price
FROM s2 s LEFT JOIN m3 USING (trade_id)
UNION ALL
SELECT trade_id, trade_dts, NULL, true, batch_id, status_id, account_id, quantity, trade_price
FROM t WHERE batch_id = 3 AND record_type <> 'D'
"""

VERSION_GAPS_SQL = f"""
WITH h AS ({TRADE_HISTORY_BATCH_RULE_SQL})
SELECT a.trade_id, a.effective, a.end_ts,
       (SELECT min(b.effective) FROM h b WHERE b.trade_id = a.trade_id AND b.effective > a.end_ts) AS next_effective
FROM h a
WHERE a.end_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM h b WHERE b.trade_id = a.trade_id AND b.effective = a.end_ts)
"""

MULTI_CURRENT_KEYS_SQL = f"""
WITH h AS ({TRADE_HISTORY_BATCH_RULE_SQL})
SELECT trade_id, count(*) AS current_rows, min(effective) AS min_effective, max(effective) AS max_effective
FROM h WHERE is_current GROUP BY trade_id HAVING count(*) > 1
"""

DAILY_MARKET_UPSERT_SQL = f"""
WITH m AS (
  SELECT * FROM ({typed_changes_sql(L.MARKET, with_rec_id=True)}) x
  WHERE dm_date IS NOT NULL AND symbol IS NOT NULL AND record_type <> 'D'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dm_date, symbol
                               ORDER BY batch_id DESC, cdc_seq DESC NULLS LAST, rec_id DESC) AS rn
  FROM m
)
SELECT dm_date, symbol, close_price, high_price, low_price, volume, batch_id FROM ranked WHERE rn = 1
"""

_ALL_LINES = """
all_lines AS (
  SELECT 'trade_lines' AS table_name, batch_id, file_name, raw_line FROM trade_lines
  UNION ALL SELECT 'cash_lines', batch_id, file_name, raw_line FROM cash_lines
  UNION ALL SELECT 'holding_lines', batch_id, file_name, raw_line FROM holding_lines
  UNION ALL SELECT 'watch_lines', batch_id, file_name, raw_line FROM watch_lines
  UNION ALL SELECT 'market_lines', batch_id, file_name, raw_line FROM market_lines
  UNION ALL SELECT 'customer_lines', batch_id, file_name, raw_line FROM customer_lines
  UNION ALL SELECT 'account_lines', batch_id, file_name, raw_line FROM account_lines
  UNION ALL SELECT 'finwire_lines', batch_id, file_name, raw_line FROM finwire_lines
  UNION ALL SELECT 'prospect_lines', batch_id, file_name, raw_line FROM prospect_lines
  UNION ALL SELECT 'ref_lines', batch_id, file_name, raw_line FROM ref_lines
  UNION ALL SELECT 'customer_actions', batch_id, 'Batch1/CustomerMgmt.xml', action_xml FROM customer_actions
)"""

LOAD_LEDGER_SQL = f"""
WITH {_ALL_LINES}
SELECT table_name, batch_id, count(*) AS lines, count(DISTINCT raw_line) AS distinct_lines,
       sum(octet_length(encode(raw_line))) AS bytes
FROM all_lines GROUP BY table_name, batch_id
"""

RAW_BYTES_BY_BATCH_SQL = f"""
WITH {_ALL_LINES}, f AS (
  SELECT split_part(file_name, '/', 1) AS folder, file_name, octet_length(encode(raw_line)) + 1 AS b FROM all_lines
)
SELECT folder, file_name, 1 AS files, sum(b) AS bytes, count(*) AS lines FROM f GROUP BY folder, file_name
UNION ALL
SELECT folder, NULL, count(DISTINCT file_name), sum(b), count(*) FROM f GROUP BY folder
"""

_EXPECTED_WIDTH = "CASE {t} " + " ".join(f"WHEN '{lay.table}' THEN {lay.width}" for lay in L.PIPE_LAYOUTS.values()) + " END"

COLUMN_COUNT_CHECK_SQL = f"""
WITH {_ALL_LINES}, c AS (
  SELECT file_name, batch_id, len(string_split(raw_line, '|')) AS fields,
         {_EXPECTED_WIDTH.format(t='table_name')} + CASE WHEN batch_id >= 2 THEN 2 ELSE 0 END AS expected
  FROM all_lines WHERE table_name IN ({", ".join(f"'{lay.table}'" for lay in L.PIPE_LAYOUTS.values())})
)
SELECT file_name, batch_id, fields, expected, count(*) AS lines,
       CASE WHEN fields = expected THEN 'ok' WHEN fields < expected THEN 'short' ELSE 'long' END AS status
FROM c GROUP BY file_name, batch_id, fields, expected
"""

FINWIRE_RECORD_COUNTS_SQL = """
SELECT file_name, CASE WHEN length(raw_line) >= 18 THEN substr(raw_line, 16, 3) END AS rec_type,
       count(*) AS lines, min(substr(raw_line, 1, 15)) AS min_pts, max(substr(raw_line, 1, 15)) AS max_pts
FROM finwire_lines GROUP BY ALL
"""

DISTINCT_KEY_COUNTS_SQL = f"""
SELECT 'trade' AS source, batch_id, count(DISTINCT trade_id) AS keys, count(*) AS rows, count(DISTINCT account_id) AS accounts
FROM ({TRADE_CHANGES_SQL}) t WHERE trade_id IS NOT NULL GROUP BY batch_id
UNION ALL
SELECT 'cash', batch_id, count(DISTINCT (account_id, ct_dts)), count(*), NULL
FROM ({CASH_CHANGES_SQL}) t WHERE account_id IS NOT NULL AND ct_dts IS NOT NULL GROUP BY batch_id
UNION ALL
SELECT 'watch', batch_id, count(DISTINCT (customer_id, symbol)), count(*), NULL
FROM ({WATCH_CHANGES_SQL}) t WHERE customer_id IS NOT NULL AND symbol IS NOT NULL GROUP BY batch_id
UNION ALL
SELECT 'market', batch_id, count(DISTINCT (dm_date, symbol)), count(*), NULL
FROM ({MARKET_CHANGES_SQL}) t WHERE dm_date IS NOT NULL AND symbol IS NOT NULL GROUP BY batch_id
UNION ALL
SELECT 'holding', batch_id, count(DISTINCT holding_trade_id), count(*), NULL
FROM ({HOLDING_CHANGES_SQL}) t WHERE holding_trade_id IS NOT NULL GROUP BY batch_id
"""


def _ref_sql(file: str, fields, select: str, where: str = "true") -> str:
    cols = ",\n         ".join(
        f"{_typed_sql(kind, f'nullif(f[{i + 1}], {chr(39)}{chr(39)})')} AS {name}" for i, (name, kind) in enumerate(fields)
    )
    return f"""
WITH s AS (
  SELECT rec_id, list_transform(string_split(raw_line, '|'), lambda x: trim(x)) AS f
  FROM ref_lines WHERE file_name = '{file}'
), t AS (
  SELECT rec_id, {cols}
  FROM s
), k AS (
  SELECT *, row_number() OVER (PARTITION BY {fields[0][0]} ORDER BY rec_id) AS rn FROM t
  WHERE {fields[0][0]} IS NOT NULL AND {where}
)
SELECT {select} FROM k WHERE rn = 1
"""


DIM_DATE_SQL = _ref_sql(
    L.REF_FILES["date"], L.DATE_FIELDS, "date_id AS sk_date_id, " + ", ".join(n for n, _ in L.DATE_FIELDS), "date_value IS NOT NULL"
)
DIM_TIME_SQL = _ref_sql(L.REF_FILES["time"], L.TIME_FIELDS, "time_id AS sk_time_id, " + ", ".join(n for n, _ in L.TIME_FIELDS))
DIM_STATUS_TYPE_SQL = _ref_sql(
    L.REF_FILES["status_type"], L.STATUS_TYPE_FIELDS, "status_type_id AS sk_status_type_id, status_type_id, status_type_name"
)
DIM_TRADE_TYPE_SQL = (
    _ref_sql(
        L.REF_FILES["trade_type"], L.TRADE_TYPE_FIELDS,
        "trade_type_id AS sk_trade_type_id, trade_type_id, trade_type_name, is_sell, is_market",
    )
    + " UNION ALL SELECT 'UNKNOWN', 'UNKNOWN', 'Unknown', false, false"
)
DIM_INDUSTRY_SQL = _ref_sql(
    L.REF_FILES["industry"], L.INDUSTRY_FIELDS,
    "industry_id AS sk_industry_id, industry_id, industry_name, sector_id, CAST(NULL AS VARCHAR) AS sector_name",
)
DIM_TAX_RATE_SQL = _ref_sql(L.REF_FILES["tax_rate"], L.TAX_RATE_FIELDS, "tax_rate_id, tax_rate_name, tax_rate")

DQ_DATE_ID_FORMAT_SQL = """
WITH s AS (
  SELECT rec_id, list_transform(string_split(raw_line, '|'), lambda x: trim(x)) AS f
  FROM ref_lines WHERE file_name = 'Batch1/Date.txt'
), r AS (
  SELECT rec_id, f[1] AS date_id_text, f[2] AS date_value_text,
         CASE WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{8}'), false) THEN 'format'
              WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN replace(f[2], '-', '') <> f[1] THEN 'mismatch' END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DQ_TRADE_POSITIVE_SQL = f"""
WITH t AS ({TRADE_CHANGES_SQL}), b AS (SELECT * FROM (VALUES (1), (2), (3)) v(batch_id))
SELECT b.batch_id, r.rule,
       (SELECT count(*) FROM t WHERE t.batch_id = b.batch_id AND
          CASE r.rule WHEN 'quantity_positive' THEN quantity IS NULL OR quantity <= 0
                      ELSE bid_price IS NULL OR bid_price <= 0 END) AS violations
FROM b, (VALUES ('quantity_positive'), ('bid_price_positive')) r(rule)
"""

TRADE_STATUS_AS_OF_DAILY_SQL = f"""
WITH h AS ({TRADE_HISTORY_SQL}),
months AS (SELECT unnest(generate_series(TIMESTAMP '2015-02-01', TIMESTAMP '2019-02-01', INTERVAL 1 MONTH)) AS as_of)
SELECT m.as_of, h.status_id, count(DISTINCT h.trade_id) AS trades
FROM months m JOIN h ON h.effective <= m.as_of AND (h.end_ts IS NULL OR m.as_of < h.end_ts)
GROUP BY m.as_of, h.status_id
"""

BACKDATED_CHANGES_SQL = f"""
WITH {_TRADE_EVENTS},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY trade_dts, batch_id, cdc_seq NULLS FIRST, rec_id) AS pos
  FROM events
), cur AS (
  SELECT b.batch_id AS for_batch, o.trade_id,
         CASE WHEN o.record_type IN ('I', 'U') THEN o.trade_dts END AS current_effective
  FROM (VALUES (2), (3)) b(batch_id)
  JOIN ordered o ON o.batch_id < b.batch_id
  WHERE o.pos = (SELECT max(p.pos) FROM ordered p WHERE p.trade_id = o.trade_id AND p.batch_id < b.batch_id)
)
SELECT e.batch_id, e.cdc_seq, e.trade_id, e.trade_dts, c.current_effective, e.record_type
FROM events e JOIN cur c ON c.trade_id = e.trade_id AND c.for_batch = e.batch_id
WHERE e.trade_dts < c.current_effective
"""

LATEST_LINE_PER_KEY_SQL = f"""
WITH tr AS (SELECT * FROM ({typed_changes_sql(L.TRADE, True)}) x WHERE trade_id IS NOT NULL),
ca AS (SELECT * FROM ({typed_changes_sql(L.CASH, True)}) x WHERE account_id IS NOT NULL AND ct_dts IS NOT NULL),
wa AS (SELECT * FROM ({typed_changes_sql(L.WATCH, True)}) x WHERE customer_id IS NOT NULL AND symbol IS NOT NULL),
ma AS (SELECT * FROM ({typed_changes_sql(L.MARKET, True)}) x WHERE dm_date IS NOT NULL AND symbol IS NOT NULL),
keyed AS (
  SELECT 'trade' AS source, CAST(trade_id AS VARCHAR) AS key_text, rec_id, record_type, batch_id, cdc_seq FROM tr
  UNION ALL SELECT 'cash', CAST(account_id AS VARCHAR) || '|' || strftime(ct_dts, '%Y-%m-%d %H:%M:%S'), rec_id, record_type, batch_id, cdc_seq FROM ca
  UNION ALL SELECT 'watch', CAST(customer_id AS VARCHAR) || '|' || symbol, rec_id, record_type, batch_id, cdc_seq FROM wa
  UNION ALL SELECT 'market', strftime(dm_date, '%Y-%m-%d') || '|' || symbol, rec_id, record_type, batch_id, cdc_seq FROM ma
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, key_text ORDER BY batch_id DESC, cdc_seq DESC NULLS LAST, rec_id DESC) AS rn,
         count(*) OVER (PARTITION BY source, key_text) AS versions
  FROM keyed
)
SELECT source, key_text, rec_id, record_type, versions FROM ranked WHERE rn = 1
"""

DQ_INTERVAL_ORDER_TRADES_SQL = f"""
SELECT 'trade_history' AS history_table, count(end_ts) AS checked, count(*) FILTER (WHERE end_ts < effective) AS violations
FROM ({TRADE_HISTORY_SQL}) h
UNION ALL
SELECT 'trade_history_batch_rule', count(end_ts), count(*) FILTER (WHERE end_ts < effective)
FROM ({TRADE_HISTORY_BATCH_RULE_SQL}) h
"""

def quarantine_sql(lay: L.PipeLayout) -> str:
    """Rejected lines of one pipe source with the first reason that applies."""
    def at(name: str) -> str:
        return f"nullif(f[off + {lay.names.index(name) + 1}], '')"

    kinds = dict(lay.fields)
    key_fields = lay.key if lay.source == "market" else lay.key[:1]
    no_key = " OR ".join(f"({_typed_sql(kinds[k], at(k))}) IS NULL" for k in key_fields)
    bad_time = f"({_typed_sql(kinds[lay.time_field], at(lay.time_field))}) IS NULL" if lay.time_field else "false"
    return f"""
SELECT rec_id, '{lay.source}' AS source, batch_id, reason, raw_line FROM (
  SELECT rec_id, batch_id, raw_line,
         CASE WHEN len(f) > off + {lay.width} THEN 'long'
              WHEN off > 0 AND NOT coalesce(nullif(f[1], '') IN ('I', 'U', 'D'), false) THEN 'bad_flag'
              WHEN {no_key} THEN 'no_key'
              WHEN {bad_time} THEN 'bad_time' END AS reason
  FROM (
    SELECT rec_id, batch_id, raw_line, list_transform(string_split(raw_line, '|'), lambda x: trim(x)) AS f,
           CASE WHEN batch_id >= 2 THEN 2 ELSE 0 END AS off
    FROM {lay.table}
  ) s
) r WHERE reason IS NOT NULL"""


QUARANTINE_LINES_SQL = "\nUNION ALL\n".join(quarantine_sql(lay) for lay in L.PIPE_LAYOUTS.values())


def _wire_fields(layout) -> str:
    """Typed fields of a fixed-width wire record cut by width after the 18-character header."""
    out, pos = [], L.FINWIRE_HEADER + 1
    for name, width, kind in layout:
        cut = f"substr(raw_line, {pos})" if width is None else f"substr(raw_line, {pos}, {width})"
        out.append(f"{_typed_sql(kind, f'nullif(trim({cut}), {chr(39)}{chr(39)})')} AS {name}")
        if width is not None:
            pos += width
    return ",\n         ".join(out)


_WIRE = f"""
wire AS (
  SELECT rec_id, raw_line, {_typed_sql('ts15', "nullif(trim(substr(raw_line, 1, 15)), '')")} AS pts,
         CASE WHEN length(raw_line) >= 18 THEN substr(raw_line, 16, 3) END AS rec_type
  FROM finwire_lines
),
cmp AS (
  SELECT rec_id, pts,
         {_wire_fields(L.FINWIRE_CMP)}
  FROM wire WHERE rec_type = 'CMP'
)"""

# Latest company record per CIK (latest posting time, then the later line).
FINWIRE_COMPANIES_SQL = f"""
WITH {_WIRE}
SELECT cik, pts, company_name, status, industry_id, sp_rating, founding_date, address_line1, address_line2,
       postal_code, city, state_prov, country, ceo_name, description
FROM cmp WHERE cik IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
"""

# Financial records: the company is a ten-digit CIK or a name, resolved through the latest
# company record of that name; the latest posting per (cik, year, quarter) is kept.
FINWIRE_FINANCIALS_SQL = f"""
WITH {_WIRE},
by_name AS (
  SELECT company_name, cik FROM cmp WHERE company_name IS NOT NULL AND cik IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
),
fin AS (
  SELECT rec_id, pts,
         {_wire_fields(L.FINWIRE_FIN)}
  FROM wire WHERE rec_type = 'FIN'
),
resolved AS (
  SELECT fin.*, CASE WHEN regexp_full_match(co_name_or_cik, '[0-9]{{10}}') THEN co_name_or_cik ELSE b.cik END AS cik
  FROM fin LEFT JOIN by_name b
    ON NOT regexp_full_match(fin.co_name_or_cik, '[0-9]{{10}}') AND fin.co_name_or_cik = b.company_name
)
SELECT cik, year, quarter, pts, qtr_start_date, posting_date, revenue, earnings, eps, diluted_eps, margin, inventory,
       assets, liabilities, shares_outstanding, diluted_shares
FROM resolved WHERE cik IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, year, quarter ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
"""


# Latest security record per symbol; the issuer is a ten-digit CIK or the name of a company,
# resolved through the latest company record of that exact name, of any time.
FINWIRE_SECURITIES_SQL = f"""
WITH {_WIRE},
by_name AS (
  SELECT company_name, cik FROM cmp WHERE company_name IS NOT NULL AND cik IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
),
sec AS (
  SELECT rec_id, pts,
         {_wire_fields(L.FINWIRE_SEC)}
  FROM wire WHERE rec_type = 'SEC'
),
latest AS (
  SELECT * FROM sec WHERE symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY pts DESC NULLS LAST, rec_id DESC) = 1
)
SELECT symbol, pts, issue_type, status, name, exchange_id, shares_outstanding, first_trade_date, first_trade_exchange,
       dividend, CASE WHEN regexp_full_match(co_name_or_cik, '[0-9]{{10}}') THEN co_name_or_cik ELSE b.cik END AS cik
FROM latest LEFT JOIN by_name b
  ON NOT regexp_full_match(latest.co_name_or_cik, '[0-9]{{10}}') AND latest.co_name_or_cik = b.company_name
"""

DIM_SECURITY_SQL = f"""
SELECT symbol AS sk_security_id, symbol AS security_id, symbol, issue_type, status, name, exchange_id, shares_outstanding,
       first_trade_date, first_trade_exchange, dividend, cik AS company_id
FROM ({FINWIRE_SECURITIES_SQL}) s
"""

# Market rows after the upserts with the date id of their day (the id that spells the date
# wins over other ids of the same date) and the security key of their symbol.
FACT_MARKET_HISTORY_SQL = f"""
WITH m AS ({DAILY_MARKET_UPSERT_SQL}),
d AS ({DIM_DATE_SQL}),
dk AS (
  SELECT date_value, sk_date_id FROM d
  QUALIFY row_number() OVER (
    PARTITION BY date_value
    ORDER BY (CAST(strftime(date_value, '%Y%m%d') AS INTEGER) = sk_date_id) DESC NULLS LAST, sk_date_id) = 1
),
s AS ({FINWIRE_SECURITIES_SQL})
SELECT dk.sk_date_id, s.symbol AS sk_security_id, m.dm_date AS market_date, m.symbol, m.close_price, m.high_price,
       m.low_price, m.volume, m.batch_id
FROM m LEFT JOIN dk ON dk.date_value = m.dm_date LEFT JOIN s ON s.symbol = m.symbol
"""


QUERY_SQL = {
    "trade_changes": TRADE_CHANGES_SQL,
    "cash_changes": CASH_CHANGES_SQL,
    "holding_changes": HOLDING_CHANGES_SQL,
    "watch_changes": WATCH_CHANGES_SQL,
    "market_changes": MARKET_CHANGES_SQL,
    "account_changes": ACCOUNT_CHANGES_SQL,
    "trade_history": TRADE_HISTORY_SQL,
    "cash_history": CASH_HISTORY_SQL,
    "watch_history": WATCH_HISTORY_SQL,
    "holding_history": HOLDING_HISTORY_SQL,
    "trade_history_batch_rule": TRADE_HISTORY_BATCH_RULE_SQL,
    "version_gaps": VERSION_GAPS_SQL,
    "multi_current_keys": MULTI_CURRENT_KEYS_SQL,
    "daily_market_upsert": DAILY_MARKET_UPSERT_SQL,
    "load_ledger": LOAD_LEDGER_SQL,
    "raw_bytes_by_batch": RAW_BYTES_BY_BATCH_SQL,
    "column_count_check": COLUMN_COUNT_CHECK_SQL,
    "finwire_record_counts": FINWIRE_RECORD_COUNTS_SQL,
    "distinct_key_counts": DISTINCT_KEY_COUNTS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_time": DIM_TIME_SQL,
    "dim_status_type": DIM_STATUS_TYPE_SQL,
    "dim_trade_type": DIM_TRADE_TYPE_SQL,
    "dim_industry": DIM_INDUSTRY_SQL,
    "dim_tax_rate": DIM_TAX_RATE_SQL,
    "dq_date_id_format": DQ_DATE_ID_FORMAT_SQL,
    "dq_trade_positive": DQ_TRADE_POSITIVE_SQL,
    "trade_status_as_of_daily": TRADE_STATUS_AS_OF_DAILY_SQL,
    "backdated_changes": BACKDATED_CHANGES_SQL,
    "latest_line_per_key": LATEST_LINE_PER_KEY_SQL,
    "quarantine_lines": QUARANTINE_LINES_SQL,
    "finwire_companies": FINWIRE_COMPANIES_SQL,
    "finwire_financials": FINWIRE_FINANCIALS_SQL,
    "finwire_securities": FINWIRE_SECURITIES_SQL,
    "dim_security": DIM_SECURITY_SQL,
    "fact_market_history": FACT_MARKET_HISTORY_SQL,
    "batch_rerun_after_stop": f"SELECT trade_id, effective, end_ts, is_current, status_id, batch_id FROM ({TRADE_HISTORY_SQL}) h",
    "trade_stream_apply": f"SELECT trade_id, effective, end_ts, is_current, batch_id, status_id, account_id, trade_price FROM ({TRADE_HISTORY_SQL}) h",
}


def query_sql() -> dict[str, str]:
    """SQL per job name."""
    return dict(QUERY_SQL)
