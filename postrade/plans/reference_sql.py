"""Reference SQL for DuckDB, over the input tables registered as views under their
names (order_flow, executions, quote_ticks, eod_marks, accounts, segment_params,
blotter_lines). Each constant states, in plain SQL, what the job of the same name
returns; the tests run both and compare.

The ledger is a recursive CTE that applies trades one at a time in seq order,
with the same operation order as the Spark fold, so its doubles match exactly.
"""

from __future__ import annotations

# ---------------------------------------------------------------- fragments

_ORDERS_ONCE = "SELECT DISTINCT ON (trade_date, seq) * FROM order_flow"
_EXEC_ONCE = "SELECT DISTINCT ON (trade_date, seq) * FROM executions"
_MARKS_ONCE = "SELECT DISTINCT ON (trade_date, symbol) * FROM eod_marks"

_PRICES = """
SELECT q.trade_date, q.symbol, min(q.mid) AS mid, o.opened_at
FROM quote_ticks q
JOIN (SELECT trade_date, symbol, min(ts) AS opened_at FROM quote_ticks WHERE mid IS NOT NULL GROUP BY ALL) o
  ON o.trade_date = q.trade_date AND o.symbol = q.symbol AND o.opened_at = q.ts
WHERE q.mid IS NOT NULL
GROUP BY q.trade_date, q.symbol, o.opened_at
"""

_NORMALIZED = f"""
SELECT trade_date, seq, order_id, client_id, desk_id, symbol,
       upper(coalesce(side, 'BUY')) AS side, upper(coalesce(order_type, 'MKT')) AS order_type,
       coalesce(qty, 0) AS qty, limit_px, slippage, ts_created
FROM ({_ORDERS_ONCE})
"""

_LABELLED = f"""
SELECT n.trade_date, n.seq, n.order_id, n.client_id, n.desk_id, n.symbol, n.side,
       n.order_type, n.qty, n.limit_px, n.slippage, n.ts_created, p.mid,
       CASE WHEN p.mid IS NULL THEN 'NO_PRICE'
            WHEN n.order_type = 'MKT' OR (n.order_type = 'LMT' AND n.limit_px IS NULL) THEN 'FILLED_MARKET'
            WHEN n.order_type <> 'LMT' THEN 'BAD_TYPE'
            WHEN n.side NOT IN ('BUY', 'SELL') THEN 'BAD_SIDE'
            WHEN NOT isnan(n.limit_px) AND NOT isnan(p.mid)
                 AND ((n.side = 'BUY' AND n.limit_px >= p.mid) OR (n.side = 'SELL' AND n.limit_px <= p.mid))
                 THEN 'FILLED_LIMIT'
            ELSE 'NOT_MARKETABLE' END AS status
FROM ({_NORMALIZED}) n
LEFT JOIN ({_PRICES}) p ON p.trade_date = n.trade_date AND p.symbol = n.symbol
"""


def _uuid(seed: int, kind: str, *keys: str) -> str:
    parts = ", ".join([f"'{seed}'", f"'{kind}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    h = f"md5(concat_ws(':', {parts}))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4)"
        f" || '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


_TO_TRADES = f"""
SELECT trade_date, seq, order_id, desk_id, symbol, side, qty AS qty_exec,
       CASE WHEN status = 'FILLED_MARKET' THEN mid * (CAST(1.0 AS DOUBLE) + coalesce(slippage, CAST(0.0 AS DOUBLE)))
            ELSE mid END AS px_exec,
       greatest(qty * CAST(0.0025 AS DOUBLE), CAST(1.0 AS DOUBLE)) AS fee,
       ts_created AS ts_exec
FROM ({_LABELLED}) WHERE status IN ('FILLED_MARKET', 'FILLED_LIMIT')
"""

_ENGINE_TRADES = f"""
SELECT trade_date, seq, {_uuid(42, 'trade', 'trade_date', 'seq')} AS trade_id, order_id, desk_id,
       symbol, side, qty_exec, px_exec, fee, ts_exec
FROM ({_TO_TRADES})
"""


def _ledger_steps(trades: str) -> str:
    """Every ledger state: key, step i (1-based), seq, trade_id, s, b, r, is_buy, q."""
    return f"""
WITH RECURSIVE t AS (
    SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, symbol, seq, trade_id,
           coalesce(side = 'BUY', false) AS is_buy, qty_exec AS q, px_exec AS p, ts_exec,
           row_number() OVER (PARTITION BY trade_date, coalesce(desk_id, 'US_AGENCY'), symbol ORDER BY seq) AS i
    FROM ({trades})
),
f(trade_date, desk_id, symbol, i, seq, trade_id, s, b, r, is_buy, q) AS (
    SELECT DISTINCT trade_date, desk_id, symbol, CAST(0 AS BIGINT), CAST(NULL AS BIGINT),
           CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), CAST(0.0 AS DOUBLE), CAST(0.0 AS DOUBLE),
           CAST(NULL AS BOOLEAN), CAST(NULL AS BIGINT)
    FROM t
    UNION ALL
    SELECT t.trade_date, t.desk_id, t.symbol, t.i, t.seq, t.trade_id,
           CASE WHEN t.is_buy THEN f.s + t.q ELSE f.s - t.q END,
           CASE WHEN t.is_buy THEN
                    CASE WHEN f.s + t.q = 0 THEN f.b ELSE (f.b * f.s + t.p * t.q) / (f.s + t.q) END
                ELSE CASE WHEN f.s - t.q = 0 THEN CAST(0.0 AS DOUBLE) ELSE f.b END END,
           CASE WHEN t.is_buy THEN f.r ELSE f.r + (t.p - f.b) * t.q END,
           t.is_buy, t.q
    FROM f JOIN t ON t.trade_date = f.trade_date AND t.desk_id = f.desk_id
                 AND t.symbol = f.symbol AND t.i = f.i + 1
)
SELECT * FROM f WHERE i > 0
"""


def _positions(trades: str) -> str:
    return f"""
SELECT trade_date, desk_id, symbol, s AS shares, b + CAST(0.0 AS DOUBLE) AS cost_basis,
       r + CAST(0.0 AS DOUBLE) AS realised_pnl
FROM ({_ledger_steps(trades)}) l
WHERE i = (SELECT max(i) FROM ({_ledger_steps(trades)}) m
           WHERE m.trade_date = l.trade_date AND m.desk_id = l.desk_id AND m.symbol = l.symbol)
"""


def _positions_fast(trades: str) -> str:
    return f"""
SELECT trade_date, desk_id, symbol,
       arg_max(s, i) AS shares,
       arg_max(b, i) + CAST(0.0 AS DOUBLE) AS cost_basis,
       arg_max(r, i) + CAST(0.0 AS DOUBLE) AS realised_pnl
FROM ({_ledger_steps(trades)}) GROUP BY trade_date, desk_id, symbol
"""


def _cash(trades: str) -> str:
    return f"""
SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id,
       sum(CASE WHEN side = 'BUY' THEN -(px_exec * qty_exec) - fee ELSE px_exec * qty_exec - fee END) AS cash
FROM ({trades}) GROUP BY ALL
"""


def _marked(positions: str, marks: str) -> str:
    return f"""
SELECT p.trade_date, p.desk_id, p.symbol, p.shares, p.cost_basis, p.realised_pnl,
       coalesce(m.mid, p.cost_basis) AS mark, m.mid IS NOT NULL AS has_mark
FROM ({positions}) p LEFT JOIN ({marks}) m ON m.trade_date = p.trade_date AND m.symbol = p.symbol
"""


def _pnl(trades: str, marks: str) -> str:
    return f"""
WITH v AS (
    SELECT trade_date, desk_id,
           sum((mark - cost_basis) * shares) AS unreal_pnl, sum(realised_pnl) AS realised_pnl,
           sum(abs(mark * shares)) AS gross_exposure, sum(mark * shares) AS mv, count(*) AS num_positions
    FROM ({_marked(_positions_fast(trades), marks)}) GROUP BY ALL
), c AS ({_cash(trades)})
SELECT v.trade_date, v.desk_id, c.cash, v.unreal_pnl, v.realised_pnl,
       v.unreal_pnl + v.realised_pnl + c.cash AS total_pnl, v.gross_exposure, v.num_positions,
       c.cash + v.mv AS net_pnl
FROM v JOIN c ON c.trade_date = v.trade_date AND c.desk_id = v.desk_id
"""


def _settled_pnl() -> str:
    return f"""
WITH spine AS (SELECT DISTINCT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id FROM ({_ORDERS_ONCE})),
p AS ({_pnl(_ENGINE_TRADES, _PRICES)})
SELECT s.trade_date, s.desk_id, coalesce(p.cash, 0) AS cash, coalesce(p.unreal_pnl, 0) AS unreal_pnl,
       coalesce(p.realised_pnl, 0) AS realised_pnl, coalesce(p.total_pnl, 0) AS total_pnl,
       coalesce(p.gross_exposure, 0) AS gross_exposure, coalesce(p.num_positions, 0) AS num_positions,
       coalesce(p.net_pnl, 0) AS net_pnl
FROM spine s LEFT JOIN p ON p.trade_date = s.trade_date AND p.desk_id = s.desk_id
"""


_DAY_SUMMARY = f"""
WITH o AS (SELECT trade_date, count(*) AS orders FROM ({_ORDERS_ONCE}) GROUP BY ALL),
t AS (SELECT trade_date, count(*) AS trades FROM ({_ENGINE_TRADES}) GROUP BY ALL),
p AS (SELECT trade_date, sum(realised_pnl) AS realised_pnl, sum(unreal_pnl) AS unreal_pnl, sum(cash) AS cash
      FROM ({_settled_pnl()}) GROUP BY ALL)
SELECT o.trade_date, o.orders, coalesce(t.trades, 0) AS trades,
       coalesce(p.realised_pnl, 0.0) AS realised_pnl, coalesce(p.unreal_pnl, 0.0) AS unreal_pnl,
       coalesce(p.cash, 0.0) AS cash
FROM o LEFT JOIN t USING (trade_date) LEFT JOIN p USING (trade_date)
"""

_SESSION_MINUTE = "(hour(ts) * 60 + minute(ts))"
_AS_OF = "TIMESTAMP '2026-03-27 12:00:00'"
_EXEC_AS_OF = f"SELECT * FROM ({_EXEC_ONCE}) WHERE ts_exec IS NOT NULL AND ts_exec <= {_AS_OF}"

_BLOTTER_STATUS = """
SELECT ticket_id, d AS trade_date,
       CASE WHEN d IS NULL THEN 'BAD_DATE'
            WHEN minute_offset IS NULL OR minute_offset < 0 OR minute_offset >= 390 THEN 'BAD_OFFSET'
            ELSE 'OK' END AS status,
       minute_offset
FROM (SELECT *, CASE WHEN regexp_full_match(coalesce(date_text, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS d
      FROM blotter_lines)
"""

_LIMITS = """
SELECT ticket_id, upper(coalesce(order_type, 'MKT')) AS order_type, upper(coalesce(side, 'BUY')) AS side,
       coalesce(ref_px, CAST(100.0 AS DOUBLE)) AS ref_px,
       CASE WHEN upper(coalesce(order_type, 'MKT')) = 'LMT' THEN
            CASE WHEN upper(coalesce(side, 'BUY')) = 'BUY'
                 THEN coalesce(ref_px, CAST(100.0 AS DOUBLE)) * (CAST(1.0 AS DOUBLE) + abs(limit_offset))
                 ELSE coalesce(ref_px, CAST(100.0 AS DOUBLE)) * (CAST(1.0 AS DOUBLE) - abs(limit_offset)) END
       END AS limit_px
FROM blotter_lines
"""

# ---------------------------------------------------------------- jobs

NORMALIZE_ORDERS = _NORMALIZED

OPENING_PRICES = _PRICES

ATTACH_PRICES = f"""
SELECT o.*, p.mid FROM ({_ORDERS_ONCE}) o JOIN ({_PRICES}) p
  ON p.trade_date = o.trade_date AND p.symbol = o.symbol
"""

ORDER_STATUS = f"SELECT trade_date, seq, order_id, status, mid FROM ({_LABELLED})"

FILL_MARKET = f"""
SELECT trade_date, seq, side, mid, mid * (CAST(1.0 AS DOUBLE) + coalesce(slippage, CAST(0.0 AS DOUBLE))) AS px_exec
FROM ({_LABELLED}) WHERE mid IS NOT NULL AND order_type = 'MKT'
"""

FILL_LIMIT = f"""
SELECT trade_date, seq, side, limit_px, mid, mid AS px_exec FROM ({_LABELLED})
WHERE order_type = 'LMT' AND limit_px IS NOT NULL AND mid IS NOT NULL
  AND NOT isnan(limit_px) AND NOT isnan(mid)
  AND ((side = 'BUY' AND limit_px >= mid) OR (side = 'SELL' AND limit_px <= mid))
"""

FILL_UNPRICED_LIMIT = f"""
SELECT trade_date, seq, side, mid, mid * (CAST(1.0 AS DOUBLE) + coalesce(slippage, CAST(0.0 AS DOUBLE))) AS px_exec
FROM ({_LABELLED}) WHERE mid IS NOT NULL AND order_type = 'LMT' AND limit_px IS NULL
"""

TO_TRADES = _TO_TRADES

FILL_ORDERS = _ENGINE_TRADES

COMMISSION = f"SELECT trade_date, seq, qty_exec, fee FROM ({_ENGINE_TRADES})"

ORDER_STATUS_COUNTS = f"""
SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, status, count(*) AS orders
FROM ({_LABELLED}) GROUP BY ALL
"""

ASSIGN_IDS = f"""
SELECT trade_date, seq, {_uuid(42, 'order', 'trade_date', 'seq')} AS uid
FROM (SELECT DISTINCT trade_date, seq FROM order_flow)
"""

DAILY_POSITIONS = _positions_fast(_EXEC_ONCE)

NET_SHARES = f"""
SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, symbol,
       sum(CASE WHEN side = 'BUY' THEN qty_exec ELSE -qty_exec END) AS shares
FROM ({_EXEC_ONCE}) GROUP BY ALL
"""

COST_BASIS = f"SELECT trade_date, desk_id, symbol, cost_basis FROM ({DAILY_POSITIONS})"

REALISED_PNL = f"SELECT trade_date, desk_id, symbol, realised_pnl FROM ({DAILY_POSITIONS})"

POSITION_HISTORY = f"""
SELECT trade_date, seq, trade_id, desk_id, symbol, s AS shares, b + CAST(0.0 AS DOUBLE) AS cost_basis,
       r + CAST(0.0 AS DOUBLE) AS realised_pnl
FROM ({_ledger_steps(_EXEC_ONCE)})
"""

POSITIONS_AS_OF = _positions_fast(_EXEC_AS_OF)

TRADE_CASH_FLOW = f"""
SELECT trade_date, seq, trade_id, coalesce(desk_id, 'US_AGENCY') AS desk_id,
       CASE WHEN side = 'BUY' THEN -(px_exec * qty_exec) - fee ELSE px_exec * qty_exec - fee END AS flow
FROM ({_EXEC_ONCE})
"""

DESK_CASH = _cash(_EXEC_ONCE)

RUNNING_CASH = f"""
SELECT trade_date, seq, desk_id, flow,
       sum(flow) OVER (PARTITION BY trade_date, desk_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cash
FROM ({TRADE_CASH_FLOW})
"""

POSITION_COUNT = """
SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, count(DISTINCT symbol) AS num_positions
FROM executions GROUP BY ALL
"""

FIRM_POSITIONS = f"""
SELECT trade_date, symbol, sum(shares) AS shares, count(*) AS desks FROM ({DAILY_POSITIONS}) GROUP BY ALL
"""

DESK_DRAWDOWN = f"""
WITH h AS (SELECT l.trade_date, l.desk_id, l.symbol, l.seq, l.s * coalesce(m.mid, l.b) AS mv
           FROM ({_ledger_steps(_EXEC_ONCE)}) l LEFT JOIN ({_MARKS_ONCE}) m USING (trade_date, symbol)),
c AS (SELECT trade_date, desk_id, seq,
             mv - coalesce(lag(mv) OVER (PARTITION BY trade_date, desk_id, symbol ORDER BY seq), 0) AS dmv
      FROM h),
v AS (SELECT c.trade_date, c.desk_id, c.seq, t.flow + c.dmv AS v
      FROM c JOIN ({TRADE_CASH_FLOW}) t USING (trade_date, desk_id, seq)),
n AS (SELECT trade_date, desk_id, seq,
             sum(v) OVER (PARTITION BY trade_date, desk_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net
      FROM v),
p AS (SELECT *, greatest(0.0, max(net) OVER (PARTITION BY trade_date, desk_id ORDER BY seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
      FROM n)
SELECT trade_date, desk_id, count(*) AS trades, min(net) AS low_net_pnl, arg_max(net, seq) AS close_net_pnl,
       max(peak - net) AS max_drawdown
FROM p GROUP BY ALL
"""

# The ledger's default number of trades that one task folds.
_CHUNK_ROWS = 200_000

HOT_KEY_PROFILE = f"""
WITH b AS (SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, symbol, seq FROM executions),
s AS (SELECT trade_date, desk_id, symbol, count(*) AS n, count(DISTINCT seq) AS trades FROM b GROUP BY ALL),
d AS (SELECT trade_date, sum(trades) AS day_trades FROM s GROUP BY ALL),
slots AS (SELECT trade_date, desk_id, symbol, seq // {_CHUNK_ROWS} AS slot, count(DISTINCT seq) AS n
          FROM b GROUP BY ALL),
c AS (SELECT trade_date, desk_id, symbol,
             (sum(n) OVER (PARTITION BY trade_date, desk_id, symbol ORDER BY slot) - n) // {_CHUNK_ROWS} AS chunk
      FROM slots),
h AS (SELECT trade_date, desk_id, symbol, count(DISTINCT chunk) AS chunks FROM c GROUP BY ALL)
SELECT s.trade_date, s.desk_id, s.symbol, s.trades, s.n AS rows, s.trades / d.day_trades AS share_of_day,
       s.trades > {_CHUNK_ROWS} AS split, if(s.trades > {_CHUNK_ROWS}, h.chunks, 1) AS chunks
FROM s JOIN d USING (trade_date) JOIN h USING (trade_date, desk_id, symbol)
"""

POSITION_EXTREMES = f"""
SELECT trade_date, desk_id, symbol, max(s) AS max_shares, min(s) AS min_shares,
       (min(s) < 0 AND max(s) > 0) AS crossed_zero
FROM ({_ledger_steps(_EXEC_ONCE)}) GROUP BY ALL
"""

MARK_POSITIONS = _marked(DAILY_POSITIONS, _MARKS_ONCE)

UNREALISED_PNL = f"""
SELECT trade_date, desk_id, sum((mark - cost_basis) * shares) AS unreal_pnl FROM ({MARK_POSITIONS}) GROUP BY ALL
"""

GROSS_EXPOSURE = f"""
SELECT trade_date, desk_id, sum(abs(mark * shares)) AS gross_exposure FROM ({MARK_POSITIONS}) GROUP BY ALL
"""

PNL_SNAPSHOT = _pnl(_EXEC_ONCE, _MARKS_ONCE)

PNL_AT_CLOSE = _pnl(_ENGINE_TRADES, _MARKS_ONCE)

PNL_AS_OF = _pnl(
    _EXEC_AS_OF,
    f"SELECT q.trade_date, q.symbol, max(q.mid) AS mid FROM quote_ticks q JOIN ("
    f"SELECT trade_date, symbol, max(ts) AS last_ts FROM quote_ticks "
    f"WHERE mid IS NOT NULL AND ts <= {_AS_OF} GROUP BY ALL) l "
    f"ON l.trade_date = q.trade_date AND l.symbol = q.symbol AND l.last_ts = q.ts "
    f"WHERE q.mid IS NOT NULL GROUP BY ALL",
)

PNL_IDENTITY_CHECK = f"""
WITH s AS ({PNL_SNAPSHOT}),
f AS (SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, sum(fee) AS fees FROM ({_EXEC_ONCE}) GROUP BY ALL),
c AS (SELECT trade_date, desk_id, count(*) AS n FROM ({_ledger_steps(_EXEC_ONCE)})
      WHERE is_buy AND s = 0 AND q > 0 GROUP BY ALL)
SELECT s.trade_date, s.desk_id, f.fees,
       s.realised_pnl + s.unreal_pnl - s.net_pnl - f.fees AS gap, coalesce(c.n, 0) AS exact_short_closes
FROM s JOIN f USING (trade_date, desk_id) LEFT JOIN c USING (trade_date, desk_id)
"""

DAY_SUMMARY = _DAY_SUMMARY

SETTLE_DAYS = _DAY_SUMMARY

RESUME_SETTLE_DAYS = f"SELECT *, true AS resumed FROM ({_DAY_SUMMARY})"

SETTLE_TRADE_DATE = f"SELECT * FROM ({_DAY_SUMMARY}) WHERE trade_date = DATE '2026-03-16'"

PUBLISH_DAYS = f"""
WITH d AS (SELECT DISTINCT trade_date FROM order_flow),
n AS (
    SELECT trade_date, 'orders' AS table_name, count(*) AS rows FROM ({_ORDERS_ONCE}) GROUP BY ALL
    UNION ALL SELECT trade_date, 'trades', count(*) FROM ({_ENGINE_TRADES}) GROUP BY ALL
    UNION ALL SELECT trade_date, 'positions', count(*) FROM ({_positions_fast(_ENGINE_TRADES)}) GROUP BY ALL
    UNION ALL SELECT trade_date, 'pnl', count(*) FROM ({_settled_pnl()}) GROUP BY ALL
),
t AS (SELECT * FROM d CROSS JOIN (VALUES ('orders'), ('trades'), ('positions'), ('pnl')) v(table_name))
SELECT t.trade_date, t.table_name, coalesce(n.rows, 0) AS rows
FROM t LEFT JOIN n USING (trade_date, table_name)
"""

EXPORT_DAY_FOLDERS = f"""
SELECT trade_date,
       CASE table_name WHEN 'orders' THEN 'orders.jsonl' WHEN 'trades' THEN 'trades.jsonl'
                       WHEN 'positions' THEN 'positions.csv' ELSE 'pnl.csv' END AS file_name, rows
FROM ({PUBLISH_DAYS})
UNION ALL SELECT DISTINCT trade_date, 'meta.json', 1 FROM order_flow
"""

READ_DAYS = _ENGINE_TRADES

WRITE_CSV = DAILY_POSITIONS

DESK_ACTIVITY = f"""
SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, count(*) AS trades, sum(qty_exec) AS shares,
       sum(px_exec * qty_exec) AS notional, sum(fee) AS fees, count(*) FILTER (WHERE side = 'BUY') AS buys
FROM ({_EXEC_ONCE}) GROUP BY ALL
"""

SYMBOL_TURNOVER = f"""
SELECT trade_date, symbol, count(*) AS trades, sum(qty_exec) AS shares, sum(px_exec * qty_exec) AS notional,
       CASE WHEN sum(qty_exec) <> 0 THEN sum(px_exec * qty_exec) / sum(qty_exec) END AS vwap
FROM ({_EXEC_ONCE}) GROUP BY ALL
"""

CLIENT_COMMISSIONS = f"""
WITH owners AS (SELECT order_id, min(client_id) AS client_id FROM order_flow
                WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT e.trade_date, o.client_id, count(*) AS trades, sum(e.qty_exec) AS shares, sum(e.fee) AS fees
FROM ({_EXEC_ONCE}) e LEFT JOIN owners o ON o.order_id = e.order_id GROUP BY ALL
"""

ORDER_RESENDS = """
SELECT trade_date, count(*) AS rows, count(DISTINCT seq) AS orders, count(*) - count(DISTINCT seq) AS resent_rows,
       (SELECT count(*) FROM (SELECT order_id FROM order_flow i WHERE i.trade_date = o.trade_date
                              GROUP BY order_id HAVING count(DISTINCT seq) >= 2)) AS replayed_ids
FROM order_flow o GROUP BY trade_date
"""

ORDER_TIME_CHECK = f"""
SELECT trade_date, seq, order_id, ts_created,
       CASE WHEN ts_created IS NULL THEN 'NULL_TIME'
            WHEN CAST(ts_created AS DATE) <> trade_date THEN 'OTHER_DATE'
            WHEN hour(ts_created) * 60 + minute(ts_created) < 570 THEN 'PRE_OPEN'
            WHEN hour(ts_created) * 60 + minute(ts_created) >= 960 THEN 'AFTER_CLOSE'
            ELSE 'IN_SESSION' END AS time_status
FROM ({_ORDERS_ONCE})
"""

EXECUTION_SLIPPAGE = f"""
SELECT e.trade_date, e.seq, e.symbol, e.side, e.px_exec, p.mid, e.px_exec / p.mid - CAST(1.0 AS DOUBLE) AS rel_diff
FROM ({_EXEC_ONCE}) e LEFT JOIN ({_PRICES}) p ON p.trade_date = e.trade_date AND p.symbol = e.symbol
"""

RECONCILE_EXECUTIONS = f"""
WITH a AS (SELECT order_id, count(*) AS n, sum(qty_exec) AS q FROM ({_ENGINE_TRADES})
           WHERE order_id IS NOT NULL GROUP BY ALL),
b AS (SELECT order_id, count(*) AS n, sum(qty_exec) AS q FROM ({_EXEC_ONCE})
      WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.order_id, b.order_id) AS order_id, coalesce(a.n, 0) AS engine_fills,
       coalesce(b.n, 0) AS reported_fills, coalesce(a.q, 0) AS engine_qty, coalesce(b.q, 0) AS reported_qty,
       CASE WHEN b.order_id IS NULL THEN 'ENGINE_ONLY' WHEN a.order_id IS NULL THEN 'REPORTED_ONLY'
            WHEN a.q <> b.q THEN 'QTY_BREAK' ELSE 'MATCHED' END AS status
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
"""

ATTACH_SEGMENTS = """
SELECT a.client_id, a.segment, s.mean_orders_per_day AS orders_per_day, s.size_mu, s.size_sigma
FROM (SELECT DISTINCT ON (client_id) * FROM accounts) a LEFT JOIN segment_params s ON s.segment = a.segment
"""

CLIENT_ACTIVITY = f"""
WITH c AS (SELECT trade_date, client_id, count(*) AS orders FROM ({_ORDERS_ONCE}) GROUP BY ALL)
SELECT c.trade_date, c.client_id, c.orders, s.segment, s.orders_per_day
FROM c LEFT JOIN ({ATTACH_SEGMENTS}) s ON s.client_id = c.client_id
"""

CALIBRATE_SEGMENTS = f"""
WITH a AS (SELECT DISTINCT ON (client_id) client_id, segment FROM accounts),
d AS (SELECT count(DISTINCT trade_date) AS days FROM order_flow),
o AS (SELECT a.segment, count(*) AS orders,
             avg(CASE WHEN o.qty > 0 THEN ln(o.qty) END) AS size_mu,
             stddev_pop(CASE WHEN o.qty > 0 THEN ln(o.qty) END) AS size_sigma
      FROM ({_ORDERS_ONCE}) o JOIN a ON a.client_id = o.client_id GROUP BY ALL),
c AS (SELECT segment, count(*) AS clients FROM a GROUP BY ALL)
SELECT c.segment, c.clients, coalesce(o.orders, 0) AS orders,
       coalesce(o.orders, 0) / (c.clients * d.days) AS orders_per_day, o.size_mu, o.size_sigma
FROM c CROSS JOIN d LEFT JOIN o ON o.segment IS NOT DISTINCT FROM c.segment
"""

FILL_RATE_BY_SEGMENT = f"""
WITH a AS (SELECT DISTINCT ON (client_id) client_id, segment FROM accounts)
SELECT l.trade_date, a.segment, count(*) AS orders,
       count(*) FILTER (WHERE l.status IN ('FILLED_MARKET', 'FILLED_LIMIT')) AS filled,
       count(*) FILTER (WHERE l.status IN ('FILLED_MARKET', 'FILLED_LIMIT')) / count(*) AS fill_rate
FROM ({_LABELLED}) l LEFT JOIN a ON a.client_id = l.client_id GROUP BY ALL
"""

COMPOUND_RETURNS = """
WITH d AS (SELECT DISTINCT * FROM quote_ticks),
t AS (SELECT trade_date, symbol, ts, sum(coalesce(log_return, CAST(0.0 AS DOUBLE))) AS ret FROM d GROUP BY ALL),
c AS (SELECT *, CASE WHEN ts = min(ts) OVER (PARTITION BY trade_date, symbol) THEN CAST(0.0 AS DOUBLE) ELSE ret END AS r
      FROM t)
SELECT trade_date, symbol, ts,
       CAST(100.0 AS DOUBLE) * exp(sum(r) OVER (PARTITION BY trade_date, symbol ORDER BY ts
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price
FROM c
"""

QUOTES_WIDE = """
SELECT trade_date, ts,
       max(mid) FILTER (WHERE symbol = 'BDC7' AND mid IS NOT NULL) AS BDC7,
       max(mid) FILTER (WHERE symbol = 'BFR3' AND mid IS NOT NULL) AS BFR3,
       max(mid) FILTER (WHERE symbol = 'BGN2' AND mid IS NOT NULL) AS BGN2
FROM quote_ticks WHERE symbol IN ('BDC7', 'BFR3', 'BGN2') GROUP BY trade_date, ts
"""

QUOTES_LONG = f"""
SELECT trade_date, ts, symbol, mid FROM (
    UNPIVOT ({QUOTES_WIDE}) ON BDC7, BFR3, BGN2 INTO NAME symbol VALUE mid
) WHERE mid IS NOT NULL
"""

SESSION_GRID = """
SELECT q.trade_date, q.symbol, CAST(m.minute AS INTEGER) AS minute,
       CAST(q.trade_date AS TIMESTAMP) + to_minutes(CAST(570 + m.minute AS BIGINT)) AS ts
FROM (SELECT DISTINCT trade_date, symbol FROM quote_ticks) q
CROSS JOIN (SELECT range AS minute FROM range(390)) m
"""

MISSING_BARS = f"""
WITH g AS ({SESSION_GRID}),
q AS (SELECT DISTINCT trade_date, symbol, ts FROM quote_ticks WHERE mid IS NOT NULL)
SELECT g.trade_date, g.symbol, count(q.ts) AS bars_quoted, 390 - count(q.ts) AS bars_missing,
       min(g.ts) FILTER (WHERE q.ts IS NULL) AS first_missing
FROM g LEFT JOIN q ON q.trade_date = g.trade_date AND q.symbol = g.symbol AND q.ts = g.ts
GROUP BY ALL
"""

REALISED_VOLATILITY = """
WITH d AS (SELECT DISTINCT * FROM quote_ticks),
f AS (SELECT trade_date, symbol, min(ts) AS first_ts FROM d GROUP BY ALL),
u AS (SELECT d.* FROM d JOIN f USING (trade_date, symbol)
      WHERE d.ts > f.first_ts AND d.log_return IS NOT NULL AND NOT isnan(d.log_return))
SELECT f.trade_date, f.symbol, count(u.log_return) AS n,
       CASE WHEN count(u.log_return) >= 2 THEN stddev_samp(u.log_return) * sqrt(252 * 390) END AS vol
FROM f LEFT JOIN u USING (trade_date, symbol) GROUP BY ALL
"""

QUOTE_QUALITY = f"""
WITH r AS (SELECT trade_date, symbol, ts, mid, log_return, count(*) AS c,
                  count(*) FILTER (WHERE isnan(mid)) AS nans
           FROM quote_ticks GROUP BY trade_date, symbol, ts, mid, log_return),
t AS (SELECT trade_date, symbol, ts, sum(c) AS rows, count(*) AS distinct_rows,
             count(DISTINCT mid) AS mids,
             sum(CASE WHEN mid IS NULL THEN c ELSE 0 END) AS null_mids,
             sum(nans) AS nan_mids
      FROM r GROUP BY ALL)
SELECT trade_date, symbol, sum(rows) AS rows, sum(rows) - sum(distinct_rows) AS exact_repeats,
       count(*) FILTER (WHERE mids >= 2) AS conflicting_ts, sum(null_mids) AS null_mids, sum(nan_mids) AS nan_mids,
       sum(CASE WHEN {_SESSION_MINUTE} < 570 OR {_SESSION_MINUTE} >= 960 THEN rows ELSE 0 END) AS outside_session
FROM t GROUP BY ALL
"""

SESSION_TIMESTAMPS = f"""
SELECT ticket_id, trade_date,
       CASE WHEN status = 'OK' THEN CAST(trade_date AS TIMESTAMP) + to_minutes(CAST(570 + minute_offset AS BIGINT)) END AS ts,
       status
FROM ({_BLOTTER_STATUS})
"""

LIMIT_FROM_OFFSET = _LIMITS

BLOTTER_ORDERS = f"""
WITH s AS ({SESSION_TIMESTAMPS}),
j AS (SELECT b.ticket_id, s.trade_date, s.ts AS ts_created, b.client_id, b.desk_id, b.symbol,
             l.side, l.order_type, b.qty, l.limit_px
      FROM blotter_lines b JOIN s USING (ticket_id) JOIN ({_LIMITS}) l USING (ticket_id)
      WHERE s.status = 'OK'),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY ts_created, ticket_id) AS seq FROM j)
SELECT ticket_id, trade_date, seq, {_uuid(42, 'blotter', 'trade_date', 'seq')} AS order_id, client_id, desk_id,
       symbol, side, order_type, qty, limit_px, CAST(NULL AS DOUBLE) AS slippage, ts_created
FROM r
"""

STREAM_FILLS = _ENGINE_TRADES

STREAM_ORDER_STATUS = ORDER_STATUS_COUNTS

STREAM_PNL = PNL_SNAPSHOT

STREAM_POSITIONS = f"""
SELECT p.trade_date, p.desk_id, p.symbol, p.shares, p.cost_basis, p.realised_pnl, k.last_seq, k.skipped
FROM ({DAILY_POSITIONS}) p
JOIN (SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, symbol, max(seq) AS last_seq,
             count(*) - count(DISTINCT seq) AS skipped
      FROM executions GROUP BY ALL) k
  ON k.trade_date = p.trade_date AND k.desk_id = p.desk_id AND k.symbol = p.symbol
"""
