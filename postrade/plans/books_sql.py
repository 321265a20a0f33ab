"""Reference SQL, as in ``reference_sql``, for jobs over several dates, the bar-by-bar
replay and what-if runs."""

from __future__ import annotations

from postrade.plans.reference_sql import (
    _EXEC_ONCE,
    _LABELLED,
    _MARKS_ONCE,
    _NORMALIZED,
    _ledger_steps,
    _pnl,
    CALIBRATE_SEGMENTS,
    POSITION_HISTORY,
    TRADE_CASH_FLOW,
)

# A mid that is neither null nor NaN. DuckDB's isnan may miss a NaN read from Parquet.
_NUMBER = "CAST(mid AS VARCHAR) <> 'nan'"

PRICE_BARS = f"""
WITH q AS (SELECT trade_date, symbol, ts, max(mid) AS mid FROM quote_ticks
           WHERE {_NUMBER} GROUP BY ALL),
days AS (SELECT trade_date, symbol, min(ts) AS first_ts, arg_min(mid, ts) AS first_mid FROM q GROUP BY ALL),
bars AS (SELECT *, CAST(trade_date AS TIMESTAMP) + to_minutes(570 + m) AS ts FROM days, range(390) r(m))
SELECT b.trade_date, b.symbol, b.ts, coalesce(q.mid, b.first_mid) AS mid, coalesce(q.ts, b.first_ts) AS quoted_at
FROM bars b ASOF LEFT JOIN q ON q.trade_date = b.trade_date AND q.symbol = b.symbol AND q.ts <= b.ts
"""

# All trades as one long day whose seq runs over all dates; the real date takes the id's place.
_ONE_RUN = f"""
SELECT DATE '2000-01-01' AS trade_date, row_number() OVER (ORDER BY trade_date, seq) AS seq,
       CAST(trade_date AS VARCHAR) AS trade_id, desk_id, symbol, side, qty_exec, px_exec, ts_exec
FROM ({_EXEC_ONCE})
"""

# Open positions of every desk at each close from its first date on, with the latest mark.
_HELD = f"""
WITH days AS (SELECT DISTINCT trade_date FROM executions),
changes AS (SELECT CAST(trade_id AS DATE) AS trade_date, desk_id, symbol, arg_max(s, i) AS shares, arg_max(b, i) AS basis
            FROM ({_ledger_steps(_ONE_RUN)}) GROUP BY ALL),
keys AS (SELECT DISTINCT desk_id, symbol FROM changes),
held AS (SELECT d.trade_date, k.desk_id, k.symbol, c.shares, c.basis
         FROM (SELECT * FROM days, keys) k JOIN days d ON d.trade_date = k.trade_date
         ASOF JOIN changes c ON c.desk_id = k.desk_id AND c.symbol = k.symbol AND c.trade_date <= k.trade_date),
marks AS (SELECT * FROM ({_MARKS_ONCE}) WHERE {_NUMBER})
SELECT h.*, m.mid AS mark
FROM held h ASOF LEFT JOIN marks m ON m.symbol = h.symbol AND m.trade_date <= h.trade_date
"""

CARRIED_BOOKS = f"""
WITH flows AS (SELECT trade_date, desk_id, sum(flow) AS flow FROM ({TRADE_CASH_FLOW}) GROUP BY ALL),
spine AS (SELECT d.trade_date, f.desk_id, sum(f.flow) AS cash
          FROM (SELECT DISTINCT trade_date FROM executions) d JOIN flows f ON f.trade_date <= d.trade_date GROUP BY ALL),
worth AS (SELECT trade_date, desk_id, count(*) AS n, sum(shares * coalesce(mark, basis)) AS market_value
          FROM ({_HELD}) WHERE shares <> 0 GROUP BY ALL),
net AS (SELECT s.*, coalesce(w.n, 0) AS open_positions, coalesce(w.market_value, 0) AS market_value,
               s.cash + coalesce(w.market_value, 0) AS net_pnl
        FROM spine s LEFT JOIN worth w ON w.trade_date = s.trade_date AND w.desk_id = s.desk_id)
SELECT *, net_pnl - coalesce(lag(net_pnl) OVER (PARTITION BY desk_id ORDER BY trade_date), 0) AS day_pnl FROM net
"""

VALUE_AT_RISK = f"""
WITH days AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prior
              FROM (SELECT DISTINCT trade_date FROM executions)),
marks AS (SELECT * FROM ({_MARKS_ONCE}) WHERE {_NUMBER}),
filled AS (SELECT d.trade_date, s.symbol, m.mid
           FROM (SELECT d.trade_date, s.symbol FROM days d, (SELECT DISTINCT symbol FROM marks) s) d
           JOIN (SELECT DISTINCT symbol FROM marks) s ON s.symbol = d.symbol
           ASOF JOIN marks m ON m.symbol = d.symbol AND m.trade_date <= d.trade_date),
moves AS (SELECT d.trade_date AS scenario, f.symbol, f.mid / p.mid - 1 AS move
          FROM days d JOIN filled f ON f.trade_date = d.trade_date
          JOIN filled p ON p.trade_date = d.prior AND p.symbol = f.symbol WHERE p.mid <> 0),
books AS (SELECT DISTINCT d.trade_date, coalesce(e.desk_id, 'US_AGENCY') AS desk_id
          FROM days d JOIN executions e ON e.trade_date <= d.trade_date),
losses AS (SELECT h.trade_date, h.desk_id, m.scenario, -sum(h.shares * h.mark * m.move) AS loss
           FROM ({_HELD}) h JOIN moves m ON m.symbol = h.symbol AND m.scenario <= h.trade_date
           WHERE h.shares <> 0 AND h.mark IS NOT NULL GROUP BY ALL),
ranked AS (SELECT b.trade_date, b.desk_id, d.trade_date AS scenario, coalesce(l.loss, 0) AS loss,
                  row_number() OVER (PARTITION BY b.trade_date, b.desk_id ORDER BY coalesce(l.loss, 0) DESC, d.trade_date) AS place,
                  count(*) OVER (PARTITION BY b.trade_date, b.desk_id) AS n
           FROM books b JOIN days d ON d.prior IS NOT NULL AND d.trade_date <= b.trade_date
           LEFT JOIN losses l ON l.trade_date = b.trade_date AND l.desk_id = b.desk_id AND l.scenario = d.trade_date)
SELECT b.trade_date, b.desk_id, count(r.n) AS scenarios, max(r.loss) FILTER (r.place = 1) AS worst_loss,
       max(r.scenario) FILTER (r.place = 1) AS worst_date, max(r.loss) FILTER (r.place = ceil(r.n / 10)) AS var_90
FROM books b LEFT JOIN ranked r ON r.trade_date = b.trade_date AND r.desk_id = b.desk_id GROUP BY ALL
"""

CLIENT_STATEMENTS = f"""
WITH owners AS (SELECT order_id, min(client_id) AS client_id FROM order_flow GROUP BY ALL),
days AS (SELECT o.client_id, e.trade_date, e.symbol,
                sum(CASE WHEN e.side = 'BUY' THEN e.qty_exec ELSE 0 END) AS bought,
                sum(CASE WHEN e.side = 'BUY' THEN 0 ELSE e.qty_exec END) AS sold, sum(e.fee) AS fees, sum(f.flow) AS cash
         FROM ({_EXEC_ONCE}) e JOIN ({TRADE_CASH_FLOW}) f ON f.trade_date = e.trade_date AND f.seq = e.seq
         LEFT JOIN owners o ON o.order_id = e.order_id GROUP BY ALL),
held AS (SELECT *, sum(bought - sold) OVER (PARTITION BY client_id, symbol ORDER BY trade_date) AS holding FROM days)
SELECT h.*, h.holding * m.mid AS value
FROM held h LEFT JOIN ({_MARKS_ONCE}) m ON m.trade_date = h.trade_date AND m.symbol = h.symbol
"""

INFER_SEGMENTS = f"""
WITH orders AS (SELECT DISTINCT ON (trade_date, seq) * FROM order_flow),
d AS (SELECT count(DISTINCT trade_date) AS days FROM order_flow),
given AS (SELECT DISTINCT ON (client_id) client_id, segment FROM accounts),
clients AS (SELECT client_id FROM accounts UNION SELECT client_id FROM orders WHERE client_id IS NOT NULL),
s AS (SELECT * FROM ({CALIBRATE_SEGMENTS}) WHERE segment IN (SELECT segment FROM segment_params) AND orders_per_day > 0 AND size_sigma > 0),
sizes AS (SELECT o.client_id, s.segment, sum(ln(s.size_sigma) + (ln(o.qty) - s.size_mu) ** 2 / (2 * s.size_sigma ** 2)) AS misfit
          FROM orders o, s WHERE o.qty > 0 GROUP BY ALL),
n AS (SELECT client_id, count(*) AS orders FROM orders GROUP BY ALL),
scores AS (SELECT c.client_id, s.segment, coalesce(n.orders, 0) AS orders,
                  ln(s.clients) + coalesce(n.orders, 0) * ln(s.orders_per_day) - s.orders_per_day * d.days - coalesce(z.misfit, 0) AS score
           FROM clients c CROSS JOIN s CROSS JOIN d LEFT JOIN n ON n.client_id = c.client_id
           LEFT JOIN sizes z ON z.client_id = c.client_id AND z.segment = s.segment),
best AS (SELECT client_id, orders, max(score) AS top FROM scores GROUP BY ALL)
SELECT b.client_id, g.segment AS given, b.orders, min(s.segment) FILTER (s.score = b.top) AS inferred, 1 / sum(exp(s.score - b.top)) AS probability
FROM best b JOIN scores s ON s.client_id = b.client_id LEFT JOIN given g ON g.client_id = b.client_id GROUP BY ALL
"""

REPLAY_ORDERS = f"""
WITH bars AS ({PRICE_BARS}),
o AS (SELECT *, order_type = 'MKT' OR (order_type = 'LMT' AND limit_px IS NULL) AS at_market FROM ({_NORMALIZED})),
fills AS (SELECT o.trade_date, o.seq, min(b.ts) AS ts, arg_min(b.mid, b.ts) AS mid
          FROM o JOIN bars b ON b.trade_date = o.trade_date AND b.symbol = o.symbol
               AND (o.ts_created IS NULL OR b.ts >= date_trunc('minute', o.ts_created))
          WHERE o.at_market OR (o.order_type = 'LMT' AND CAST(o.limit_px AS VARCHAR) <> 'nan'
                AND ((o.side = 'BUY' AND b.mid <= o.limit_px) OR (o.side = 'SELL' AND b.mid >= o.limit_px)))
          GROUP BY ALL),
s AS (SELECT o.*, f.ts, f.mid,
             CASE WHEN NOT EXISTS (SELECT 1 FROM bars b WHERE b.trade_date = o.trade_date AND b.symbol = o.symbol) THEN 'NO_PRICE'
                  WHEN NOT o.at_market AND o.order_type <> 'LMT' THEN 'BAD_TYPE'
                  WHEN NOT o.at_market AND o.side NOT IN ('BUY', 'SELL') THEN 'BAD_SIDE'
                  WHEN f.ts IS NULL THEN 'EXPIRED' ELSE 'FILLED' END AS status
      FROM o LEFT JOIN fills f ON f.trade_date = o.trade_date AND f.seq = o.seq)
SELECT trade_date, seq, order_id, status,
       CASE WHEN status = 'FILLED' THEN mid * CASE WHEN at_market THEN 1 + coalesce(slippage, 0) ELSE 1 END END AS px_exec,
       CASE WHEN status = 'FILLED' THEN greatest(qty * CAST(0.0025 AS DOUBLE), CAST(1.0 AS DOUBLE)) END AS fee,
       CASE WHEN status = 'FILLED' THEN greatest(ts, ts_created) END AS ts_exec
FROM s
"""


def _scenario(name: str, slippage: str, fee: str) -> str:
    trades = f"""
SELECT trade_date, seq, 'x' AS trade_id, order_id, desk_id, symbol, side, qty AS qty_exec,
       CASE WHEN status = 'FILLED_MARKET' THEN mid * (1 + {slippage}) ELSE mid END AS px_exec,
       CAST({fee} AS DOUBLE) AS fee, ts_created AS ts_exec
FROM ({_LABELLED}) WHERE status IN ('FILLED_MARKET', 'FILLED_LIMIT')
"""
    return f"""
SELECT '{name}' AS scenario, p.trade_date, p.desk_id, t.trades, t.fees, p.net_pnl
FROM ({_pnl(trades, _MARKS_ONCE)}) p
JOIN (SELECT trade_date, coalesce(desk_id, 'US_AGENCY') AS desk_id, count(*) AS trades, sum(fee) AS fees FROM ({trades}) GROUP BY ALL) t
  ON t.trade_date = p.trade_date AND t.desk_id = p.desk_id
"""


_OWN = "coalesce(slippage, 0)"
_USUAL = "greatest(qty * CAST(0.0025 AS DOUBLE), 1)"

COST_SCENARIOS = " UNION ALL ".join(
    [
        _scenario("base", _OWN, _USUAL),
        _scenario("adverse", f"abs({_OWN}) * CASE WHEN side = 'BUY' THEN 1 ELSE -1 END", _USUAL),
        _scenario("tiered", _OWN, "greatest(CAST(0.0025 AS DOUBLE) * least(qty, 1000) + CAST(0.001 AS DOUBLE) * greatest(qty - 1000, 0), 1)"),
    ]
)

# Every trade meets every symbol that its desk trades that day.
DESK_DRAWDOWN_AS_OF = f"""
WITH h AS (SELECT * FROM ({POSITION_HISTORY})),
q AS (SELECT symbol, ts, max(mid) AS mid FROM quote_ticks WHERE {_NUMBER} GROUP BY ALL),
t AS (SELECT f.trade_date, f.seq, f.desk_id, sum(f.flow) OVER w AS cash, max(e.ts_exec) OVER w AS moment
      FROM ({TRADE_CASH_FLOW}) f JOIN ({_EXEC_ONCE}) e ON e.trade_date = f.trade_date AND e.seq = f.seq
      WINDOW w AS (PARTITION BY f.trade_date, f.desk_id ORDER BY f.seq)),
grid AS (SELECT t.*, s.symbol FROM t JOIN (SELECT DISTINCT trade_date, desk_id, symbol FROM h) s USING (trade_date, desk_id)),
held AS (SELECT g.*, h.shares, h.cost_basis FROM grid g ASOF JOIN h
         ON h.trade_date = g.trade_date AND h.desk_id = g.desk_id AND h.symbol = g.symbol AND h.seq <= g.seq),
priced AS (SELECT held.*, q.mid FROM held ASOF LEFT JOIN q ON q.symbol = held.symbol AND q.ts <= held.moment),
net AS (SELECT trade_date, desk_id, seq, any_value(cash) + sum(shares * coalesce(mid, cost_basis)) AS net FROM priced GROUP BY ALL),
peaks AS (SELECT *, greatest(0, max(net) OVER (PARTITION BY trade_date, desk_id ORDER BY seq)) AS peak FROM net)
SELECT trade_date, desk_id, min(net) AS low_net_pnl, arg_max(net, seq) AS close_net_pnl, max(peak - net) AS max_drawdown
FROM peaks GROUP BY ALL
"""

# Trades on the line of share numbers; matched where a purchase and a sale overlap.
TAX_LOTS = f"""
WITH t AS (SELECT coalesce(desk_id, 'US_AGENCY') AS desk_id, symbol, trade_date, seq, px_exec,
                  CASE WHEN side = 'BUY' THEN qty_exec ELSE -qty_exec END AS q FROM ({_EXEC_ONCE})),
l AS (SELECT *, q > 0 AS bought, abs(q) AS n,
             sum(abs(q)) OVER (PARTITION BY desk_id, symbol, q > 0 ORDER BY trade_date, seq) AS upto FROM t WHERE q <> 0),
pairs AS (SELECT b.desk_id, b.symbol, b.trade_date AS bd, b.seq AS bs, s.trade_date AS sd, s.seq AS ss,
                 least(b.upto, s.upto) - greatest(b.upto - b.n, s.upto - s.n) AS shares, s.px_exec - b.px_exec AS up
          FROM l b JOIN l s ON s.desk_id = b.desk_id AND s.symbol = b.symbol AND b.bought AND NOT s.bought
               AND s.upto - s.n < b.upto AND b.upto - b.n < s.upto),
totals AS (SELECT desk_id, symbol, coalesce(sum(n) FILTER (bought), 0) AS buys, coalesce(sum(n) FILTER (NOT bought), 0) AS sales
           FROM l GROUP BY ALL)
SELECT desk_id, symbol, CASE WHEN (bd, bs) < (sd, ss) THEN bd ELSE sd END AS open_date, CASE WHEN (bd, bs) < (sd, ss) THEN bs ELSE ss END AS open_seq,
       CASE WHEN (bd, bs) < (sd, ss) THEN sd ELSE bd END AS close_date, CASE WHEN (bd, bs) < (sd, ss) THEN ss ELSE bs END AS close_seq,
       CASE WHEN (bd, bs) < (sd, ss) THEN 'LONG' ELSE 'SHORT' END AS side, CAST(shares AS BIGINT) AS shares, shares * up AS gain
FROM pairs
UNION ALL
SELECT l.desk_id, l.symbol, trade_date, seq, NULL, NULL, CASE WHEN bought THEN 'LONG' ELSE 'SHORT' END,
       CAST(least(n, upto - least(buys, sales)) AS BIGINT), NULL
FROM l JOIN totals USING (desk_id, symbol) WHERE upto > least(buys, sales)
"""

IMPLEMENTATION_SHORTFALL = f"""
WITH q AS (SELECT trade_date, symbol, ts, max(mid) AS mid FROM quote_ticks
           WHERE {_NUMBER} GROUP BY ALL),
f AS (SELECT trade_date, symbol, arg_min(mid, ts) AS mid FROM q GROUP BY ALL),
o AS (SELECT DISTINCT ON (order_id) * FROM ({_NORMALIZED}) ORDER BY order_id, trade_date, seq),
a AS (SELECT o.*, coalesce(q.mid, f.mid) AS arrival_mid
      FROM o ASOF LEFT JOIN q ON q.trade_date = o.trade_date AND q.symbol = o.symbol AND q.ts <= o.ts_created
      LEFT JOIN f ON f.trade_date = o.trade_date AND f.symbol = o.symbol),
e AS (SELECT a.order_id, sum(x.qty_exec) AS filled, sum(x.fee) AS fees, sum(x.qty_exec * (x.px_exec - a.arrival_mid)) AS lost
      FROM a JOIN ({_EXEC_ONCE}) x ON x.order_id = a.order_id GROUP BY ALL)
SELECT a.order_id, a.trade_date, a.client_id, a.arrival_mid, CAST(coalesce(e.filled, 0) AS BIGINT) AS filled, coalesce(e.fees, 0) AS fees,
       CASE WHEN a.arrival_mid IS NOT NULL THEN CASE WHEN a.side = 'BUY' THEN 1 ELSE -1 END * coalesce(e.lost, 0) END AS exec_cost,
       CASE WHEN a.side = 'BUY' THEN 1 ELSE -1 END * greatest(a.qty - coalesce(e.filled, 0), 0) * (m.mid - a.arrival_mid) AS missed_cost
FROM a LEFT JOIN e ON e.order_id = a.order_id
LEFT JOIN ({_MARKS_ONCE}) m ON m.trade_date = a.trade_date AND m.symbol = a.symbol
"""

STREAM_ORDER_PROGRESS = f"""
WITH o AS (SELECT DISTINCT ON (order_id) order_id, coalesce(qty, 0) AS ordered FROM order_flow
           WHERE order_id IS NOT NULL ORDER BY order_id, trade_date DESC, seq DESC),
e AS (SELECT order_id, count(*) AS fills, sum(qty_exec) AS executed, max(ts_exec) AS last_exec
      FROM ({_EXEC_ONCE}) WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, ordered, coalesce(fills, 0) AS fills, CAST(coalesce(executed, 0) AS BIGINT) AS executed, last_exec,
       CASE WHEN ordered IS NULL THEN 'NO_ORDER' WHEN fills IS NULL THEN 'UNFILLED' WHEN executed < ordered THEN 'PARTIAL'
            WHEN executed = ordered THEN 'FILLED' ELSE 'OVERFILLED' END AS state
FROM o FULL JOIN e USING (order_id)
"""
