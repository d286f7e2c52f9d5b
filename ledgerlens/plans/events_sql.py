"""DuckDB SQL for what the reports on events return."""

LAST_CLICK_BEFORE_ERROR = """
WITH errors AS (SELECT row_number() OVER () AS n, * FROM events WHERE event_type = 'error'),
clicks AS (SELECT * FROM events WHERE event_type = 'click'),
found AS (
  SELECT n, max({'ts': c.ts, 'id': c.event_id}) AS click FROM errors e JOIN clicks c ON c.user_id = e.user_id AND c.ts < e.ts GROUP BY n)
SELECT event_id, user_id, ts, click.id AS click_id, click.ts AS click_ts FROM errors LEFT JOIN found USING (n)
"""

SESSIONS_OF_SIX_HOURS = """
WITH known AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 6 HOUR AS new FROM known),
numbered AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
  count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
"""

PASSES_FROM_SIGNUP_TO_PURCHASE = """
WITH RECURSIVE known AS (
  SELECT DISTINCT user_id, ts, list_position(['signup', 'view', 'click', 'purchase'], event_type) - 1 AS step FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('signup', 'view', 'click', 'purchase')),
reached AS (
  SELECT user_id, 0 AS n, min(ts) AS ts FROM known WHERE step = 0 GROUP BY user_id
  UNION ALL
  SELECT r.user_id, r.n + 1, min(k.ts) FROM reached r JOIN known k ON k.user_id = r.user_id AND k.ts > r.ts AND k.step = (r.n + 1) % 4 GROUP BY r.user_id, r.n)
SELECT user_id, (n // 4 + 1)::BIGINT AS pass, max(ts) FILTER (WHERE n % 4 = 0) AS signup_at, max(ts) FILTER (WHERE n % 4 = 1) AS view_at,
  max(ts) FILTER (WHERE n % 4 = 2) AS click_at, max(ts) FILTER (WHERE n % 4 = 3) AS purchase_at
FROM reached GROUP BY user_id, n // 4
"""
