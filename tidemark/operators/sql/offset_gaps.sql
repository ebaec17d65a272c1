-- Missing offset runs inside each partition of the three feeds.
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM inventory_feed
    UNION ALL SELECT topic, "partition", "offset" FROM alarm_feed
    UNION ALL SELECT topic, "partition", "offset" FROM metric_feed)
), n AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM d
)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
