-- Records older than the greatest ts at lower offsets of their partition.
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", ts FROM (
    SELECT topic, "partition", "offset", ts FROM inventory_feed
    UNION ALL SELECT topic, "partition", "offset", ts FROM alarm_feed
    UNION ALL SELECT topic, "partition", "offset", ts FROM metric_feed)
), h AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM d
)
SELECT topic, "partition", "offset", ts, epoch_us(high) - epoch_us(ts) AS lateness_us
FROM h WHERE ts < high
