-- Per partition: records, offset and time range, tail mark and records from it on.
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", ts FROM (
    SELECT topic, "partition", "offset", ts FROM inventory_feed
    UNION ALL SELECT topic, "partition", "offset", ts FROM alarm_feed
    UNION ALL SELECT topic, "partition", "offset", ts FROM metric_feed)
)
SELECT d.topic, d."partition", count(*) AS records,
       min(d."offset") AS min_offset, max(d."offset") AS max_offset,
       min(d.ts) AS min_ts, max(d.ts) AS max_ts, any_value(m.start_offset) AS start_offset,
       count(*) FILTER (WHERE m.start_offset IS NULL OR d."offset" >= m.start_offset) AS after_mark
FROM d LEFT JOIN tail_marks m ON m.topic = d.topic AND m."partition" = d."partition"
GROUP BY d.topic, d."partition"
