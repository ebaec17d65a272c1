-- Positions landed on more than one row, and whether the copies differ.
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT row(ts, msg_key, value)) > 1 AS conflicting
FROM (SELECT * FROM inventory_feed UNION ALL SELECT * FROM alarm_feed
      UNION ALL SELECT * FROM metric_feed)
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
