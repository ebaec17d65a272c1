-- Alarm and counter records at or above their partition's tail mark, each once.
SELECT DISTINCT f.topic, f."partition", f."offset", f.ts, f.msg_key, f.value
FROM (SELECT * FROM alarm_feed UNION ALL SELECT * FROM metric_feed) f
LEFT JOIN tail_marks m ON m.topic = f.topic AND m."partition" = f."partition"
WHERE m.start_offset IS NULL OR f."offset" >= m.start_offset
