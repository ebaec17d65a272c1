-- The whole inventory feed, each landed record once (copies are identical rows).
SELECT DISTINCT topic, "partition", "offset", ts, msg_key, value FROM inventory_feed
