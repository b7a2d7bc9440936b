SELECT item, max(action_date) AS price_date
FROM price_events
WHERE loc = 29999 AND tran_type IN (0, 2)
GROUP BY item
