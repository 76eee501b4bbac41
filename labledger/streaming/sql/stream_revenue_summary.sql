WITH updated AS (SELECT * EXCLUDE (update_id) FROM $upsert_order_updates)
SELECT * FROM (WITH order_dump AS (FROM updated) SELECT * FROM $revenue_summary)
