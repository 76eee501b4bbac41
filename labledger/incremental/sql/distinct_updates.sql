-- Each update once, with its cleaned status.
WITH order_dump AS (SELECT DISTINCT * FROM order_updates)
SELECT u.*, status_clean FROM order_dump u LEFT JOIN $clean_status USING (accession_status)
