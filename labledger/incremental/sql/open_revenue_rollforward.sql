WITH starts AS (
    SELECT order_number, test_ordered, coalesce(sum(amount), 0) AS start_value
    FROM (SELECT DISTINCT * FROM $labelled_dump) JOIN $clean_status USING (accession_status)
    WHERE order_number NOTNULL AND test_ordered NOTNULL AND status_clean IN ('Ordered', 'Collected')
        AND business = 'Service' AND payment_type IN ('B2B', 'B2C', 'Other')
    GROUP BY ALL
), changes AS (
    WITH order_dump AS $line_updates
    SELECT *,
           CASE WHEN status_clean IN ('Ordered', 'Collected') AND business = 'Service'
               AND payment_type IN ('B2B', 'B2C', 'Other') THEN coalesce(amount, 0)
           END AS new_value
    FROM $labelled_dump
), steps AS (
    SELECT changed_at::DATE AS movement_date, new_value,
           if(row_number() OVER line = 1, start_value, lag(new_value) OVER line) AS old_value,
           coalesce(status_clean IN ('Accessioned', 'Reported'), false) AS is_realised
    FROM changes LEFT JOIN starts USING (order_number, test_ordered)
    WINDOW line AS (PARTITION BY order_number, test_ordered ORDER BY changed_at, update_id)
), days AS (
    SELECT movement_date,
           coalesce(sum(new_value) FILTER (old_value ISNULL), 0) AS entered,
           coalesce(sum(new_value - old_value), 0) AS repriced,
           coalesce(sum(old_value) FILTER (new_value ISNULL AND is_realised), 0) AS realised,
           coalesce(sum(old_value) FILTER (new_value ISNULL AND NOT is_realised), 0) AS withdrawn
    FROM steps
    GROUP BY movement_date
), closed AS (
    SELECT *, (SELECT coalesce(sum(start_value), 0) FROM starts)
        + sum(entered + repriced - realised - withdrawn) OVER (ORDER BY movement_date) AS closing
    FROM days
)
SELECT movement_date,
       (closing - entered - repriced + realised + withdrawn)::DECIMAL(28, 2) AS opening_total,
       entered::DECIMAL(28, 2) AS entered_total, repriced::DECIMAL(28, 2) AS repriced_total,
       realised::DECIMAL(28, 2) AS realised_total, withdrawn::DECIMAL(28, 2) AS withdrawn_total,
       closing::DECIMAL(28, 2) AS closing_total
FROM closed
