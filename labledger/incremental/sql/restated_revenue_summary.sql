SELECT *, (restated_total - original_total)::DECIMAL(28, 2) AS difference
FROM (UNPIVOT $revenue_summary ON COLUMNS(*) INTO NAME measure VALUE original_total)
JOIN (UNPIVOT $stream_revenue_summary ON COLUMNS(*) INTO NAME measure VALUE restated_total)
    USING (measure)
