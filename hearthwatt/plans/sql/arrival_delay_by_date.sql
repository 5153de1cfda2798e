WITH arrivals(source_name, happened, arrived) AS (
    SELECT 'electricity', "timestamp", received_at FROM electricity
    UNION ALL
    SELECT 'activity', "TIMESTAMP", SYNCED_AT FROM activity
), delays AS (
    SELECT *, (epoch_us(arrived) - epoch_us(happened)) / 1e6 AS delay FROM arrivals
)
SELECT source_name, arrived::DATE AS received_day,
       count(*) AS row_count,
       count(*) FILTER (happened::DATE < arrived::DATE) AS late_rows,
       list_sort(list(delay))[round((count(delay) - 1) * 0.5)::BIGINT + 1] AS p50_s,
       list_sort(list(delay))[round((count(delay) - 1) * 0.95)::BIGINT + 1] AS p95_s,
       max(delay) AS max_s
FROM delays
WHERE delay IS NOT NULL
GROUP BY 1, 2
