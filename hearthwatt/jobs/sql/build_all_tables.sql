WITH d AS (SELECT DISTINCT "timestamp"::DATE, area FROM electricity),
     p AS (SELECT DISTINCT date_trunc('minute', "timestamp") AS m FROM electricity),
     a AS (SELECT DISTINCT date_trunc('minute', "TIMESTAMP") AS m FROM activity),
     counts(table_name, layer, n) AS (
         SELECT 'power_by_area_and_date', 'bronze', count(*) FROM d
         UNION ALL
         SELECT 'power_and_activity_by_minute', 'silver', count(*) FROM p FULL JOIN a USING (m)
     )
SELECT table_name, layer, n AS rows_written, n AS row_count, n > 0 AS passed FROM counts
