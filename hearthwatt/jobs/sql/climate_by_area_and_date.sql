WITH measured(measure, t, area, v) AS (
    SELECT 'temperature', "timestamp", area, temperature FROM temperature_and_humidity
    UNION ALL SELECT 'humidity', "timestamp", area, humidity FROM temperature_and_humidity
    UNION ALL SELECT 'co2', "timestamp", area, co2 FROM air_quality
    UNION ALL SELECT 'pm25', "timestamp", area, pm25 FROM air_quality
    UNION ALL SELECT 'illuminance', "timestamp", area, illuminance FROM motion_sensor
)
SELECT measure, t::DATE AS "timestamp", area,
       min(v) AS "min",
       avg(v) AS "mean",
       coalesce(max(v) FILTER (NOT isnan(v)), max(v)) AS "max",
       list_sort(list(v))[round((count(v) - 1) * 0.95)::BIGINT + 1] AS p95,
       list_sort(list(v))[round((count(v) - 1) * 0.5)::BIGINT + 1] AS p50,
       list_sort(list(v))[round((count(v) - 1) * 0.05)::BIGINT + 1] AS p05
FROM measured
GROUP BY 1, 2, 3
