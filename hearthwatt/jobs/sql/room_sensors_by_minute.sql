WITH stacked AS (
    SELECT home_id, area, "timestamp", power FROM electricity
    UNION ALL BY NAME SELECT home_id, area, "timestamp", temperature FROM temperature_and_humidity
    UNION ALL BY NAME SELECT home_id, area, "timestamp", co2 FROM air_quality
    UNION ALL BY NAME SELECT home_id, area, "timestamp", occupancy FROM motion_sensor
)
SELECT home_id, area, date_trunc('minute', "timestamp") AS "minute",
       avg(power) FILTER (isfinite(power)) AS avg_power,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       avg(co2) AS avg_co2,
       bool_or(occupancy) AS motion
FROM stacked
WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
