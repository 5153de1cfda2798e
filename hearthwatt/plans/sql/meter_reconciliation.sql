WITH readings AS (
    SELECT device_id, "timestamp" AS t, energy, power
    FROM electricity
    WHERE device_id IS NOT NULL AND "timestamp" >= '2020-01-01'
      AND isfinite(power) AND power <> 6553.5 AND isfinite(energy) AND energy >= 0
    QUALIFY row_number() OVER (PARTITION BY device_id, t ORDER BY energy DESC, power DESC) = 1
), steps AS (
    SELECT device_id,
           energy < lag(energy) OVER meter / 2 AS restarted,
           (epoch_us(t) - epoch_us(lag(t) OVER meter)) / 1e6 AS seconds,
           energy - lag(energy) OVER meter AS kwh,
           abs(lag(power) OVER meter) AS watts
    FROM readings
    WINDOW meter AS (PARTITION BY device_id ORDER BY t)
)
SELECT device_id,
       count(*) FILTER (restarted) AS restarts,
       coalesce(sum(seconds) FILTER (comparable), 0) / 3600 AS compared_hours,
       coalesce(sum(kwh) FILTER (comparable), 0) AS counter_kwh,
       coalesce(sum(watts * seconds) FILTER (comparable), 0) / 3.6e6 AS integrated_kwh,
       counter_kwh / nullif(integrated_kwh, 0) AS ratio
FROM (SELECT *, seconds <= 900 AND NOT restarted AS comparable FROM steps)
GROUP BY 1
