WITH readings AS (
    SELECT home_id, device_id, "timestamp" AS t, max(power) AS power
    FROM electricity
    WHERE home_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" >= '2020-01-01'
      AND isfinite(power) AND power <> 6553.5
    GROUP BY 1, 2, 3
), held AS (
    SELECT *,
           least(lead(t) OVER (PARTITION BY home_id, device_id ORDER BY t),
                 t + INTERVAL 15 MINUTE) AS e,
           time_bucket(INTERVAL 15 MINUTE, t) AS q, q + INTERVAL 15 MINUTE AS next_q
    FROM readings
), pieces(home_id, q, power, micros) AS (
    SELECT home_id, q, power, epoch_us(least(e, next_q)) - epoch_us(t) FROM held
    UNION ALL
    SELECT home_id, next_q, power, epoch_us(e) - epoch_us(next_q) FROM held WHERE e > next_q
), quarters AS (
    SELECT home_id, q,
           sum(greatest(power, 0) * micros) / 3.6e12 AS consumed,
           sum(greatest(0 - power, 0) * micros) / 3.6e12 AS produced
    FROM pieces
    GROUP BY 1, 2
)
SELECT home_id, q::DATE AS "day",
       sum(consumed) AS consumed_kwh,
       sum(produced) AS produced_kwh,
       sum(greatest(consumed - produced, 0)) AS imported_kwh,
       sum(greatest(produced - consumed, 0)) AS exported_kwh,
       sum(least(consumed, produced)) / nullif(sum(consumed), 0) AS self_sufficiency
FROM quarters
GROUP BY 1, 2
