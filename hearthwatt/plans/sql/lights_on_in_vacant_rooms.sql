WITH radar AS (
    SELECT home_id, area, "timestamp" AS since, bool_or(occupied) AS occupied,
           least(lead("timestamp") OVER (PARTITION BY home_id, area ORDER BY "timestamp"),
                 "timestamp" + INTERVAL 60 MINUTE) AS upto
    FROM presence
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL AND occupied IS NOT NULL
    GROUP BY 1, 2, 3
), bulbs AS (
    SELECT home_id, area, "timestamp" AS since, bool_or(upper(trim(state, ' ')) = 'ON') AS lit,
           least(lead("timestamp") OVER (PARTITION BY home_id, area, device_id ORDER BY "timestamp"),
                 "timestamp" + INTERVAL 4 HOUR) AS upto
    FROM smart_bulbs
    WHERE home_id IS NOT NULL AND area IS NOT NULL AND "timestamp" IS NOT NULL
      AND device_id IS NOT NULL AND translate(trim(state, ' '), 'onf', 'ONF') IN ('ON', 'OFF')
    GROUP BY home_id, area, device_id, "timestamp"
), instants(home_id, area, t) AS (
    SELECT home_id, area, unnest([since, upto, upto::DATE::TIMESTAMP]) FROM bulbs
    UNION
    SELECT home_id, area, unnest([since, upto]) FROM radar
), slices AS (
    SELECT *, epoch_us(lead(t) OVER (PARTITION BY home_id, area ORDER BY t)) - epoch_us(t) AS micros
    FROM instants
)
SELECT s.home_id, s.area, t::DATE AS "day",
       sum(micros) / 1e6 AS lit_s,
       coalesce(sum(micros) FILTER (NOT occupied), 0) / 1e6 AS lit_vacant_s
FROM slices s
LEFT JOIN radar r ON r.home_id = s.home_id AND r.area = s.area AND r.since <= t AND t < r.upto
WHERE EXISTS (
    SELECT 1 FROM bulbs b
    WHERE lit AND b.home_id = s.home_id AND b.area = s.area AND b.since <= t AND t < b.upto
)
GROUP BY 1, 2, 3
