WITH reports AS (
    SELECT device_id, "timestamp" AS t, uptime_s, firmware
    FROM iot_device_uptime
    WHERE device_id IS NOT NULL AND uptime_s IS NOT NULL AND "timestamp" >= '2020-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY device_id, "timestamp" ORDER BY uptime_s DESC, firmware DESC NULLS LAST
    ) = 1
), pairs AS (
    SELECT device_id, firmware, lead(uptime_s) OVER device < uptime_s AS rebooted,
           epoch_us(lead(t) OVER device) - epoch_us(t) AS micros
    FROM reports
    WINDOW device AS (PARTITION BY device_id ORDER BY t)
)
SELECT firmware, count(DISTINCT device_id) AS devices, sum(micros) / 8.64e10 AS observed_days,
       count(*) FILTER (rebooted) AS reboots, reboots / observed_days AS reboots_per_day
FROM pairs
WHERE micros IS NOT NULL
GROUP BY 1
