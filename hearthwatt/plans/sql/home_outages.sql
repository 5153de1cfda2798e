WITH messages(home_id, t, received_at) AS (
    SELECT home_id, "timestamp", received_at FROM air_quality
    UNION ALL SELECT home_id, "timestamp", received_at FROM buttons
    UNION ALL SELECT home_id, "timestamp", received_at FROM contact_sensors
    UNION ALL SELECT home_id, "timestamp", received_at FROM electricity
    UNION ALL SELECT home_id, "timestamp", received_at FROM iot_device_uptime
    UNION ALL SELECT home_id, "timestamp", received_at FROM motion_sensor
    UNION ALL SELECT home_id, "timestamp", received_at FROM presence
    UNION ALL SELECT home_id, "timestamp", received_at FROM smart_bulbs
    UNION ALL SELECT home_id, "timestamp", received_at FROM temperature_and_humidity
), outages AS (
    SELECT home_id, received_at AS last_heard_at,
           lead(received_at) OVER (PARTITION BY home_id ORDER BY received_at) AS back_at,
           coalesce(back_at, max(received_at) OVER ()) AS until
    FROM messages
    WHERE home_id IS NOT NULL AND received_at IS NOT NULL
    QUALIFY until > last_heard_at + INTERVAL 30 MINUTE
)
SELECT o.home_id, last_heard_at, back_at,
       (epoch_us(until) - epoch_us(last_heard_at)) / 1e6 AS offline_s,
       count(m.t) AS buffered
FROM outages o
LEFT JOIN (SELECT * FROM messages WHERE received_at > t + INTERVAL 1 MINUTE) m
       ON m.home_id = o.home_id AND m.t >= last_heard_at AND m.t < until
GROUP BY 1, 2, 3, 4
