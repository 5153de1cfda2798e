SELECT received_at::DATE AS received_day,
       CASE WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN "timestamp" < '2020-01-01' THEN 'unset_clock'
            WHEN "timestamp" > received_at + INTERVAL 1 MINUTE THEN 'clock_ahead'
            WHEN device_id IS NULL OR home_id IS NULL THEN 'no_device'
            WHEN area IS NULL OR replace(area, ' ', '') = '' THEN 'no_area'
            WHEN power IS NULL OR NOT isfinite(power) THEN 'no_power'
            WHEN power = 6553.5 THEN 'overflow'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count
FROM electricity
GROUP BY 1, 2
