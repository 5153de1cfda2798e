WITH erased AS (
    SELECT first(HOME_ID ORDER BY n DESC, HOME_ID) AS id
    FROM (SELECT HOME_ID, count(*) AS n FROM activity WHERE HOME_ID IS NOT NULL GROUP BY 1)
), messages(name, home_id, device_id, t, area) AS (
    SELECT 'electricity', home_id, device_id, "timestamp", area FROM electricity
    UNION ALL SELECT 'temperature_and_humidity', home_id, device_id, "timestamp", area FROM temperature_and_humidity
    UNION ALL SELECT 'air_quality', home_id, device_id, "timestamp", area FROM air_quality
    UNION ALL SELECT 'motion_sensor', home_id, device_id, "timestamp", area FROM motion_sensor
    UNION ALL SELECT 'presence', home_id, device_id, "timestamp", area FROM presence
    UNION ALL SELECT 'contact_sensors', home_id, device_id, "timestamp", area FROM contact_sensors
    UNION ALL SELECT 'smart_bulbs', home_id, device_id, "timestamp", area FROM smart_bulbs
    UNION ALL SELECT 'buttons', home_id, device_id, "timestamp", area FROM buttons
    UNION ALL SELECT 'iot_device_uptime', home_id, device_id, "timestamp", area FROM iot_device_uptime
    UNION ALL SELECT 'zigbee_devices', home_id, device_id, "timestamp", area FROM zigbee_devices
), judged AS (
    SELECT name, t, area,
           coalesce(home_id = id,
                    device_id IN (SELECT device_id FROM messages, erased WHERE home_id = id),
                    false) AS goes
    FROM messages, erased
    UNION ALL
    SELECT 'activity', "TIMESTAMP", NULL,
           coalesce(HOME_ID = id,
                    USER_ID IN (SELECT USER_ID FROM activity, erased WHERE HOME_ID = id)
                    OR DEVICE_ID IN (SELECT DEVICE_ID FROM activity, erased WHERE HOME_ID = id),
                    false)
    FROM activity, erased
), stored(table_name, goes) AS (
    SELECT name, goes FROM judged
    UNION ALL
    SELECT 'power_by_area_and_date', bool_and(goes)
    FROM judged WHERE name = 'electricity' GROUP BY t::DATE, area
    UNION ALL
    SELECT 'power_and_activity_by_minute', bool_and(goes)
    FROM judged WHERE name IN ('electricity', 'activity')
    GROUP BY date_trunc('minute', t), if(t IS NULL, name, '')
), names(table_name) AS (
    SELECT unnest(['electricity', 'temperature_and_humidity', 'air_quality', 'motion_sensor',
                   'presence', 'contact_sensors', 'smart_bulbs', 'buttons', 'iot_device_uptime',
                   'zigbee_devices', 'activity', 'power_by_area_and_date',
                   'power_and_activity_by_minute'])
)
SELECT table_name, (SELECT id FROM erased) AS home_id,
       count(goes) AS rows_before, count(*) FILTER (NOT goes) AS rows_after
FROM names LEFT JOIN stored USING (table_name)
GROUP BY 1
