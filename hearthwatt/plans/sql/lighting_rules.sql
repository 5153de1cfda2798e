WITH RECURSIVE messages(home_id, area, t, kind) AS (
    SELECT home_id, area, "timestamp", 'motion' FROM motion_sensor WHERE occupancy
    UNION ALL SELECT home_id, area, "timestamp", 'open' FROM contact_sensors WHERE NOT contact
    UNION ALL SELECT home_id, area, "timestamp", 'press' FROM buttons
              WHERE gesture IN ('single', 'double', 'hold')
    UNION ALL SELECT home_id, area, "timestamp", lower(trim(state, ' ')) FROM smart_bulbs
              WHERE lower(trim(state, ' ')) IN ('on', 'off')
), events AS MATERIALIZED (
    SELECT DISTINCT home_id, time_bucket(INTERVAL 5 MINUTE, t) AS slot, kind || ':' || area AS event
    FROM messages WHERE home_id IS NOT NULL AND area IS NOT NULL AND t IS NOT NULL
), held AS (
    SELECT DISTINCT home_id, slot, []::VARCHAR[] AS items FROM events
    UNION ALL
    SELECT home_id, slot, list_append(items, event)
    FROM held JOIN events USING (home_id, slot)
    WHERE event > coalesce(items[-1], '')
    QUALIFY count(*) OVER (PARTITION BY home_id, items, event) >= 10
), sets AS MATERIALIZED (
    SELECT home_id, items, count(*) AS slots FROM held GROUP BY 1, 2
)
SELECT r.home_id, array_to_string(given.items, '|') AS when_events, then_event, r.slots,
       r.slots / given.slots AS confidence,
       r.slots / given.slots / (alone.slots / every.slots) AS lift
FROM (SELECT *, unnest(items) AS then_event FROM sets WHERE len(items) > 1) r
JOIN sets given ON given.home_id = r.home_id
               AND given.items = [event FOR event IN r.items IF event <> then_event]
JOIN sets alone ON alone.home_id = r.home_id AND alone.items = [then_event]
JOIN sets every ON every.home_id = r.home_id AND len(every.items) = 0
WHERE (then_event LIKE 'on:%' OR then_event LIKE 'off:%') AND 2 * r.slots >= given.slots
