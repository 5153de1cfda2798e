WITH RECURSIVE latest AS (
    SELECT device_id, link_quality, device_type IS NOT DISTINCT FROM 'Coordinator' AS is_root,
           CASE WHEN device_type IS DISTINCT FROM 'Coordinator' THEN parent_id END AS parent
    FROM zigbee_devices
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id
        ORDER BY "timestamp" DESC NULLS LAST, parent_id DESC NULLS LAST,
                 link_quality DESC NULLS LAST, device_type DESC NULLS LAST
    ) = 1
), walk(here, path) AS (
    SELECT device_id, [device_id] FROM latest
    UNION ALL
    SELECT up.device_id, list_append(path, up.device_id)
    FROM walk
    JOIN latest l ON l.device_id = here
    JOIN latest up ON up.device_id = l.parent
    WHERE NOT list_contains(path, up.device_id)
)
SELECT here AS device_id, count(*) FILTER (len(path) = 2) AS children, count(*) AS dependants,
       (max(len(path)) - 1)::INTEGER AS max_depth
FROM walk
WHERE len(path) > 1
GROUP BY 1
