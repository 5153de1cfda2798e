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
), walk(device_id, here, passed, weakest) AS (
    SELECT device_id, device_id, []::BIGINT[], NULL::INTEGER FROM latest
    UNION ALL
    SELECT w.device_id, l.parent, list_append(passed, here), least(weakest, l.link_quality)
    FROM walk w JOIN latest l ON l.device_id = w.here
    WHERE NOT l.is_root AND NOT list_contains(passed, here)
)
SELECT w.device_id,
       CASE WHEN is_root THEN 'routed'
            WHEN list_contains(passed, here) THEN 'loop'
            ELSE 'broken' END AS status,
       CASE WHEN is_root THEN here END AS root_id,
       CASE WHEN is_root THEN len(passed)::INTEGER END AS hops,
       CASE WHEN is_root THEN weakest END AS weakest_link
FROM walk w LEFT JOIN latest l ON l.device_id = w.here
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY w.device_id)
