WITH listings AS (
    SELECT device_id, model,
           CASE WHEN json_valid(definition) THEN json_extract(definition, '$.exposes[*]') END AS found
    FROM zigbee_devices
    WHERE device_id IS NOT NULL
), named AS (
    SELECT device_id, model, [e FOR e IN found IF json_type(e, '$.property') = 'VARCHAR'] AS kept
    FROM listings
), entries AS (
    SELECT device_id, model, unnest(CASE WHEN len(kept) > 0 THEN kept ELSE [NULL] END) AS e
    FROM named
)
SELECT e ->> '$.property' AS property,
       CASE WHEN json_type(e, '$.unit') = 'VARCHAR' THEN e ->> '$.unit' END AS unit,
       count(DISTINCT device_id) AS devices,
       count(DISTINCT model) AS models
FROM entries
GROUP BY 1, 2
