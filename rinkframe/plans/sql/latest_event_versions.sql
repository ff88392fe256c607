WITH versions AS (
    SELECT game_id, raw_json, ingested_at AS version_time, NULL::VARCHAR AS version_path FROM pbp_raw
    UNION ALL
    SELECT game_id, raw_json, fetched_at, file_path FROM pbp_landing
),
plays AS (
    SELECT game_id, version_time, version_path,
           unnest(json_transform(raw_json, '{"plays": ["JSON"]}').plays) AS pj,
           generate_subscripts(json_transform(raw_json, '{"plays": ["JSON"]}').plays, 1) AS idx
    FROM versions
    WHERE json_valid(raw_json)
),
typed AS (
    SELECT game_id, version_time, version_path, idx,
           json_transform(pj, '{"eventId": "INTEGER", "sortOrder": "INTEGER", "typeDescKey": "VARCHAR"}') AS p,
           json_extract(pj, '$.details')::VARCHAR AS details_json
    FROM plays
)
SELECT game_id, event_id, version_time, sort_order, event_type, details_json
FROM (
    SELECT game_id, p.eventId AS event_id, version_time, p.sortOrder AS sort_order, p.typeDescKey AS event_type,
           details_json,
           row_number() OVER (PARTITION BY game_id, p.eventId
                              ORDER BY version_time DESC NULLS LAST, version_path DESC NULLS LAST, idx DESC) AS rn
    FROM typed
    WHERE p.eventId IS NOT NULL
)
WHERE rn = 1
