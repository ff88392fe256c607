WITH days AS (
    SELECT season, unnest(json_transform(raw_json,
        '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
    ).gameWeek) AS day
    FROM schedule_docs
    WHERE json_valid(raw_json)
),
games AS (
    SELECT season, unnest(day.games) AS g FROM days
),
pending AS (
    SELECT DISTINCT season, g.id AS game_id
    FROM games
    WHERE g.gameType = 2
      AND g.id NOT IN (SELECT game_id FROM pbp_raw WHERE game_id IS NOT NULL)
),
landed AS (
    SELECT l.game_id, l.raw_json, row_number() OVER (
        PARTITION BY l.game_id, l.season ORDER BY l.fetched_at DESC, l.file_path DESC) AS rn
    FROM pbp_landing AS l
    JOIN pending AS p ON p.game_id = l.game_id AND p.season = l.season
),
bronze AS (
    SELECT game_id, raw_json FROM pbp_raw
    UNION ALL
    SELECT game_id, raw_json FROM landed WHERE rn = 1
),
docs AS (
    SELECT game_id, json_transform(raw_json,
        '{"plays": [{"eventId": "INTEGER", "sortOrder": "INTEGER", "typeDescKey": "VARCHAR"}]}') AS d
    FROM bronze
    WHERE json_valid(raw_json)
),
plays AS (
    SELECT game_id, unnest(d.plays) AS p, generate_subscripts(d.plays, 1) AS idx FROM docs
),
latest AS (
    SELECT game_id, p.eventId AS event_id, p.sortOrder AS sort_order, p.typeDescKey AS event_type,
           row_number() OVER (PARTITION BY game_id, p.eventId ORDER BY idx DESC) AS rn
    FROM plays
)
SELECT event_type, count(*)::BIGINT AS events
FROM latest
WHERE rn = 1 AND game_id IS NOT NULL AND event_id IS NOT NULL AND sort_order IS NOT NULL
  AND event_type IS NOT NULL
GROUP BY event_type
