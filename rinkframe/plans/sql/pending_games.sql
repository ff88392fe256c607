WITH days AS (
    SELECT season, unnest(json_transform(raw_json,
        '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
    ).gameWeek) AS day
    FROM schedule_docs
    WHERE json_valid(raw_json)
),
games AS (
    SELECT season, unnest(day.games) AS g FROM days
)
SELECT DISTINCT season, g.id AS game_id
FROM games
WHERE g.gameType = 2
  AND g.id NOT IN (SELECT game_id FROM pbp_raw WHERE game_id IS NOT NULL)
