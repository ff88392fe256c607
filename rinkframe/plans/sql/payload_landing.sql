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
ranked AS (
    SELECT l.*, row_number() OVER (
        PARTITION BY l.game_id, l.season ORDER BY l.fetched_at DESC, l.file_path DESC) AS rn
    FROM pbp_landing AS l
    JOIN pending AS p ON p.game_id = l.game_id AND p.season = l.season
)
SELECT game_id, season, source_url, raw_json, fetched_at AS ingested_at
FROM ranked
WHERE rn = 1
