WITH days AS (
    SELECT season, unnest(json_transform(raw_json,
        '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
    ).gameWeek) AS day
    FROM schedule_docs
    WHERE json_valid(raw_json)
),
scheduled AS (
    SELECT DISTINCT season, g.id AS game_id
    FROM (SELECT season, unnest(day.games) AS g FROM days)
    WHERE g.gameType = 2
),
newest AS (
    SELECT game_id, season, source_url, raw_json, fetched_at AS ingested_at
    FROM (
        SELECT l.*, row_number() OVER (
            PARTITION BY l.game_id, l.season ORDER BY l.fetched_at DESC, l.file_path DESC) AS rn
        FROM pbp_landing AS l
        JOIN scheduled AS s ON s.game_id = l.game_id AND s.season = l.season
    )
    WHERE rn = 1
)
SELECT game_id, season, source_url, raw_json, ingested_at FROM newest
UNION ALL
SELECT r.game_id, r.season, r.source_url, r.raw_json, r.ingested_at
FROM pbp_raw AS r
WHERE NOT EXISTS (SELECT 1 FROM newest AS n WHERE n.game_id = r.game_id AND n.season = r.season)
