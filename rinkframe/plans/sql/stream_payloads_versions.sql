-- start state (earlier payloads) below every landed file of a scheduled regular-season game
scheduled AS (
    SELECT DISTINCT season, g.id AS game_id
    FROM (
        SELECT season, unnest(day.games) AS g
        FROM (
            SELECT season, unnest(json_transform(raw_json,
                '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
            ).gameWeek) AS day
            FROM schedule_docs WHERE json_valid(raw_json)
        )
    )
    WHERE g.gameType = 2
),
versions AS (
    SELECT game_id, season, source_url, raw_json, ingested_at, 0 AS v_rank, NULL::TIMESTAMPTZ AS v_time,
           NULL::VARCHAR AS v_path
    FROM pbp_raw
    UNION ALL
    SELECT l.game_id, l.season, l.source_url, l.raw_json, l.fetched_at, 1, l.fetched_at, l.file_path
    FROM pbp_landing AS l
    JOIN scheduled AS s ON s.game_id = l.game_id AND s.season = l.season
)
