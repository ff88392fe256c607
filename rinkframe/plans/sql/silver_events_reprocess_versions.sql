-- bronze after the ingest (rank 0) below bronze after applying every scheduled game's newest file (rank 1)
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
pending AS (
    SELECT season, game_id FROM scheduled
    WHERE game_id NOT IN (SELECT game_id FROM pbp_raw WHERE game_id IS NOT NULL)
),
newest AS (
    SELECT * FROM (
        SELECT l.*, row_number() OVER (
            PARTITION BY l.game_id, l.season ORDER BY l.fetched_at DESC, l.file_path DESC) AS rn
        FROM pbp_landing AS l
        JOIN scheduled AS s ON s.game_id = l.game_id AND s.season = l.season
    )
    WHERE rn = 1
),
bronze_ingested AS (
    SELECT game_id, season, source_url, raw_json, ingested_at FROM pbp_raw
    UNION ALL
    SELECT n.game_id, n.season, n.source_url, n.raw_json, n.fetched_at
    FROM newest AS n JOIN pending AS p ON p.game_id = n.game_id AND p.season = n.season
),
bronze_reprocessed AS (
    SELECT game_id, season, source_url, raw_json, fetched_at AS ingested_at FROM newest
    UNION ALL
    SELECT r.game_id, r.season, r.source_url, r.raw_json, r.ingested_at
    FROM pbp_raw AS r
    WHERE NOT EXISTS (SELECT 1 FROM newest AS n WHERE n.game_id = r.game_id AND n.season = r.season)
),
versions AS (
    SELECT *, 0 AS v_rank, NULL::TIMESTAMPTZ AS v_time, NULL::VARCHAR AS v_path FROM bronze_ingested
    UNION ALL
    SELECT *, 1, NULL::TIMESTAMPTZ, NULL::VARCHAR FROM bronze_reprocessed
)
