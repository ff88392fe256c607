-- CTEs rebuilding roster candidates from the bronze CTE of silver_events.sql
roster_docs AS (
    SELECT game_id, try_cast(season AS BIGINT) AS season, source_url, ingested_at,
           json_transform(raw_json, '{"gameDate": "VARCHAR", "rosterSpots": ["JSON"]}') AS d
    FROM bronze
    WHERE json_valid(raw_json)
),
spots AS (
    SELECT game_id, season, source_url, ingested_at, try_cast(d.gameDate AS DATE) AS game_date,
           unnest(d.rosterSpots) AS s, generate_subscripts(d.rosterSpots, 1) - 1 AS spot_index
    FROM roster_docs
),
candidates AS (
    SELECT season, game_id, game_date,
           json_extract(s, '$.playerId')::BIGINT AS player_id,
           json_extract(s, '$.teamId')::BIGINT AS team_id,
           json_extract(s, '$.sweaterNumber')::INTEGER AS sweater_number,
           json_extract_string(s, '$.positionCode') AS position_code,
           json_extract_string(s, '$.headshot') AS headshot_url,
           CASE json_type(s, '$.firstName')
               WHEN 'OBJECT' THEN coalesce(json_extract_string(s, '$.firstName.default'),
                                           json_extract(s, '$.firstName')::VARCHAR)
               WHEN 'NULL' THEN NULL
               ELSE json_extract_string(s, '$.firstName') END AS first_name,
           CASE json_type(s, '$.lastName')
               WHEN 'OBJECT' THEN coalesce(json_extract_string(s, '$.lastName.default'),
                                           json_extract(s, '$.lastName')::VARCHAR)
               WHEN 'NULL' THEN NULL
               ELSE json_extract_string(s, '$.lastName') END AS last_name,
           source_url, ingested_at, spot_index
    FROM spots
),
valid_roster AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY spot_index DESC) AS rn
        FROM candidates
        WHERE game_id IS NOT NULL AND season IS NOT NULL AND team_id IS NOT NULL AND player_id IS NOT NULL
          AND position_code IS NOT NULL AND first_name IS NOT NULL AND first_name <> ''
          AND last_name IS NOT NULL AND last_name <> ''
    )
    WHERE rn = 1
)
