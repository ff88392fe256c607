SELECT season, game_id, player_id, team_id, dq_errors, source_url, ingested_at,
       TIMESTAMPTZ '2025-04-21 06:00:00+00' AS updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY spot_index DESC NULLS LAST) AS rn
    FROM (
        SELECT season, game_id, player_id, team_id, source_url, ingested_at, spot_index,
            list_filter([
                CASE WHEN game_id IS NULL THEN 'missing_game_id' END,
                CASE WHEN season IS NULL THEN 'missing_season' END,
                CASE WHEN team_id IS NULL THEN 'missing_team_id' END,
                CASE WHEN player_id IS NULL THEN 'missing_player_id' END,
                CASE WHEN position_code IS NULL THEN 'missing_position_code' END,
                CASE WHEN first_name IS NULL OR first_name = '' THEN 'missing_first_name' END,
                CASE WHEN last_name IS NULL OR last_name = '' THEN 'missing_last_name' END
            ], lambda c: c IS NOT NULL) AS dq_errors
        FROM candidates
        UNION ALL
        SELECT try_cast(b.season AS BIGINT), b.game_id, NULL, NULL, b.source_url, b.ingested_at, NULL,
               ['missing_team_id', 'missing_player_id', 'missing_position_code', 'missing_first_name',
                'missing_last_name']
        FROM bronze AS b
        LEFT JOIN roster_docs AS r ON r.game_id = b.game_id
        WHERE r.game_id IS NULL OR coalesce(len(r.d.rosterSpots), 0) = 0
    )
    WHERE len(dq_errors) > 0
)
WHERE rn = 1
