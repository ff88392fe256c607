SELECT season, game_id, event_id, event_type, sort_order, dq_errors, details_json, source_url, ingested_at,
       TIMESTAMPTZ '2025-04-21 06:00:00+00' AS updated_at
FROM (
    SELECT d.season, d.game_id, d.event_id, d.event_type, d.sort_order,
        list_filter([
            CASE WHEN d.game_id IS NULL THEN 'missing_game_id' END,
            CASE WHEN d.event_id IS NULL THEN 'missing_event_id' END,
            CASE WHEN d.sort_order IS NULL THEN 'missing_sort_order' END,
            CASE WHEN d.event_type IS NULL THEN 'missing_event_type' END,
            CASE WHEN d.event_type_lc IN ('hit', 'giveaway', 'takeaway', 'faceoff', 'penalty', 'delayed-penalty',
                     'shot-on-goal', 'missed-shot', 'blocked-shot', 'goal', 'stoppage') AND d.details_json IS NULL
                 THEN 'missing_details_for_event_type' END,
            CASE WHEN d.event_type_lc IN ('hit', 'giveaway', 'takeaway', 'faceoff', 'penalty', 'delayed-penalty',
                     'shot-on-goal', 'missed-shot', 'blocked-shot', 'goal') AND d.event_owner_team_id IS NULL
                 THEN 'missing_event_owner_team_id' END,
            CASE WHEN d.event_type_lc IN ('shot-on-goal', 'missed-shot', 'goal') AND d.goalie_id IS NULL
                 THEN 'missing_goalie_id_on_shot_goal_event' END
        ], lambda c: c IS NOT NULL) AS dq_errors,
        d.details_json, d.source_url, d.ingested_at
    FROM (
        SELECT s.*, json_extract(t.pj, '$.details')::VARCHAR AS details_json
        FROM deduped AS s
        JOIN typed_plays AS t ON t.game_id = s.game_id AND t.play_index = s.play_index
        WHERE s.rn = 1
    ) AS d
    WHERE d.event_id IS NULL OR d.sort_order IS NULL OR d.event_type IS NULL
    UNION ALL
    SELECT try_cast(b.season AS BIGINT), b.game_id, NULL, NULL, NULL,
           ['missing_event_id', 'missing_sort_order', 'missing_event_type'], NULL, b.source_url, b.ingested_at
    FROM bronze AS b
    LEFT JOIN docs ON docs.game_id = b.game_id
    WHERE docs.game_id IS NULL OR coalesce(len(docs.d.plays), 0) = 0
)
