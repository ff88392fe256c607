SELECT d.game_id, d.event_id, d.event_type,
    list_filter([
        CASE WHEN d.game_id IS NULL THEN 'missing_game_id' END,
        CASE WHEN d.event_id IS NULL THEN 'missing_event_id' END,
        CASE WHEN d.sort_order IS NULL THEN 'missing_sort_order' END,
        CASE WHEN d.event_type IS NULL THEN 'missing_event_type' END,
        CASE WHEN d.event_type_lc IN ('hit', 'giveaway', 'takeaway', 'faceoff', 'penalty', 'delayed-penalty',
                 'shot-on-goal', 'missed-shot', 'blocked-shot', 'goal', 'stoppage')
                 AND json_extract(t.pj, '$.details') IS NULL
             THEN 'missing_details_for_event_type' END,
        CASE WHEN d.event_type_lc IN ('hit', 'giveaway', 'takeaway', 'faceoff', 'penalty', 'delayed-penalty',
                 'shot-on-goal', 'missed-shot', 'blocked-shot', 'goal') AND d.event_owner_team_id IS NULL
             THEN 'missing_event_owner_team_id' END,
        CASE WHEN d.event_type_lc IN ('shot-on-goal', 'missed-shot', 'goal') AND d.goalie_id IS NULL
             THEN 'missing_goalie_id_on_shot_goal_event' END
    ], lambda c: c IS NOT NULL) AS dq_errors,
    (d.game_id IS NULL OR d.event_id IS NULL OR d.sort_order IS NULL OR d.event_type IS NULL) AS is_bad
FROM deduped AS d
JOIN typed_plays AS t ON t.game_id = d.game_id AND t.play_index = d.play_index
WHERE d.rn = 1
UNION ALL
SELECT b.game_id, NULL, NULL, ['missing_event_id', 'missing_sort_order', 'missing_event_type'], true
FROM bronze AS b
LEFT JOIN docs ON docs.game_id = b.game_id
WHERE docs.game_id IS NULL OR coalesce(len(docs.d.plays), 0) = 0
