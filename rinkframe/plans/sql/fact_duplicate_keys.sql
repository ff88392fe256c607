SELECT s.season, s.game_id, s.event_id, s.sort_order, s.event_type, d.copies
FROM shots AS s
JOIN (
    SELECT season, game_id, event_id, count(*)::BIGINT AS copies
    FROM shots
    WHERE season IS NOT NULL AND game_id IS NOT NULL AND event_id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
) AS d USING (season, game_id, event_id)
