SELECT game_id, CAST(play_index AS INTEGER) AS play_index, sort_order, event_id, home_score, away_score
FROM shaped
UNION ALL
SELECT b.game_id, NULL, NULL, NULL, NULL, NULL
FROM bronze AS b
LEFT JOIN docs ON docs.game_id = b.game_id
WHERE docs.game_id IS NULL OR coalesce(len(docs.d.plays), 0) = 0
