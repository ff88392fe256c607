SELECT game_id, season, CAST(play_index AS INTEGER) AS play_index, home_team_id, away_team_id,
       p.eventId AS event_id, p.sortOrder AS sort_order, p.typeCode AS type_code, p.typeDescKey AS event_type
FROM typed_plays
UNION ALL
SELECT b.game_id, try_cast(b.season AS BIGINT), NULL, d.homeTeam.id, d.awayTeam.id, NULL, NULL, NULL, NULL
FROM bronze AS b
LEFT JOIN docs ON docs.game_id = b.game_id
WHERE docs.game_id IS NULL OR coalesce(len(docs.d.plays), 0) = 0
