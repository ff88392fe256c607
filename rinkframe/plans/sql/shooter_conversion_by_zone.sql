SELECT season, primary_player_id AS player_id,
       CASE zone_code WHEN 'O' THEN 'Offensive' WHEN 'D' THEN 'Defensive' WHEN 'N' THEN 'Neutral'
                      ELSE 'Unknown' END AS zone_label,
       count(*)::BIGINT AS shots_on_goal, sum(is_goal)::BIGINT AS goals, sum(is_goal) / count(*) AS conversion
FROM shots
WHERE is_sog = 1 AND primary_player_id IS NOT NULL
GROUP BY ALL
