SELECT season, goalie_player_id, x_bin, y_bin, shots, goals, rink_y, rink_x,
       CAST(CASE WHEN rink_x = 0 THEN 0.5 WHEN rink_x = max_y_bin THEN rink_x - 0.5 ELSE rink_x END AS DOUBLE) AS viz_rink_x,
       CAST(CASE WHEN rink_y = 0 THEN 0.5 WHEN rink_y = 2 THEN 2.5 WHEN rink_y = center THEN rink_y - 0.5
                 ELSE rink_y END AS DOUBLE) AS viz_rink_y
FROM (
    SELECT g.*, l.max_x_bin, l.max_y_bin, l.center,
           CASE WHEN g.x_bin > l.center THEN l.max_x_bin - g.x_bin ELSE g.x_bin END AS rink_y,
           CASE WHEN g.x_bin > l.center THEN l.max_y_bin - g.y_bin ELSE g.y_bin END AS rink_x
    FROM (
        SELECT season, goalie_id AS goalie_player_id, x_bin, y_bin, count(*)::BIGINT AS shots,
               sum(is_goal)::BIGINT AS goals
        FROM shots
        WHERE is_sog = 1 AND goalie_id IS NOT NULL
        GROUP BY ALL
    ) AS g
    LEFT JOIN limits AS l ON true
)
