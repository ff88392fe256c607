SELECT c.season, c.goalie_player_id, c.rink_x, c.rink_y, c.shots, c.goals, c.goals / c.shots AS goal_rate,
       l.league_goal_rate, c.goals / c.shots - l.league_goal_rate AS diff
FROM (
    SELECT season, goalie_player_id, rink_x, rink_y, sum(shots)::BIGINT AS shots, sum(goals)::BIGINT AS goals
    FROM goalie_grid
    WHERE rink_x IS NOT NULL AND rink_y IS NOT NULL
    GROUP BY ALL
    HAVING sum(shots) >= 5
) AS c
JOIN (
    SELECT season, rink_x, rink_y, sum(goals) / sum(shots) AS league_goal_rate
    FROM goalie_grid GROUP BY ALL
) AS l USING (season, rink_x, rink_y)
WHERE (c.season, c.goalie_player_id) IN (
    SELECT season, goalie_player_id FROM goalie_grid GROUP BY ALL HAVING sum(shots) >= 200)
