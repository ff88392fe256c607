SELECT g.season, g.goalie_player_id, g.owner_strength_state AS shooter_strength_state, g.shots, g.goals,
       1 - g.goals / g.shots AS save_pct, l.league_save_pct, (1 - g.goals / g.shots) - l.league_save_pct AS diff
FROM (
    SELECT season, goalie_id AS goalie_player_id, owner_strength_state, count(*)::BIGINT AS shots,
           sum(is_goal)::BIGINT AS goals
    FROM shots WHERE is_sog = 1 AND goalie_id IS NOT NULL GROUP BY ALL
) AS g
JOIN (
    SELECT season, owner_strength_state, 1 - sum(is_goal) / count(*) AS league_save_pct
    FROM shots WHERE is_sog = 1 AND goalie_id IS NOT NULL GROUP BY ALL
) AS l ON l.season = g.season AND l.owner_strength_state IS NOT DISTINCT FROM g.owner_strength_state
WHERE g.shots >= 20
