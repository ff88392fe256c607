SELECT season, goalie_id AS goalie_player_id, count(*)::BIGINT AS saves,
       count(*) FILTER (WHERE coalesce(followed, false))::BIGINT AS rebounds,
       count(*) FILTER (WHERE coalesce(followed, false)) / count(*) AS rebound_rate
FROM (
    SELECT season, goalie_id, is_sog, is_goal,
           (lead(event_owner_team_id) OVER w = event_owner_team_id)
           AND (lead(sec) OVER w - sec BETWEEN 0 AND 3) AS followed
    FROM (
        SELECT *, CASE WHEN regexp_full_match(time_in_period, '[0-9]+:[0-9]+')
                       THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                            + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS sec
        FROM shots
    )
    WINDOW w AS (PARTITION BY game_id, period_number ORDER BY sort_order ASC NULLS FIRST, event_id ASC NULLS FIRST)
)
WHERE is_sog = 1 AND is_goal = 0 AND goalie_id IS NOT NULL
GROUP BY season, goalie_id
