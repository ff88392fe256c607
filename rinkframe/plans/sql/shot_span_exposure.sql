SELECT season, game_id, team_id, owner_strength_state, sum(span)::BIGINT AS proxy_seconds,
       sum(span)::BIGINT / 60.0 AS proxy_minutes
FROM (
    SELECT season, game_id, event_owner_team_id AS team_id, owner_strength_state, period_number,
           max(sec) - min(sec) AS span
    FROM (
        SELECT *, CASE WHEN regexp_full_match(time_in_period, '[0-9]+:[0-9]+')
                       THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                            + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS sec
        FROM shots
        WHERE event_owner_team_id IS NOT NULL
    )
    GROUP BY ALL
)
GROUP BY season, game_id, team_id, owner_strength_state
