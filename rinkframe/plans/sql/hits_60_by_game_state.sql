, exp AS (
    SELECT season, game_id, team_id, owner_strength_state, score_state, sum(span)::BIGINT AS proxy_seconds,
           sum(span) / 60.0 AS proxy_minutes
    FROM (
        SELECT season, game_id, event_owner_team_id AS team_id, owner_strength_state, score_state, period_number,
               max(sec) - min(sec) AS span
        FROM (
            SELECT *, CASE WHEN regexp_full_match(time_in_period, '[0-9]+:[0-9]+')
                           THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                                + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS sec
            FROM shots WHERE event_owner_team_id IS NOT NULL
        )
        GROUP BY ALL
    )
    GROUP BY season, game_id, team_id, owner_strength_state, score_state
),
rates AS (
    SELECT h.*, e.proxy_seconds,
           CASE WHEN e.proxy_minutes IS NULL OR e.proxy_minutes = 0 THEN NULL
                ELSE h.hits / (e.proxy_minutes / 60.0) END AS hits_per_60
    FROM (
        SELECT season, game_id, event_owner_team_id AS team_id, owner_strength_state, score_state,
               count(*)::BIGINT AS hits
        FROM events_with_state
        WHERE event_type_lc = 'hit' AND event_owner_team_id IS NOT NULL
        GROUP BY ALL
    ) AS h
    LEFT JOIN exp AS e
      ON e.season = h.season AND e.game_id = h.game_id AND e.team_id = h.team_id
     AND e.owner_strength_state = h.owner_strength_state AND e.score_state = h.score_state
)
SELECT season, team_id, owner_strength_state, score_state, sum(hits)::BIGINT AS hits,
       sum(proxy_seconds)::BIGINT AS proxy_seconds, avg(hits_per_60) AS hits_per_60
FROM rates
GROUP BY season, team_id, owner_strength_state, score_state
