-- CTEs of the KPI tables and hit-rate model, over the silver_events CTEs
goalie_grid AS (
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
            FROM shots WHERE is_sog = 1 AND goalie_id IS NOT NULL GROUP BY ALL
        ) AS g LEFT JOIN limits AS l ON true
    )
),
miss_map AS (
    SELECT season, player_id, x_bin, y_bin, shot_type, attempts, misses, misses / attempts AS miss_rate,
           rink_y, rink_x,
           CAST(CASE WHEN rink_x = 0 THEN 0.5 WHEN rink_x = max_y_bin THEN rink_x - 0.5 ELSE rink_x END AS DOUBLE) AS viz_rink_x,
           CAST(CASE WHEN rink_y = 0 THEN 0.5 WHEN rink_y = 2 THEN 2.5 WHEN rink_y = center THEN rink_y - 0.5
                     ELSE rink_y END AS DOUBLE) AS viz_rink_y
    FROM (
        SELECT g.*, l.max_x_bin, l.max_y_bin, l.center,
               CASE WHEN g.x_bin > l.center THEN l.max_x_bin - g.x_bin ELSE g.x_bin END AS rink_y,
               CASE WHEN g.x_bin > l.center THEN l.max_y_bin - g.y_bin ELSE g.y_bin END AS rink_x
        FROM (
            SELECT season, primary_player_id AS player_id, x_bin, y_bin, shot_type, count(*)::BIGINT AS attempts,
                   sum(is_miss)::BIGINT AS misses
            FROM shots WHERE primary_player_id IS NOT NULL GROUP BY ALL
        ) AS g LEFT JOIN limits AS l ON true
    )
),
roles AS (
    SELECT season, game_id, event_id, entity_type, entity_id, role, owner_strength_state, zone_code,
           penalty_type_code, penalty_minutes, score_state, penalty_desc_key
    FROM (
        SELECT *, 'player' AS entity_type, primary_player_id AS entity_id, 'taken' AS role
        FROM events_with_state WHERE event_type_lc = 'penalty'
        UNION ALL
        SELECT *, 'player', secondary_player_id, 'drawn' FROM events_with_state WHERE event_type_lc = 'penalty'
        UNION ALL
        SELECT *, 'team', event_owner_team_id, 'taken' FROM events_with_state WHERE event_type_lc = 'penalty'
    )
    WHERE entity_id IS NOT NULL
),
exposure AS (
    SELECT season, game_id, team_id, owner_strength_state, sum(span)::BIGINT AS proxy_seconds,
           sum(span)::BIGINT / 60.0 AS proxy_minutes
    FROM (
        SELECT season, game_id, event_owner_team_id AS team_id, owner_strength_state, period_number,
               max(sec) - min(sec) AS span
        FROM (
            SELECT *, CASE WHEN regexp_full_match(time_in_period, '[0-9]+:[0-9]+')
                           THEN CAST(split_part(time_in_period, ':', 1) AS INTEGER) * 60
                                + CAST(split_part(time_in_period, ':', 2) AS INTEGER) END AS sec
            FROM shots WHERE event_owner_team_id IS NOT NULL
        )
        GROUP BY ALL
    )
    GROUP BY season, game_id, team_id, owner_strength_state
),
hit_rates AS (
    SELECT h.season, h.game_id, h.team_id, h.owner_strength_state, h.hits, e.proxy_seconds,
           CASE WHEN e.proxy_minutes IS NULL OR e.proxy_minutes = 0 THEN NULL
                ELSE h.hits / (e.proxy_minutes / 60.0) END AS hits_per_60
    FROM (
        SELECT season, game_id, event_owner_team_id AS team_id, owner_strength_state, count(*)::BIGINT AS hits
        FROM events_with_state
        WHERE event_type_lc = 'hit' AND event_owner_team_id IS NOT NULL
        GROUP BY ALL
    ) AS h
    LEFT JOIN exposure AS e
      ON e.season = h.season AND e.game_id = h.game_id AND e.team_id = h.team_id
     AND e.owner_strength_state = h.owner_strength_state
),
hits_60 AS (
    SELECT season, team_id, owner_strength_state, sum(hits)::BIGINT AS hits,
           sum(proxy_seconds)::BIGINT AS proxy_seconds, avg(hits_per_60) AS hits_per_60
    FROM hit_rates
    GROUP BY season, team_id, owner_strength_state
)
