, base AS (
    SELECT season, primary_player_id AS player_id, zone_code, score_state, penalty_desc_key
    FROM events_with_state
    WHERE event_type_lc = 'penalty' AND primary_player_id IS NOT NULL
),
long AS (
    SELECT season, player_id, 'zone_code' AS dimension, zone_code AS value FROM base
    UNION ALL SELECT season, player_id, 'score_state', score_state FROM base
    UNION ALL SELECT season, player_id, 'penalty_desc_key', penalty_desc_key FROM base
)
SELECT season, player_id, dimension, value, count(*)::BIGINT AS penalties,
       count(*) / (SELECT count(*) FROM base AS b WHERE b.season = l.season AND b.player_id = l.player_id) AS share,
       (SELECT count(*) FROM long AS m WHERE m.season = l.season AND m.dimension = l.dimension
                                          AND m.value IS NOT DISTINCT FROM l.value)
         / (SELECT count(*) FROM base AS b WHERE b.season = l.season) AS league_share
FROM long AS l
GROUP BY season, player_id, dimension, value
