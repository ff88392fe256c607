SELECT season, event_owner_team_id AS team_id,
       coalesce(CASE WHEN substr(bare, 1, 2) IN ('EV', 'PP', 'SH') THEN substr(bare, 1, 2) END, 'Other') AS situation,
       coalesce(starts_with(owner_strength_state, 'EN_'), false) AS empty_net,
       count(*)::BIGINT AS attempts, sum(is_sog)::BIGINT AS shots_on_goal, sum(is_goal)::BIGINT AS goals
FROM (
    SELECT *, CASE WHEN starts_with(owner_strength_state, 'EN_') THEN substr(owner_strength_state, 4)
                   ELSE owner_strength_state END AS bare
    FROM shots
    WHERE event_owner_team_id IS NOT NULL
)
GROUP BY ALL
