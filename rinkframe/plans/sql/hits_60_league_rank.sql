SELECT season, team_id, owner_strength_state, hits_per_60,
       avg(hits_per_60) OVER (PARTITION BY season, owner_strength_state) AS league_avg,
       hits_per_60 - avg(hits_per_60) OVER (PARTITION BY season, owner_strength_state) AS diff,
       CASE WHEN hits_per_60 IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY season, owner_strength_state ORDER BY hits_per_60 DESC NULLS LAST) AS INTEGER) END AS league_rank
FROM hits_60
