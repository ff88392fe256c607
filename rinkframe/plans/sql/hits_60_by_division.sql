SELECT k.season, t.division, k.team_id, k.owner_strength_state, k.hits_per_60,
       avg(k.hits_per_60) OVER (PARTITION BY k.season, k.owner_strength_state, t.division) AS division_avg,
       CASE WHEN k.hits_per_60 IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY k.season, k.owner_strength_state, t.division
           ORDER BY k.hits_per_60 DESC NULLS LAST) AS INTEGER) END AS division_rank
FROM hits_60 AS k
JOIN teams AS t ON t.team_id = k.team_id
