SELECT season, player_id, rink_x, rink_y, sum(attempts)::BIGINT AS attempts, sum(misses)::BIGINT AS misses,
       sum(misses) / sum(attempts) AS miss_rate
FROM miss_map
WHERE rink_x IS NOT NULL AND rink_y IS NOT NULL
  AND (season, player_id) IN (
      SELECT season, player_id FROM miss_map GROUP BY ALL HAVING sum(attempts) >= 50)
GROUP BY season, player_id, rink_x, rink_y
HAVING sum(attempts) >= 4
