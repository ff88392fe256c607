SELECT season, entity_id AS player_id, count(*) FILTER (WHERE role = 'taken')::BIGINT AS taken,
       count(*) FILTER (WHERE role = 'drawn')::BIGINT AS drawn,
       (count(*) FILTER (WHERE role = 'drawn') - count(*) FILTER (WHERE role = 'taken'))::BIGINT AS net
FROM roles
WHERE entity_type = 'player'
GROUP BY season, entity_id
