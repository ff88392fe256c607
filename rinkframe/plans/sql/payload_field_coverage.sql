SELECT has_roster_spots, count(*)::BIGINT AS payloads
FROM (
    SELECT CASE WHEN json_valid(raw_json)
                THEN coalesce(json_type(raw_json, '$.rosterSpots') <> 'NULL', false)
                ELSE false END AS has_roster_spots
    FROM bronze
)
GROUP BY has_roster_spots
