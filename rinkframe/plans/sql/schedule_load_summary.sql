WITH days AS (
    SELECT unnest(json_transform(raw_json,
        '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
    ).gameWeek) AS day
    FROM schedule_docs
    WHERE json_valid(raw_json)
),
games AS (
    SELECT day.date AS day_date, unnest(day.games) AS g FROM days
)
SELECT count(*)::BIGINT AS row_count,
       min(try_cast(day_date AS DATE)) AS first_game_date,
       max(try_cast(day_date AS DATE)) AS last_game_date
FROM games
WHERE g.gameType = 2
