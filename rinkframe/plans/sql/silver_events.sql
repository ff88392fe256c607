-- CTEs rebuilding bronze (earlier payloads plus the newest landed file of each
-- pending regular-season game) and the silver events table from the landed tables
days AS (
    SELECT season, unnest(json_transform(raw_json,
        '{"gameWeek": [{"date": "VARCHAR", "games": [{"id": "BIGINT", "gameType": "INTEGER"}]}]}'
    ).gameWeek) AS day
    FROM schedule_docs
    WHERE json_valid(raw_json)
),
games AS (
    SELECT season, unnest(day.games) AS g FROM days
),
pending AS (
    SELECT DISTINCT season, g.id AS game_id
    FROM games
    WHERE g.gameType = 2
      AND g.id NOT IN (SELECT game_id FROM pbp_raw WHERE game_id IS NOT NULL)
),
landed AS (
    SELECT l.*, row_number() OVER (
        PARTITION BY l.game_id, l.season ORDER BY l.fetched_at DESC, l.file_path DESC) AS rn
    FROM pbp_landing AS l
    JOIN pending AS p ON p.game_id = l.game_id AND p.season = l.season
),
bronze AS (
    SELECT game_id, season, source_url, raw_json, ingested_at FROM pbp_raw
    UNION ALL
    SELECT game_id, season, source_url, raw_json, fetched_at AS ingested_at FROM landed WHERE rn = 1
),
docs AS (
    SELECT game_id, try_cast(season AS BIGINT) AS season, source_url, ingested_at,
           json_transform(raw_json,
               '{"homeTeam": {"id": "BIGINT"}, "awayTeam": {"id": "BIGINT"}, "plays": ["JSON"]}') AS d
    FROM bronze
    WHERE json_valid(raw_json)
),
raw_plays AS (
    SELECT game_id, season, source_url, ingested_at, d.homeTeam.id AS home_team_id,
           d.awayTeam.id AS away_team_id, unnest(d.plays) AS pj,
           generate_subscripts(d.plays, 1) - 1 AS play_index
    FROM docs
),
typed_plays AS (
    SELECT *, json_transform(pj, '{"eventId": "INTEGER", "sortOrder": "INTEGER", "typeCode": "INTEGER",
        "typeDescKey": "VARCHAR", "situationCode": "VARCHAR", "homeTeamDefendingSide": "VARCHAR",
        "periodDescriptor": {"number": "INTEGER", "periodType": "VARCHAR"}, "timeInPeriod": "VARCHAR",
        "timeRemaining": "VARCHAR", "coordinates": {"x": "DOUBLE", "y": "DOUBLE"}}') AS p,
        json_transform(json_extract(pj, '$.details'), '{"xCoord": "DOUBLE", "yCoord": "DOUBLE",
        "zoneCode": "VARCHAR", "eventOwnerTeamId": "BIGINT", "shotType": "VARCHAR", "reason": "VARCHAR",
        "goalieInNetId": "BIGINT", "typeCode": "VARCHAR", "descKey": "VARCHAR", "duration": "INTEGER",
        "homeScore": "INTEGER", "awayScore": "INTEGER", "hittingPlayerId": "BIGINT",
        "hitteePlayerId": "BIGINT", "committedByPlayerId": "BIGINT", "drawnByPlayerId": "BIGINT",
        "shootingPlayerId": "BIGINT", "blockingPlayerId": "BIGINT", "scoringPlayerId": "BIGINT",
        "winningPlayerId": "BIGINT", "losingPlayerId": "BIGINT", "playerId": "BIGINT"}') AS det
    FROM raw_plays
),
shaped AS (
    SELECT season, game_id, p.eventId AS event_id, p.sortOrder AS sort_order, p.typeDescKey AS event_type,
           lower(p.typeDescKey) AS event_type_lc, p.typeCode AS type_code, p.situationCode AS situation_code,
           p.homeTeamDefendingSide AS home_team_defending_side, p.periodDescriptor.number AS period_number,
           p.periodDescriptor.periodType AS period_type, p.timeInPeriod AS time_in_period,
           p.timeRemaining AS time_remaining, home_team_id, away_team_id,
           CAST(trunc(coalesce(det.xCoord, p.coordinates.x)) AS INTEGER) AS x,
           CAST(trunc(coalesce(det.yCoord, p.coordinates.y)) AS INTEGER) AS y,
           det.zoneCode AS zone_code, det.eventOwnerTeamId AS event_owner_team_id,
           CASE lower(p.typeDescKey)
               WHEN 'hit' THEN det.hittingPlayerId
               WHEN 'penalty' THEN det.committedByPlayerId
               WHEN 'delayed-penalty' THEN det.committedByPlayerId
               WHEN 'shot-on-goal' THEN det.shootingPlayerId
               WHEN 'missed-shot' THEN det.shootingPlayerId
               WHEN 'blocked-shot' THEN det.shootingPlayerId
               WHEN 'goal' THEN det.scoringPlayerId
               WHEN 'giveaway' THEN det.playerId
               WHEN 'takeaway' THEN det.playerId
               WHEN 'faceoff' THEN det.winningPlayerId
           END AS primary_player_id,
           CASE lower(p.typeDescKey)
               WHEN 'hit' THEN det.hitteePlayerId
               WHEN 'penalty' THEN det.drawnByPlayerId
               WHEN 'delayed-penalty' THEN det.drawnByPlayerId
               WHEN 'faceoff' THEN det.losingPlayerId
               WHEN 'blocked-shot' THEN det.blockingPlayerId
           END AS secondary_player_id,
           det.goalieInNetId AS goalie_id, det.shotType AS shot_type, det.reason AS reason,
           det.typeCode AS penalty_type_code, det.descKey AS penalty_desc_key, det.duration AS penalty_minutes,
           last_value(det.homeScore IGNORE NULLS) OVER w AS home_score,
           last_value(det.awayScore IGNORE NULLS) OVER w AS away_score,
           source_url, ingested_at, play_index
    FROM typed_plays
    WINDOW w AS (PARTITION BY game_id ORDER BY p.sortOrder ASC NULLS FIRST, play_index ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
deduped AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, event_id ORDER BY play_index DESC) AS rn FROM shaped
),
events AS (
    SELECT * EXCLUDE (rn, play_index) FROM deduped
    WHERE rn = 1 AND game_id IS NOT NULL AND event_id IS NOT NULL AND sort_order IS NOT NULL
      AND event_type IS NOT NULL
),
events_json AS (
    SELECT e.*, json_extract(t.pj, '$.details')::VARCHAR AS details_json
    FROM (
        SELECT * EXCLUDE (rn) FROM deduped
        WHERE rn = 1 AND game_id IS NOT NULL AND event_id IS NOT NULL AND sort_order IS NOT NULL
          AND event_type IS NOT NULL
    ) AS e
    JOIN typed_plays AS t ON t.game_id = e.game_id AND t.play_index = e.play_index
),
events_with_state AS (
    SELECT *,
        CASE WHEN regexp_full_match(lpad(situation_code, 4, '0'), '[0-9]{4}') THEN
            (CASE WHEN substr(lpad(situation_code, 4, '0'), 1, 1) = '0'
                    OR substr(lpad(situation_code, 4, '0'), 4, 1) = '0' THEN 'EN_' ELSE '' END)
            || (CASE WHEN own > opp THEN 'PP' WHEN own < opp THEN 'SH' ELSE 'EV' END)
            || '_' || own || 'v' || opp
        END AS owner_strength_state,
        CASE WHEN event_owner_team_id = home_team_id THEN
                 CASE WHEN coalesce(home_score, 0) > coalesce(away_score, 0) THEN 'Leading'
                      WHEN coalesce(home_score, 0) < coalesce(away_score, 0) THEN 'Trailing' ELSE 'Tied' END
             WHEN event_owner_team_id = away_team_id THEN
                 CASE WHEN coalesce(away_score, 0) > coalesce(home_score, 0) THEN 'Leading'
                      WHEN coalesce(away_score, 0) < coalesce(home_score, 0) THEN 'Trailing' ELSE 'Tied' END
        END AS score_state
    FROM (
        SELECT *,
            CASE WHEN event_owner_team_id IS NOT DISTINCT FROM home_team_id AND event_owner_team_id IS NOT NULL
                 THEN try_cast(substr(lpad(situation_code, 4, '0'), 3, 1) AS INTEGER)
                 ELSE try_cast(substr(lpad(situation_code, 4, '0'), 2, 1) AS INTEGER) END AS own,
            CASE WHEN event_owner_team_id IS NOT DISTINCT FROM home_team_id AND event_owner_team_id IS NOT NULL
                 THEN try_cast(substr(lpad(situation_code, 4, '0'), 2, 1) AS INTEGER)
                 ELSE try_cast(substr(lpad(situation_code, 4, '0'), 3, 1) AS INTEGER) END AS opp
        FROM events
    )
),
shots AS (
    SELECT *,
        CASE WHEN event_type_lc = 'goal' THEN 1 ELSE 0 END AS is_goal,
        CASE WHEN event_type_lc IN ('goal', 'shot-on-goal') THEN 1 ELSE 0 END AS is_sog,
        CASE WHEN event_type_lc = 'missed-shot' THEN 1 ELSE 0 END AS is_miss,
        CASE WHEN event_type_lc = 'blocked-shot' THEN 1 ELSE 0 END AS is_blocked,
        CAST(floor((CASE WHEN x < -100 THEN -100 WHEN x > 100 THEN 100 ELSE x END + 100) / 5.0) AS INTEGER) AS x_bin,
        CAST(floor((CASE WHEN y < -42.5 THEN -42.5 WHEN y > 42.5 THEN 42.5 ELSE y END + 42.5) / 5.0) AS INTEGER) AS y_bin
    FROM events_with_state
    WHERE event_type_lc IN ('shot-on-goal', 'missed-shot', 'blocked-shot', 'goal')
),
limits AS (
    SELECT max(x_bin) AS max_x_bin, max(y_bin) AS max_y_bin, max(x_bin) // 2 AS center FROM shots
)
