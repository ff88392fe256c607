-- CTEs applying the silver rules to every payload version of a `versions` CTE
-- (game_id, season, source_url, raw_json, ingested_at, v_rank, v_time, v_path) and
-- keeping, per (game_id, event_id), the valid row of the newest version
v_docs AS (
    SELECT game_id, try_cast(season AS BIGINT) AS season, source_url, ingested_at, v_rank, v_time, v_path,
           json_transform(raw_json,
               '{"homeTeam": {"id": "BIGINT"}, "awayTeam": {"id": "BIGINT"}, "plays": ["JSON"]}') AS d
    FROM versions
    WHERE json_valid(raw_json)
),
v_plays AS (
    SELECT game_id, season, source_url, ingested_at, v_rank, v_time, v_path, d.homeTeam.id AS home_team_id,
           d.awayTeam.id AS away_team_id, unnest(d.plays) AS pj, generate_subscripts(d.plays, 1) - 1 AS play_index
    FROM v_docs
),
v_typed AS (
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
        "winningPlayerId": "BIGINT", "losingPlayerId": "BIGINT", "playerId": "BIGINT"}') AS det,
        json_extract(pj, '$.details')::VARCHAR AS details_json
    FROM v_plays
),
v_shaped AS (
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
           details_json, source_url, ingested_at, play_index, v_rank, v_time, v_path
    FROM v_typed
    WINDOW w AS (PARTITION BY game_id, v_rank, v_path ORDER BY p.sortOrder ASC NULLS FIRST, play_index ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
v_good AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, v_rank, v_path, event_id ORDER BY play_index DESC) AS rn
        FROM v_shaped
    )
    WHERE rn = 1 AND game_id IS NOT NULL AND event_id IS NOT NULL AND sort_order IS NOT NULL
      AND event_type IS NOT NULL
),
vevents AS (
    SELECT * EXCLUDE (rn2) FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id, event_id
                                     ORDER BY v_rank DESC, v_time DESC NULLS LAST, v_path DESC NULLS LAST) AS rn2
        FROM v_good
    )
    WHERE rn2 = 1
)
