"""Small payload documents built by the tests (made up for the tests)."""

import json


def play(event_id, sort_order, type_key, details=None, situation="1551", period=1, clock="00:10", **extra):
    p = {
        "eventId": event_id,
        "sortOrder": sort_order,
        "typeCode": 500,
        "typeDescKey": type_key,
        "situationCode": situation,
        "homeTeamDefendingSide": "left",
        "periodDescriptor": {"number": period, "periodType": "REG", "maxRegulationPeriods": 3},
        "timeInPeriod": clock,
        "timeRemaining": "19:50",
    }
    if details is not None:
        p["details"] = details
    for k, v in extra.items():
        if v is None:
            p.pop(k, None)
        else:
            p[k] = v
    return p


def payload(game_id, plays, home=10, away=20, roster=None, game_date="2024-02-07"):
    doc = {
        "id": game_id,
        "season": 20232024,
        "gameType": 2,
        "gameDate": game_date,
        "homeTeam": {"id": home, "abbrev": "HOM"},
        "awayTeam": {"id": away, "abbrev": "AWY"},
        "plays": plays,
    }
    if roster is not None:
        doc["rosterSpots"] = roster
    return json.dumps(doc)
