from pyspark.sql import functions as F

from rinkframe.functions.game_state import strength_columns, with_score_state, with_strength_state
from rinkframe.functions.json_paths import document_paths
from rinkframe.functions.labels import clock_seconds, zone_label
from rinkframe.functions.spatial import fold_half_rink, grid_limits, with_grid_bins


def test_strength_state_examples(spark):
    rows = [
        ("1451", 10, 10, 20),  # home owner: 5 home skaters vs 4 away
        ("0651", 20, 10, 20),  # away owner, away goalie pulled
        ("1541", 10, 10, 20),
        ("1551", None, 10, 20),  # NULL owner counts as away
        ("15A1", 10, 10, 20),
        ("651", 20, 10, 20),  # padded to 0651
        ("15510", 10, 10, 20),  # cut to 1551
        ("", 10, 10, 20),
        (None, 10, 10, 20),
    ]
    df = spark.createDataFrame(rows, "situation_code string, event_owner_team_id long, home_team_id long, away_team_id long")
    got = [r.owner_strength_state for r in with_strength_state(df).collect()]
    assert got == ["PP_5v4", "EN_PP_6v5", "SH_4v5", "EV_5v5", None, "EN_PP_6v5", "EV_5v5", "EN_EV_0v0", None]


def test_strength_columns_invert_the_label(spark):
    df = spark.createDataFrame([("EN_PP_6v5",), ("SH_4v5",), ("EV_5v5",), (None,), ("XX",)], "s string")
    parts = strength_columns(F.col("s"))
    got = df.select(*[parts[k].alias(k) for k in parts]).collect()
    assert [tuple(r) for r in got] == [
        (True, "PP", 6, 5, "Power Play"),
        (False, "SH", 4, 5, "Short Handed"),
        (False, "EV", 5, 5, "Even Strength"),
        (False, None, None, None, "Other"),
        (False, None, None, None, "Other"),
    ]


def test_score_state(spark):
    rows = [(10, 10, 20, 2, 1), (20, 10, 20, 2, 1), (10, 10, 20, None, None), (99, 10, 20, 1, 0), (None, 10, 20, 1, 0)]
    df = spark.createDataFrame(rows, "event_owner_team_id long, home_team_id long, away_team_id long, home_score int, away_score int")
    assert [r.score_state for r in with_score_state(df).collect()] == ["Leading", "Trailing", "Tied", None, None]


def test_grid_bins_clip_and_keep_null(spark):
    df = spark.createDataFrame([(100, 42), (-150, 61), (None, None), (0, 0), (-100, -43)], "x int, y int")
    got = [(r.x_bin, r.y_bin) for r in with_grid_bins(df).collect()]
    assert got == [(40, 16), (0, 17), (None, None), (20, 8), (0, 0)]


def test_fold_matches_a_brute_force(spark):
    cells = [(x, y) for x in range(0, 41, 3) for y in range(0, 18, 4)] + [(None, None)]
    df = spark.createDataFrame(cells, "x_bin int, y_bin int")
    limits = grid_limits(df)
    got = {(r.x_bin, r.y_bin): (r.rink_x, r.rink_y, r.viz_rink_x, r.viz_rink_y)
           for r in fold_half_rink(df, limits).collect()}
    max_x = max(c[0] for c in cells if c[0] is not None)
    max_y = max(c[1] for c in cells if c[1] is not None)
    center = max_x // 2
    for x, y in cells:
        if x is None:
            assert got[(None, None)] == (None, None, None, None)
            continue
        rx, ry = (max_y - y, max_x - x) if x > center else (y, x)
        vx = 0.5 if rx == 0 else rx - 0.5 if rx == max_y else float(rx)
        vy = 0.5 if ry == 0 else 2.5 if ry == 2 else ry - 0.5 if ry == center else float(ry)
        assert got[(x, y)] == (rx, ry, vx, vy)


def test_limits_of_no_binned_rows_are_empty(spark):
    df = spark.createDataFrame([(None, None)], "x_bin int, y_bin int")
    assert grid_limits(df).count() == 0


def test_zone_label_and_clock(spark):
    df = spark.createDataFrame([("O", "05:07"), ("o", "5:07"), (" O", "xx"), (None, None), ("N", "20:00")], "z string, c string")
    got = df.select(zone_label(F.col("z")).alias("l"), clock_seconds(F.col("c")).alias("s")).collect()
    assert [(r.l, r.s) for r in got] == [("Offensive", 307), ("Unknown", 307), ("Unknown", None),
                                         ("Unknown", None), ("Neutral", 1200)]


def test_document_paths_kinds():
    doc = '{"a": 1, "b": [{"x": 1.5}, {"x": 2, "n": null}], "c": {"default": "Ann"}, "d": "t", "e": true, "f": 1e3}'
    got = {(p, k) for p, k, _ in document_paths(doc)}
    assert got == {
        ("a", "integer"), ("b", "array"), ("b[]", "object"), ("b[].x", "decimal"), ("b[].x", "integer"),
        ("b[].n", "null"), ("c", "object"), ("c.default", "string"), ("d", "string"), ("e", "boolean"),
        ("f", "decimal"),
    }
    leads = [p for p, _, lead in document_paths(doc) if lead]
    assert sorted(leads) == sorted({p for p, _ in got})
    assert document_paths('{"a": 1') is None
    assert document_paths("") is None
    assert document_paths("<html>") is None
