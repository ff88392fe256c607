"""Gold data-quality suite: one audit row per check, plus failing-row samples.

Each fact is scanned once: every per-row check is a ``count_if`` of one
aggregate, and the key-uniqueness and silver row-count checks are scalar
subqueries of the same plan.  Status is PASS at zero failures, otherwise the
check's severity; no check ever stops a run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.documents import parsed_document
from rinkframe.functions.game_state import padded_situation_code
from rinkframe.operators.events import SHOT_TYPES, add_missing_event_type_lc
from rinkframe.operators.facts import FACT_KEYS
from rinkframe.sources.schemas import GAME_RESULT
from rinkframe.sources.store import write_scratch

FACT_LAYER, KPI_LAYER = "gold_fact", "gold_kpi"
VALID_ZONES = ("O", "D", "N")
# loose coordinate sanity bounds (feet), wider than the rink on purpose
X_BOUNDS, Y_BOUNDS = (-110.0, 110.0), (-60.0, 60.0)
SAMPLES_PER_CHECK = 50
BASE_NOT_NULL = ("season", "game_id", "event_id", "event_type", "event_owner_team_id", "situation_code")
PK_TEST = "pk_unique_season_game_id_event_id"
ROWCOUNT_TEST = "rowcount_matches_silver_filtered"
KPI_TABLES = (
    "kpi_goalie_location_grid",
    "kpi_penalties_taken_drawn",
    "kpi_blocks_vs_sog",
    "kpi_player_shot_miss_map",
    "kpi_hits_60_by_state",
)


@dataclass(frozen=True)
class FactChecks:
    """What the suite checks on one fact table."""

    silver_types: tuple[str, ...]
    not_null: tuple[str, ...]
    check_minutes: bool = False


FACT_CHECKS = {
    "fact_shot_attempt": FactChecks(SHOT_TYPES, (*BASE_NOT_NULL, "shooter_player_id", "goalie_player_id")),
    "fact_penalty": FactChecks(("penalty",), (*BASE_NOT_NULL, "penalized_player_id", "penalty_minutes"), True),
    "fact_hit": FactChecks(("hit",), (*BASE_NOT_NULL, "hitter_player_id")),
}


def row_checks(spec: FactChecks) -> dict[str, tuple[Column, str]]:
    """Per-row failure conditions (test name -> (condition, note))."""
    checks: dict[str, tuple[Column, str]] = {
        f"null_check_{c}": (F.col(c).isNull(), f"NULL {c}") for c in spec.not_null
    }
    zone = F.col("zone_code")
    checks["domain_zone_code"] = (
        zone.isNotNull() & ~zone.isin(*VALID_ZONES), "allowed values O, D, N; NULL passes"
    )
    code = F.col("situation_code")
    checks["format_situation_code_4digits"] = (
        code.isNotNull() & ~padded_situation_code(code).rlike("^[0-9]{4}$"),
        "padded code must be four digits; NULL passes",
    )
    if spec.check_minutes:
        m = F.col("penalty_minutes")
        checks["penalty_minutes_positive"] = (m.isNull() | (m <= 0), "NULL or non-positive minutes")
    x, y = F.col("x"), F.col("y")
    checks["xy_bounds_check"] = (
        (x.isNotNull() & ((x < X_BOUNDS[0]) | (x > X_BOUNDS[1])))
        | (y.isNotNull() & ((y < Y_BOUNDS[0]) | (y > Y_BOUNDS[1]))),
        f"x in [{X_BOUNDS[0]:g}, {X_BOUNDS[1]:g}], y in [{Y_BOUNDS[0]:g}, {Y_BOUNDS[1]:g}]; NULL passes",
    )
    checks["ingested_at_not_null"] = (F.col("ingested_at").isNull(), None)
    return checks


def _result(test: str, severity: str, fail: Column, total: Column, notes: Column) -> Column:
    return F.struct(
        F.lit(test).alias("test_name"),
        F.lit(severity).alias("severity"),
        fail.cast("long").alias("fail_count"),
        total.cast("long").alias("total_count"),
        notes.cast("string").alias("notes"),
    )


def duplicate_key_rows(df: DataFrame, keys: Sequence[str] = FACT_KEYS, null_groups: bool = False) -> DataFrame:
    """Every row of every duplicated key, with ``copies``.

    By default NULL keys never match; with ``null_groups`` NULLs group together,
    as the uniqueness check counts them.
    """
    source = df if null_groups else df.dropna(subset=list(keys))
    dups = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    if not null_groups:
        return df.join(dups, list(keys), "inner")
    cond = None
    for k in keys:
        c = F.col(f"f.{k}").eqNullSafe(F.col(f"d.{k}"))
        cond = c if cond is None else cond & c
    # Stored first: the few repeated keys are sent to the table, which is not shuffled.
    joined = df.alias("f").join(write_scratch(dups).alias("d"), cond, "inner")
    return joined.select(*[F.col(f"f.{c}") for c in df.columns], F.col("d.copies"))


def fact_check_results(name: str, fact: DataFrame, events: DataFrame) -> DataFrame:
    spec = FACT_CHECKS[name]
    checks = row_checks(spec)
    silver = add_missing_event_type_lc(events).where(F.col("event_type_lc").isin(*spec.silver_types))
    silver_rows = silver.select(F.count(F.lit(1))).scalar()
    dup_groups = (
        fact.groupBy(*FACT_KEYS).agg(F.count(F.lit(1)).alias("n")).select(F.count_if(F.col("n") > 1)).scalar()
    )
    session_tz = fact.sparkSession.conf.get("spark.sql.session.timeZone")
    newest_utc = F.to_utc_timestamp(F.max("ingested_at"), session_tz)
    agg = fact.agg(
        F.count(F.lit(1)).alias("total"),
        # UTC ISO-8601 text, the same whatever the session time zone
        F.date_format(newest_utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("max_ingested_at"),
        *[F.count_if(cond).alias(f"f_{i}") for i, (cond, _) in enumerate(checks.values())],
    )
    total = F.col("total")
    results = [
        _result(ROWCOUNT_TEST, "WARN", F.abs(total - silver_rows), silver_rows,
                F.format_string("silver rows of its types=%d, fact rows=%d", silver_rows, total)),
        _result(PK_TEST, "FAIL", dup_groups, total,
                F.format_string("%d duplicated key groups over (season, game_id, event_id)", dup_groups)),
    ]
    for i, (test, (_, note)) in enumerate(checks.items()):
        if test == "ingested_at_not_null":
            notes = F.concat(F.lit("newest ingested_at="), F.coalesce(F.col("max_ingested_at"), F.lit("none")))
        else:
            notes = F.lit(note)
        results.append(_result(test, "WARN", F.col(f"f_{i}"), total, notes))
    return agg.select(F.lit(FACT_LAYER).alias("layer"), F.lit(name).alias("table_name"),
                      F.inline(F.array(*results)))


def kpi_check_results(name: str, kpi: DataFrame | None) -> DataFrame:
    """``non_empty`` for a present table; ``table_exists`` (FAIL) for a missing one."""
    if kpi is None:
        raise ValueError("use missing_kpi_result for absent tables")
    n = F.col("n")
    res = _result("non_empty", "WARN", F.when(n > 0, 0).otherwise(1), n, F.format_string("rows=%d", n))
    return kpi.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(KPI_LAYER).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(res))
    )


def missing_kpi_result(spark, name: str) -> DataFrame:
    res = _result("table_exists", "FAIL", F.lit(1), F.lit(None), F.lit("KPI table missing"))
    return spark.range(1).select(
        F.lit(KPI_LAYER).alias("layer"), F.lit(name).alias("table_name"), F.inline(F.array(res))
    )


def dq_results(
    facts: Mapping[str, DataFrame],
    kpis: Mapping[str, DataFrame | None],
    events: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """All audit rows of one run: 3 facts x their checks, then one row per KPI table."""
    parts = [fact_check_results(name, df, events) for name, df in facts.items()]
    for name, df in kpis.items():
        parts.append(kpi_check_results(name, df) if df is not None else missing_kpi_result(events.sparkSession, name))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    fail, total = F.col("fail_count"), F.col("total_count")
    return rows.select(
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "layer",
        "table_name",
        "test_name",
        F.when(fail == 0, "PASS").otherwise(F.col("severity")).alias("status"),
        "fail_count",
        "total_count",
        F.when(total > 0, fail / total).cast("double").alias("fail_rate"),
        "notes",
    )


def failure_samples(facts: Mapping[str, DataFrame], run_ts: datetime,
                    per_check: int = SAMPLES_PER_CHECK) -> DataFrame:
    """Up to ``per_check`` failing rows per (table, check), smallest keys first.

    Each fact is scanned once: a row carries the names of the checks it fails.
    The per-check limit is a ``row_number`` filter, which Spark plans with a
    map-side group limit, so a check that fails on most rows still ships only
    ``per_check`` rows per task to the final sort.  Only rows that are kept become text.
    """
    order = [F.col(c).asc_nulls_first() for c in (*FACT_KEYS, "sort_order")]
    w = Window.partitionBy("test_name").orderBy(*order)
    parts = []
    for name, fact in facts.items():
        checks = row_checks(FACT_CHECKS[name])
        failing = F.array_compact(F.array(*[F.when(cond, F.lit(test)) for test, (cond, _) in checks.items()]))
        rows = fact.select(*fact.columns, F.explode(failing).alias("test_name"))
        dups = duplicate_key_rows(fact, null_groups=True).select(*fact.columns, F.lit(PK_TEST).alias("test_name"))
        top = rows.unionByName(dups).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_check)
        parts.append(top.select(
            F.lit(name).alias("table_name"), "test_name", *FACT_KEYS,
            F.struct(*[F.col(c) for c in fact.columns]).cast("string").alias("sample_str"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.select(
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
        "table_name",
        "test_name",
        F.col("season").cast("string").alias("season"),
        F.col("game_id").cast("string").alias("game_id"),
        F.col("event_id").cast("string").alias("event_id"),
        "sample_str",
    )


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    return duplicate_key_rows(fact).select(*FACT_KEYS, "sort_order", "event_type", "copies")


def dq_run_report(results: DataFrame, run_ts: datetime) -> DataFrame:
    """One run's rows by status (WARN, PASS, FAIL) and failures, both descending.

    The window spans one run's audit rows, a fixed few dozen.
    """
    run = results.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))
    w = Window.orderBy(
        F.col("status").desc(), F.col("fail_count").desc(), F.col("table_name"), F.col("test_name")
    )
    return run.select(F.row_number().over(w).cast("int").alias("position"), *results.columns)


def final_score_audit(bronze: DataFrame, shots: DataFrame) -> DataFrame:
    """Recorded goals of every finished game beside its official score.

    A shootout win counts as one goal of the winner.  ``matches`` is NULL if a score or
    a team id is missing; goals without an owner count for nobody.
    """
    games = (
        bronze.select(F.col("season").try_cast("long").alias("season"), "game_id", parsed_document("raw_json", GAME_RESULT).alias("game"))
        .where("game.gameState = 'OFF'")
        .select("season", "game_id", "game.homeTeam", "game.awayTeam", F.col("game.periodDescriptor.periodType").alias("ended"))
    )
    counted = (F.col("is_goal") == 1) & F.coalesce(F.col("period_type") != "SO", F.lit(True))
    goals = shots.where(counted).groupBy("game_id", "event_owner_team_id").count()
    goals = goals.groupBy("game_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("event_owner_team_id").isNotNull(), F.struct("event_owner_team_id", "count")))).alias("goals")
    )

    def side(own: str, other: str) -> Column:
        team = F.col(own)
        won = (F.col("ended") == "SO") & (team["score"] > F.col(other)["score"])
        recorded = F.coalesce(F.try_element_at("goals", team["id"]), F.lit(0)) + F.when(won, 1).otherwise(0)
        return F.when(team["id"].isNotNull(), recorded)

    scored = games.join(goals, "game_id", "left").select(
        "season", "game_id", F.col("homeTeam.score").alias("home_score"), F.col("awayTeam.score").alias("away_score"),
        side("homeTeam", "awayTeam").alias("home_goals"), side("awayTeam", "homeTeam").alias("away_goals"),
    )
    differences = F.abs(F.col("home_score") - F.col("home_goals")) + F.abs(F.col("away_score") - F.col("away_goals"))
    return scored.withColumn("matches", differences == 0)


def audit_drift(results: DataFrame, previous: datetime, current: datetime) -> DataFrame:
    """Two runs of the audit side by side, check by check."""

    def run(at: datetime, prefix: str) -> DataFrame:
        rows = results.where(F.col("run_ts") == F.lit(at).cast("timestamp"))
        values = ("run_ts", "status", "fail_count", "fail_rate")
        return rows.select("table_name", "test_name", *[F.col(c).alias(f"{prefix}{c}") for c in values])

    both = run(previous, "previous_").join(run(current, ""), ["table_name", "test_name"])
    return both.select(
        "table_name", "test_name", "previous_run_ts", "run_ts", "previous_status", "status", "previous_fail_count",
        "fail_count", "previous_fail_rate", "fail_rate", (F.col("fail_rate") - F.col("previous_fail_rate")).alias("fail_rate_change"),
    )
