"""Marts: teammate head-to-heads, standings trajectory, lap pace and the season
scorecard.

Pairs are formed per weekend and team (``pair_within_group``); driver 1 is the side
with the smaller driver id. Weekend labels come from ``dim_races`` by a left join, so
a fact row without a calendar entry stays, with NULL labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.pairing import decide, pair_within_group, winning_side
from pitwall.functions.rounding import div_round, mean_rounded, round_half_away
from pitwall.schemas import PAIRING, WEEKEND

# Reference thresholds, as parameters with these defaults.
PIT_LIMIT_S = 120.0  # stops at or above this many seconds are dropped before pairing
LAP_CUT_FACTOR = (3, 2)  # keep laps at most 3/2 of the weekend median
CONSISTENCY_CAP = (6, 100)  # IQR/median ratio at which the consistency score reaches 0

DRIVER_FIELDS = ["driver_id", "driver_code", "driver_name"]


def _labels(df: DataFrame, races: DataFrame) -> DataFrame:
    return df.join(races.select(*WEEKEND, "round_label", "locality"), WEEKEND, "left")


def classify_status(results: DataFrame, status_lookup: DataFrame) -> DataFrame:
    """Adds ``dnf_category``: exact-text lookup; unknown or NULL statuses finish."""
    lookup = status_lookup.select("status", F.col("category").alias("_category"))
    return results.join(lookup, "status", "left").withColumn(
        "dnf_category", F.coalesce(F.col("_category"), F.lit("finished"))
    ).drop("_category")


def _side(prefix: str, struct: str, fields: dict[str, str]) -> list[Column]:
    return [F.col(f"{struct}.{src}").alias(f"{prefix}{dst}") for src, dst in fields.items()]


def mart_qualifying_h2h(stg_qualifying: DataFrame, races: DataFrame) -> DataFrame:
    cols = DRIVER_FIELDS + ["constructor_name", "best_time_ms", "position"]
    pairs = pair_within_group(stg_qualifying, WEEKEND + ["constructor_id"], cols)
    t1, t2 = F.col("d1.best_time_ms"), F.col("d2.best_time_ms")
    c1, c2 = F.col("d1.driver_code"), F.col("d2.driver_code")
    out = pairs.select(
        *WEEKEND,
        "constructor_id",
        F.col("d1.constructor_name").alias("constructor_name"),
        *_side("driver_1_", "d1", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        *_side("driver_2_", "d2", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        t1.alias("driver_1_time_ms"),
        t2.alias("driver_2_time_ms"),
        F.col("d1.position").alias("driver_1_pos"),
        F.col("d2.position").alias("driver_2_pos"),
        (t1 - t2).alias("gap_ms"),
        decide(t1 < t2, t2 < t1, c1, c2).alias("faster_driver_code"),
        (t1.isNotNull() & t2.isNotNull()).alias("both_set_time"),
    )
    out = _labels(out, races)
    return out.select(
        *WEEKEND,
        "constructor_id",
        "constructor_name",
        "driver_1_id",
        "driver_1_code",
        "driver_1_name",
        "driver_2_id",
        "driver_2_code",
        "driver_2_name",
        "driver_1_time_ms",
        "driver_2_time_ms",
        "driver_1_pos",
        "driver_2_pos",
        "round_label",
        "locality",
        "gap_ms",
        "faster_driver_code",
        "both_set_time",
    )


def _result_h2h(classified: DataFrame, races: DataFrame, winner_column: str) -> DataFrame:
    cols = DRIVER_FIELDS + [
        "constructor_name",
        "grid",
        "finish_position",
        "points",
        "status",
        "dnf_category",
        "laps_completed",
    ]
    pairs = pair_within_group(classified, WEEKEND + ["constructor_id"], cols)
    f1, f2 = F.col("d1.finish_position"), F.col("d2.finish_position")
    l1, l2 = F.col("d1.laps_completed"), F.col("d2.laps_completed")
    c1, c2 = F.col("d1.driver_code"), F.col("d2.driver_code")
    side = winning_side(f1, f2, l1, l2)
    winner = decide(side == 1, side == 2, c1, c2)
    side_fields = {
        "grid": "grid",
        "finish_position": "finish",
        "points": "points",
        "status": "status",
        "dnf_category": "dnf_category",
        "laps_completed": "laps",
    }
    out = pairs.select(
        *WEEKEND,
        "constructor_id",
        F.col("d1.constructor_name").alias("constructor_name"),
        *_side("driver_1_", "d1", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        *_side("driver_2_", "d2", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        *_side("driver_1_", "d1", side_fields),
        *_side("driver_2_", "d2", side_fields),
        winner.alias(winner_column),
        (f1 - F.col("d1.grid")).alias("driver_1_places_gained"),
        (f2 - F.col("d2.grid")).alias("driver_2_places_gained"),
    )
    out = _labels(out, races)
    side_cols = [f"driver_{n}_{s}" for n in (1, 2) for s in side_fields.values()]
    return out.select(
        *WEEKEND,
        "constructor_id",
        "constructor_name",
        "driver_1_id",
        "driver_1_code",
        "driver_1_name",
        "driver_2_id",
        "driver_2_code",
        "driver_2_name",
        *side_cols,
        "round_label",
        "locality",
        winner_column,
        "driver_1_places_gained",
        "driver_2_places_gained",
    )


def mart_race_h2h(classified_results: DataFrame, races: DataFrame) -> DataFrame:
    """Race head-to-head; ``classified_results`` is ``classify_status`` output."""
    return _result_h2h(classified_results, races, "race_winner_code")


def mart_sprint_h2h(classified_sprints: DataFrame, races: DataFrame) -> DataFrame:
    return _result_h2h(classified_sprints, races, "sprint_winner_code")


def mart_pit_stop_h2h(
    stg_pit_stops: DataFrame, stg_results: DataFrame, races: DataFrame, limit_s: float = PIT_LIMIT_S
) -> DataFrame:
    """Teammates' stops with equal stop numbers, compared on lap and duration.

    Stops at or above ``limit_s`` are dropped before pairing, so an unmatched stop
    vanishes and later stops are not renumbered.
    """
    limit_ms = int(round(limit_s * 1000))
    stops = stg_pit_stops.withColumn("duration_ms", F.round(F.col("pit_duration_s") * 1000).cast("bigint")).where(
        F.col("duration_ms").isNotNull() & (F.col("duration_ms") < limit_ms)
    )
    teams = stg_results.select(*WEEKEND, "driver_id", "driver_code", "driver_name", "constructor_id", "constructor_name")
    stops = stops.join(teams, WEEKEND + ["driver_id"], "inner")
    cols = DRIVER_FIELDS + ["constructor_name", "lap_number", "pit_duration_s", "duration_ms", "stop_number"]
    pairs = pair_within_group(stops, WEEKEND + ["constructor_id", "stop_number"], cols)
    c1, c2 = F.col("d1.driver_code"), F.col("d2.driver_code")
    lap1, lap2 = F.col("d1.lap_number"), F.col("d2.lap_number")
    ms1, ms2 = F.col("d1.duration_ms"), F.col("d2.duration_ms")
    out = pairs.select(
        *WEEKEND,
        "constructor_id",
        F.col("d1.constructor_name").alias("constructor_name"),
        *_side("driver_1_", "d1", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        *_side("driver_2_", "d2", {"driver_id": "id", "driver_code": "code", "driver_name": "name"}),
        F.col("d1.stop_number").alias("driver_1_stop_number"),
        lap1.alias("driver_1_lap"),
        F.col("d1.pit_duration_s").alias("driver_1_pit_duration_s"),
        F.col("d2.stop_number").alias("driver_2_stop_number"),
        lap2.alias("driver_2_lap"),
        F.col("d2.pit_duration_s").alias("driver_2_pit_duration_s"),
        ((ms1 - ms2).cast("double") / 1000.0).alias("pit_duration_diff_s"),
        decide(lap1 < lap2, lap2 < lap1, c1, c2, tie="SAME").alias("pitted_first_code"),
        decide(ms1 < ms2, ms2 < ms1, c1, c2).alias("faster_pit_code"),
    )
    out = _labels(out, races)
    return out.select(
        *WEEKEND,
        "constructor_id",
        "constructor_name",
        "driver_1_id",
        "driver_1_code",
        "driver_1_name",
        "driver_2_id",
        "driver_2_code",
        "driver_2_name",
        "driver_1_stop_number",
        "driver_1_lap",
        "driver_1_pit_duration_s",
        "driver_2_stop_number",
        "driver_2_lap",
        "driver_2_pit_duration_s",
        "round_label",
        "locality",
        "pit_duration_diff_s",
        "pitted_first_code",
        "faster_pit_code",
    )


def mart_points_trajectory(stg_driver_standings: DataFrame, races: DataFrame) -> DataFrame:
    """Standings after each weekend, as published (already cumulative)."""
    out = _labels(stg_driver_standings, races)
    return out.select(
        *WEEKEND,
        "driver_id",
        "driver_code",
        "driver_name",
        "constructor_id",
        "standings_position",
        "cumulative_points",
        "wins",
        "round_label",
        "locality",
    )


def mart_lap_pace(stg_laps: DataFrame, stg_results: DataFrame, races: DataFrame) -> DataFrame:
    """Timed laps of drivers with a result, at most 1.5 x the weekend's median lap.

    The median is exact, over the whole field's kept laps of the weekend, computed on
    integer milliseconds; the cut compares integers
    (2 x lap_ms x 2 <= 3 x (2 x median)), so no float rounding moves a lap across it.

    Every step needs the laps of a weekend together and nothing more. Merged laps lie together
    by weekend (see ``flatten_lap_pages``), and stay there: the only join key is the weekend,
    and each lap is matched with its driver among the few entries of that weekend.
    """
    num, den = LAP_CUT_FACTOR
    fields = [F.col("driver_id").alias("_driver"), "driver_code", "constructor_id", "constructor_name"]
    entries = _labels(stg_results.select(*WEEKEND, *fields), races)
    laps = stg_laps.where(F.col("lap_time_s").isNotNull()).select(*WEEKEND, "driver_id", "lap_number", "position", "lap_time_s")
    # A range of one value is no join key, unlike an equality, which would deal out all laps again.
    laps = laps.join(entries, WEEKEND).where(F.col("driver_id").between(F.col("_driver"), F.col("_driver")))
    laps = laps.withColumn("lap_ms", round_half_away(F.col("lap_time_s") * 1000))
    median = F.percentile("lap_ms", F.lit(0.5)).over(Window.partitionBy(*WEEKEND))
    kept = laps.withColumn("median_x2", F.floor(median * 2 + 0.5)).where(
        F.col("lap_ms") * (2 * den) <= F.col("median_x2") * num
    )
    return kept.select(
        *WEEKEND,
        "lap_number",
        "driver_id",
        "driver_code",
        "constructor_id",
        "constructor_name",
        "lap_time_s",
        "position",
        "round_label",
        "locality",
    )


def mart_lap_pace_summary(lap_pace: DataFrame) -> DataFrame:
    """Per weekend and driver: lap statistics to the millisecond and a 0-100
    consistency score.

    Quantiles are exact continuous percentiles of integer milliseconds (multiples of
    a quarter), then rounded half away from zero. IQR and the score use the rounded
    values. The mean and the sample standard deviation come from integer sums, so the
    only inexact step is one final square root.
    """
    cap_num, cap_den = CONSISTENCY_CAP
    ms = round_half_away(F.col("lap_time_s") * 1000)
    grouped = lap_pace.withColumn("ms", ms).groupBy(
        *WEEKEND, "driver_id", "driver_code", "constructor_id", "constructor_name", "round_label", "locality"
    )
    stats = grouped.agg(
        F.count(F.lit(1)).alias("lap_count"),
        F.sum("ms").alias("sum_ms"),
        F.sum(F.col("ms") * F.col("ms")).alias("sum_sq"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.percentile(F.col("ms"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    n = F.col("lap_count")
    p25 = round_half_away(F.col("q")[0])
    med = round_half_away(F.col("q")[1])
    p75 = round_half_away(F.col("q")[2])
    iqr = p75 - p25
    variance = (n * F.col("sum_sq") - F.col("sum_ms") * F.col("sum_ms")).cast("double") / (n * (n - 1)).cast("double")
    stddev_ms = F.when(n > 1, round_half_away(F.sqrt(variance)))
    # score x 10 = max(0, 1000 - 1000 * (iqr / med) * cap_den / cap_num), rounded.
    score_num = med * (1000 * cap_num) - iqr * (1000 * cap_den)
    score_den = med * cap_num
    score10 = F.when(score_num <= 0, F.lit(0)).otherwise(div_round(score_num, score_den))
    s = stats.select(
        "*",
        p25.alias("p25_ms"),
        med.alias("median_ms"),
        p75.alias("p75_ms"),
        stddev_ms.alias("stddev_ms"),
        F.when(med > 0, score10).alias("score10"),
    )
    return s.select(
        *WEEKEND,
        "round_label",
        "locality",
        "driver_id",
        "driver_code",
        "constructor_id",
        "constructor_name",
        "lap_count",
        mean_rounded(F.col("sum_ms"), n, 3, 1000).alias("avg_lap_s"),
        (F.col("median_ms") / 1000.0).alias("median_lap_s"),
        (F.col("stddev_ms") / 1000.0).alias("stddev_lap_s"),
        (F.col("p25_ms") / 1000.0).alias("p25_lap_s"),
        (F.col("p75_ms") / 1000.0).alias("p75_lap_s"),
        (F.col("min_ms") / 1000.0).alias("fastest_lap_s"),
        (F.col("max_ms") / 1000.0).alias("slowest_lap_s"),
        ((F.col("p75_ms") - F.col("p25_ms")) / 1000.0).alias("iqr_s"),
        (F.col("score10") / 10.0).alias("consistency_score"),
    )


def _eq(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False))


def mart_season_summary(
    quali: DataFrame, race: DataFrame, pits: DataFrame, sprint: DataFrame
) -> DataFrame:
    """Season scorecard per pairing, anchored on the race mart.

    Each mart is aggregated to one row per pairing first (a partial aggregate), and
    only those small aggregates are joined, null-safely on the pairing key, since
    NULL codes group together.
    """
    race_agg = race.groupBy(*PAIRING).agg(
        F.count_if(_eq("race_winner_code", "driver_1_code")).alias("d1_race_wins"),
        F.count_if(_eq("race_winner_code", "driver_2_code")).alias("d2_race_wins"),
        F.sum("driver_1_points").alias("d1_total_points"),
        F.sum("driver_2_points").alias("d2_total_points"),
        F.count(F.lit(1)).alias("total_rounds"),
        F.count_if(F.col("driver_1_dnf_category") != "finished").alias("d1_dnfs"),
        F.count_if(F.col("driver_2_dnf_category") != "finished").alias("d2_dnfs"),
    )
    quali_agg = (
        quali.where(F.col("both_set_time"))
        .groupBy(*PAIRING)
        .agg(
            F.count_if(_eq("faster_driver_code", "driver_1_code")).alias("d1_quali_wins"),
            F.count_if(_eq("faster_driver_code", "driver_2_code")).alias("d2_quali_wins"),
        )
    )
    ms1 = F.round(F.col("driver_1_pit_duration_s") * 1000).cast("bigint")
    ms2 = F.round(F.col("driver_2_pit_duration_s") * 1000).cast("bigint")
    pit_agg = pits.groupBy(*PAIRING).agg(
        mean_rounded(F.sum(ms1), F.count(ms1), 2, 1000).alias("d1_avg_pit"),
        mean_rounded(F.sum(ms2), F.count(ms2), 2, 1000).alias("d2_avg_pit"),
    )
    sprint_agg = sprint.groupBy(*PAIRING).agg(
        F.count_if(_eq("sprint_winner_code", "driver_1_code")).alias("d1_sprint_wins"),
        F.count_if(_eq("sprint_winner_code", "driver_2_code")).alias("d2_sprint_wins"),
        F.sum("driver_1_points").alias("d1_sprint_points"),
        F.sum("driver_2_points").alias("d2_sprint_points"),
        F.count_if(F.col("driver_1_grid") < F.col("driver_2_grid")).alias("d1_sprint_quali_wins"),
        F.count_if(F.col("driver_2_grid") < F.col("driver_1_grid")).alias("d2_sprint_quali_wins"),
        F.count(F.lit(1)).alias("sprint_rounds"),
    )

    def attach(base: DataFrame, other: DataFrame) -> DataFrame:
        o = other.select(*[F.col(k).alias(f"_{k}") for k in PAIRING], *[c for c in other.columns if c not in PAIRING])
        cond = [base[k].eqNullSafe(o[f"_{k}"]) for k in PAIRING]
        return base.join(o, cond, "left").drop(*[f"_{k}" for k in PAIRING])

    s = attach(attach(attach(race_agg, quali_agg), pit_agg), sprint_agg)
    zero = {
        "d1_quali_wins": 0,
        "d2_quali_wins": 0,
        "d1_total_points": 0.0,
        "d2_total_points": 0.0,
        "d1_avg_pit": 0.0,
        "d2_avg_pit": 0.0,
        "d1_sprint_wins": 0,
        "d2_sprint_wins": 0,
        "d1_sprint_points": 0.0,
        "d2_sprint_points": 0.0,
        "d1_sprint_quali_wins": 0,
        "d2_sprint_quali_wins": 0,
        "sprint_rounds": 0,
    }
    s = s.fillna(zero)
    c1, c2 = F.col("driver_1_code"), F.col("driver_2_code")

    def more(a: str, b: str) -> Column:
        return decide(F.col(a) > F.col(b), F.col(b) > F.col(a), c1, c2)

    def fewer(a: str, b: str) -> Column:
        return decide(F.col(a) < F.col(b), F.col(b) < F.col(a), c1, c2)

    both_pitted = (F.col("d1_avg_pit") > 0) & (F.col("d2_avg_pit") > 0)
    pit_verdict = F.when(both_pitted, fewer("d1_avg_pit", "d2_avg_pit")).otherwise(F.lit("TIE"))
    return s.select(
        *PAIRING,
        F.col("d1_quali_wins").cast("bigint"),
        F.col("d1_race_wins").cast("bigint"),
        F.col("d1_total_points").cast("double"),
        F.col("d1_dnfs").cast("bigint"),
        F.col("d1_avg_pit").cast("double"),
        F.col("d1_sprint_wins").cast("bigint"),
        F.col("d1_sprint_points").cast("double"),
        F.col("d1_sprint_quali_wins").cast("bigint"),
        F.col("d2_quali_wins").cast("bigint"),
        F.col("d2_race_wins").cast("bigint"),
        F.col("d2_total_points").cast("double"),
        F.col("d2_dnfs").cast("bigint"),
        F.col("d2_avg_pit").cast("double"),
        F.col("d2_sprint_wins").cast("bigint"),
        F.col("d2_sprint_points").cast("double"),
        F.col("d2_sprint_quali_wins").cast("bigint"),
        F.col("total_rounds").cast("bigint"),
        F.col("sprint_rounds").cast("bigint"),
        more("d1_quali_wins", "d2_quali_wins").alias("quali_verdict"),
        more("d1_race_wins", "d2_race_wins").alias("race_verdict"),
        more("d1_total_points", "d2_total_points").alias("points_verdict"),
        fewer("d1_dnfs", "d2_dnfs").alias("reliability_verdict"),
        pit_verdict.alias("pit_verdict"),
        more("d1_sprint_wins", "d2_sprint_wins").alias("sprint_race_verdict"),
        more("d1_sprint_quali_wins", "d2_sprint_quali_wins").alias("sprint_quali_verdict"),
    )


def mart_season_narrative(recap_cache: DataFrame) -> DataFrame:
    """Serving copy of the recap cache, every row as stored."""
    return recap_cache.select(
        *PAIRING, "narrative_text", "model_id", "prompt_hash", F.col("generated_at").cast("timestamp_ntz")
    )
