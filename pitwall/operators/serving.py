"""Serving queries behind the head-to-head pages, computed for every pairing at once.

A pairing is ``PAIRING`` = (series_id, season, constructor_id, driver_1_code,
driver_2_code). Each query groups or partitions by it, so one job answers every
pairing; ``sel`` (all five values) narrows the answer to one pairing, and ``K``
columns are always in the output. Long forms use one ``inline`` pass per pair row
instead of one scan per side. Running totals are windows partitioned by pairing and
side, never global.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.pairing import long_form, select_pairing, winning_side
from pitwall.functions.rounding import div_round, mean_rounded
from pitwall.schemas import PAIRING, SEASON

K = PAIRING


def _count_eq(a: str, b: str) -> Column:
    return F.count_if(F.coalesce(F.col(a) == F.col(b), F.lit(False)))


def _codes() -> list[Column]:
    return [F.col("driver_1_code").alias("d1_code"), F.col("driver_2_code").alias("d2_code")]


# ---- pickers -------------------------------------------------------------------


def seasons(quali_h2h: DataFrame) -> DataFrame:
    """Series-seasons available, newest first."""
    return quali_h2h.select(*SEASON).distinct().orderBy("series_id", F.desc("season"))


def constructors(quali_h2h: DataFrame, series_id: str | None = None, season: int | None = None) -> DataFrame:
    df = quali_h2h
    if series_id is not None:
        df = df.where(F.col("series_id") == series_id)
    if season is not None:
        df = df.where(F.col("season") == season)
    return df.select(*SEASON, "constructor_id", "constructor_name").distinct()


def pairings(race_h2h: DataFrame) -> DataFrame:
    """Picker value ``A|B`` and label ``A vs B``, in driver-id order."""
    c1, c2 = F.col("driver_1_code"), F.col("driver_2_code")
    return race_h2h.select(
        *SEASON,
        "constructor_id",
        F.concat(c1, F.lit("|"), c2).alias("pairing_value"),
        F.concat(c1, F.lit(" vs "), c2).alias("pairing_label"),
    ).distinct()


def rounds_available(race_h2h: DataFrame, sel=None) -> DataFrame:
    return select_pairing(race_h2h, sel).select(*K, "round", "round_label").distinct()


# ---- filtered mart rows -----------------------------------------------------------


def quali_filtered(quali_h2h: DataFrame, sel=None) -> DataFrame:
    return select_pairing(quali_h2h, sel)


def race_filtered(race_h2h: DataFrame, sel=None) -> DataFrame:
    return select_pairing(race_h2h, sel)


def sprint_filtered(sprint_h2h: DataFrame, sel=None) -> DataFrame:
    return select_pairing(sprint_h2h, sel)


def pit_filtered(pit_h2h: DataFrame, sel=None) -> DataFrame:
    return select_pairing(pit_h2h, sel)


def season_summary(summary: DataFrame, sel=None) -> DataFrame:
    return select_pairing(summary, sel)


# ---- qualifying -----------------------------------------------------------------


def quali_stats(quali_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(quali_h2h, sel).where(F.col("both_set_time"))
    return rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("total_rounds"),
        _count_eq("faster_driver_code", "driver_1_code").alias("d1_quali_wins"),
        _count_eq("faster_driver_code", "driver_2_code").alias("d2_quali_wins"),
        mean_rounded(F.sum(F.abs("gap_ms")), F.count("gap_ms"), 0).alias("avg_gap_ms"),
    ).select(*K, "total_rounds", "d1_quali_wins", "d2_quali_wins", *_codes(), "avg_gap_ms")


def quali_coverage(quali_h2h: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    """Race rounds against comparable qualifying rounds, per pairing in either mart.

    Both sides are aggregated to one row per pairing before a null-safe full join.
    """
    race = select_pairing(race_h2h, sel).groupBy(*K).agg(F.count_distinct("round").alias("total_race_rounds"))
    quali = (
        select_pairing(quali_h2h, sel)
        .groupBy(*K)
        .agg(F.count_if(F.col("both_set_time")).alias("quali_compared_rounds"))
    )
    q = quali.select(*[F.col(k).alias(f"_{k}") for k in K], "quali_compared_rounds")
    joined = race.join(q, [race[k].eqNullSafe(q[f"_{k}"]) for k in K], "full")
    from_race = F.col("total_race_rounds").isNotNull()
    return joined.select(
        *[F.when(from_race, F.col(k)).otherwise(F.col(f"_{k}")).alias(k) for k in K],
        F.coalesce("total_race_rounds", F.lit(0)).cast("bigint").alias("total_race_rounds"),
        F.coalesce("quali_compared_rounds", F.lit(0)).cast("bigint").alias("quali_compared_rounds"),
    )


def quali_delta(quali_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(quali_h2h, sel).where(F.col("both_set_time"))

    def label(n: int) -> Column:
        return F.concat(
            F.col(f"driver_{n}_code"), F.lit(" ("), F.col(f"driver_{n}_time_ms").cast("string"), F.lit(" ms)")
        )

    return rows.select(
        *K,
        "round",
        "round_label",
        F.abs("gap_ms").alias("gap_abs_ms"),
        "faster_driver_code",
        label(1).alias("d1_label"),
        label(2).alias("d2_label"),
        "gap_ms",
    )


def quali_wins_by_driver(quali_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(quali_h2h, sel).where(
        F.col("both_set_time") & F.col("faster_driver_code").isNotNull() & (F.col("faster_driver_code") != "TIE")
    )
    return rows.groupBy(*K, F.col("faster_driver_code").alias("driver_code")).agg(F.count(F.lit(1)).alias("wins"))


# ---- race ------------------------------------------------------------------------


def race_stats(race_h2h: DataFrame, sel=None) -> DataFrame:
    return (
        select_pairing(race_h2h, sel)
        .groupBy(*K)
        .agg(
            _count_eq("race_winner_code", "driver_1_code").alias("d1_race_wins"),
            _count_eq("race_winner_code", "driver_2_code").alias("d2_race_wins"),
            F.sum("driver_1_points").alias("d1_total_points"),
            F.sum("driver_2_points").alias("d2_total_points"),
        )
        .select(*K, "d1_race_wins", "d2_race_wins", *_codes(), "d1_total_points", "d2_total_points")
    )


def race_wins_by_driver(race_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(race_h2h, sel).where(
        F.col("race_winner_code").isNotNull() & (F.col("race_winner_code") != "TIE")
    )
    return rows.groupBy(*K, F.col("race_winner_code").alias("driver_code")).agg(F.count(F.lit(1)).alias("wins"))


def race_points_swing(race_h2h: DataFrame, sel=None) -> DataFrame:
    swing = F.col("driver_1_points") - F.col("driver_2_points")
    rows = select_pairing(race_h2h, sel).withColumn("points_swing", swing)
    rows = rows.where(F.col("points_swing").isNotNull() & (F.col("points_swing") != 0))
    leader = F.when(F.col("points_swing") > 0, F.col("driver_1_code")).when(
        F.col("points_swing") < 0, F.col("driver_2_code")
    ).otherwise(F.lit("Even"))
    return rows.select(*K, "round", "round_label", "points_swing", leader.alias("points_leader"))


def race_position_gap(race_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(race_h2h, sel)
    winner = F.col("race_winner_code")
    winner_finish = (
        F.when(winner == F.col("driver_1_code"), F.col("driver_1_finish"))
        .when(winner == F.col("driver_2_code"), F.col("driver_2_finish"))
        .otherwise(F.col("driver_1_finish"))
    )
    label = F.concat(F.lit("H2H Winner: "), winner, F.lit(" (P"), winner_finish.cast("string"), F.lit(")"))
    return rows.select(
        *K,
        "round",
        "round_label",
        (F.col("driver_2_finish") - F.col("driver_1_finish")).alias("position_gap"),
        winner.alias("h2h_winner"),
        label.alias("winner_label"),
    )


def _sides(race_h2h: DataFrame, extra: dict[str, tuple[str, str]]) -> list[dict[str, Column]]:
    sides = []
    for n in (1, 2):
        side = {"driver_order": F.lit(n), "driver_code": F.col(f"driver_{n}_code")}
        for name, (c1, c2) in extra.items():
            side[name] = F.col(c1 if n == 1 else c2)
        sides.append(side)
    return sides


def _running() -> Window:
    """Rows of one pairing and side, by round; rows of the same round (teammates
    sharing codes) are ordered by the pair's driver ids so the running value is
    deterministic."""
    return (
        Window.partitionBy(*K, "driver_order")
        .orderBy("round", "driver_1_id", "driver_2_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def race_h2h_cumulative(race_h2h: DataFrame, sel=None) -> DataFrame:
    """Running win count per side, through each pairing's season."""
    rows = select_pairing(race_h2h, sel)
    win1 = F.coalesce(F.col("race_winner_code") == F.col("driver_1_code"), F.lit(False)).cast("int")
    win2 = F.coalesce(F.col("race_winner_code") == F.col("driver_2_code"), F.lit(False)).cast("int")
    rows = rows.withColumn("_w1", win1).withColumn("_w2", win2)
    lf = long_form(
        rows, K + ["round", "round_label", "driver_1_id", "driver_2_id"], _sides(rows, {"_win": ("_w1", "_w2")})
    )
    return lf.select(
        *K,
        "round",
        "round_label",
        "driver_code",
        "driver_order",
        F.sum("_win").over(_running()).cast("bigint").alias("cumulative_wins"),
    )


def _all_positive(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return F.coalesce(cond, F.lit(False))


def _counted_places(race_h2h: DataFrame, sel) -> DataFrame:
    return select_pairing(race_h2h, sel).where(
        _all_positive("driver_1_grid", "driver_2_grid", "driver_1_finish", "driver_2_finish")
    )


def _places_long(race_h2h: DataFrame, sel) -> DataFrame:
    rows = _counted_places(race_h2h, sel)
    rows = rows.withColumn("_g1", F.col("driver_1_grid") - F.col("driver_1_finish")).withColumn(
        "_g2", F.col("driver_2_grid") - F.col("driver_2_finish")
    )
    return long_form(
        rows,
        K + ["round", "round_label", "driver_1_id", "driver_2_id"],
        _sides(rows, {"places_gained": ("_g1", "_g2")}),
    )


def places_gained_by_driver(race_h2h: DataFrame, sel=None) -> DataFrame:
    """Grid minus finish per side (positive = places gained), only in rounds where
    both grids and both finishes are above 0."""
    lf = _places_long(race_h2h, sel)
    return lf.select(*K, "round", "round_label", "driver_order", "driver_code", "places_gained")


def places_gained_stats(race_h2h: DataFrame, sel=None) -> DataFrame:
    rows = _counted_places(race_h2h, sel)
    g1 = F.col("driver_1_grid") - F.col("driver_1_finish")
    g2 = F.col("driver_2_grid") - F.col("driver_2_finish")
    return (
        rows.groupBy(*K)
        .agg(
            mean_rounded(F.sum(g1), F.count(g1), 1).alias("d1_avg_places"),
            mean_rounded(F.sum(g2), F.count(g2), 1).alias("d2_avg_places"),
            F.max(g1).alias("d1_best_recovery"),
            F.max(g2).alias("d2_best_recovery"),
        )
        .select(*K, *_codes(), "d1_avg_places", "d2_avg_places", "d1_best_recovery", "d2_best_recovery")
    )


def places_gained_cumulative(race_h2h: DataFrame, sel=None) -> DataFrame:
    by_driver = _places_long(race_h2h, sel)
    return by_driver.select(
        *K,
        "round",
        "round_label",
        "driver_order",
        "driver_code",
        F.sum("places_gained").over(_running()).cast("bigint").alias("cumulative_places_gained"),
    )


def reliability_stats(race_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(race_h2h, sel)
    agg = rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("total_rounds"),
        F.count_if(F.col("driver_1_dnf_category") != "finished").alias("d1_dnfs"),
        F.count_if(F.col("driver_2_dnf_category") != "finished").alias("d2_dnfs"),
        F.count_if(F.col("driver_1_dnf_category") == "mechanical").alias("d1_mechanical"),
        F.count_if(F.col("driver_2_dnf_category") == "mechanical").alias("d2_mechanical"),
    )
    n = F.col("total_rounds")

    def pct(dnfs: str) -> Column:
        return div_round((n - F.col(dnfs)) * 100, n).cast("double")

    return agg.select(
        *K,
        F.col("driver_1_code").alias("d1_code"),
        F.col("driver_2_code").alias("d2_code"),
        "total_rounds",
        "d1_dnfs",
        "d2_dnfs",
        pct("d1_dnfs").alias("d1_reliability_pct"),
        pct("d2_dnfs").alias("d2_reliability_pct"),
        "d1_mechanical",
        "d2_mechanical",
    )


def _dnf_sides(race_h2h: DataFrame, sel) -> DataFrame:
    rows = select_pairing(race_h2h, sel)
    lf = long_form(
        rows,
        K + ["round", "round_label"],
        _sides(
            rows,
            {
                "status": ("driver_1_status", "driver_2_status"),
                "dnf_category": ("driver_1_dnf_category", "driver_2_dnf_category"),
                "teammate_points": ("driver_2_points", "driver_1_points"),
            },
        ),
    )
    return lf.where(F.col("dnf_category") != "finished")


def dnf_by_category(race_h2h: DataFrame, sel=None) -> DataFrame:
    return (
        _dnf_sides(race_h2h, sel)
        .groupBy(*K, "driver_code", "dnf_category")
        .agg(F.count(F.lit(1)).alias("dnf_count"))
    )


def dnf_log(race_h2h: DataFrame, sel=None) -> DataFrame:
    return _dnf_sides(race_h2h, sel).select(
        *K,
        "round",
        F.col("round_label").alias("race"),
        "driver_order",
        "driver_code",
        "status",
        "dnf_category",
        "teammate_points",
    )


# ---- sprint ----------------------------------------------------------------------


def sprint_stats(sprint_h2h: DataFrame, sel=None) -> DataFrame:
    return (
        select_pairing(sprint_h2h, sel)
        .groupBy(*K)
        .agg(
            _count_eq("sprint_winner_code", "driver_1_code").alias("d1_sprint_wins"),
            _count_eq("sprint_winner_code", "driver_2_code").alias("d2_sprint_wins"),
            F.sum("driver_1_points").alias("d1_sprint_points"),
            F.sum("driver_2_points").alias("d2_sprint_points"),
            F.count(F.lit(1)).alias("sprint_rounds"),
        )
        .select(
            *K,
            "d1_sprint_wins",
            "d2_sprint_wins",
            *_codes(),
            "d1_sprint_points",
            "d2_sprint_points",
            "sprint_rounds",
        )
    )


def sprint_points_by_round(sprint_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(sprint_h2h, sel)
    lf = long_form(
        rows, K + ["round", "round_label"], _sides(rows, {"points": ("driver_1_points", "driver_2_points")})
    )
    return lf.select(*K, "round", "round_label", "driver_code", "points")


# ---- pit stops -------------------------------------------------------------------


def pit_stats(pit_h2h: DataFrame, sel=None) -> DataFrame:
    ms1 = F.round(F.col("driver_1_pit_duration_s") * 1000).cast("bigint")
    ms2 = F.round(F.col("driver_2_pit_duration_s") * 1000).cast("bigint")
    return (
        select_pairing(pit_h2h, sel)
        .groupBy(*K)
        .agg(
            mean_rounded(F.sum(ms1), F.count(ms1), 2, 1000).alias("d1_avg_pit"),
            mean_rounded(F.sum(ms2), F.count(ms2), 2, 1000).alias("d2_avg_pit"),
            _count_eq("pitted_first_code", "driver_1_code").alias("d1_pitted_first"),
            _count_eq("pitted_first_code", "driver_2_code").alias("d2_pitted_first"),
        )
        .select(*K, *_codes(), "d1_avg_pit", "d2_avg_pit", "d1_pitted_first", "d2_pitted_first")
    )


def pit_duration_by_round(pit_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(pit_h2h, sel)
    lf = long_form(
        rows,
        K + ["round", "round_label"],
        _sides(
            rows,
            {
                "pit_duration_s": ("driver_1_pit_duration_s", "driver_2_pit_duration_s"),
                "stop_number": ("driver_1_stop_number", "driver_2_stop_number"),
            },
        ),
    )
    return lf.select(*K, "round", "round_label", "driver_order", "driver_code", "pit_duration_s", "stop_number")


def pit_lap_scatter(pit_h2h: DataFrame, sel=None) -> DataFrame:
    rows = select_pairing(pit_h2h, sel)
    lf = long_form(
        rows,
        K + ["round", "round_label"],
        _sides(
            rows,
            {
                "lap_number": ("driver_1_lap", "driver_2_lap"),
                "stop_number": ("driver_1_stop_number", "driver_2_stop_number"),
            },
        ),
    )
    return lf.select(*K, "round", "round_label", "driver_order", "driver_code", "lap_number", "stop_number")


# ---- driver-grain marts matched to pairings -----------------------------------------


def pairing_keys(race_h2h: DataFrame, sel=None) -> DataFrame:
    """Distinct pairings of the race mart."""
    return select_pairing(race_h2h, sel).select(*K).distinct()


def pairing_drivers(pairs: DataFrame) -> DataFrame:
    """One row per pairing and non-null code of either side (a code shared by both
    sides appears once)."""
    lf = pairs.select(*K, F.explode(F.array_distinct(F.array("driver_1_code", "driver_2_code"))).alias("driver_code"))
    return lf.where(F.col("driver_code").isNotNull())


def points_filtered(trajectory: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    """Both drivers' standings rows for every pairing, matched by code over the whole
    season and any team (standings keep a moved driver's first team)."""
    drivers = pairing_drivers(pairing_keys(race_h2h, sel))
    t = trajectory.withColumnRenamed("constructor_id", "traj_constructor_id")
    joined = drivers.join(t, ["series_id", "season", "driver_code"], "inner")
    return joined.select(
        *K,
        "round",
        "driver_id",
        "driver_code",
        "driver_name",
        "traj_constructor_id",
        "standings_position",
        "cumulative_points",
        "wins",
        "round_label",
        "locality",
    )


def pace_summary(pace: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    """Both drivers' pace summary rows for that team, matched by team and code, so
    rounds alongside another teammate count too."""
    drivers = pairing_drivers(pairing_keys(race_h2h, sel))
    joined = drivers.join(pace, ["series_id", "season", "constructor_id", "driver_code"], "inner")
    return joined.select(
        *K,
        "round",
        "round_label",
        "locality",
        "driver_id",
        "driver_code",
        "constructor_name",
        "lap_count",
        "avg_lap_s",
        "median_lap_s",
        "stddev_lap_s",
        "p25_lap_s",
        "p75_lap_s",
        "fastest_lap_s",
        "slowest_lap_s",
        "iqr_s",
        "consistency_score",
    )


def pace_spread_by_round(pace: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    return pace_summary(pace, race_h2h, sel).select(
        *K, "round", "round_label", "driver_id", "driver_code", "iqr_s", "median_lap_s", "fastest_lap_s", "p25_lap_s", "p75_lap_s"
    )


def pace_consistency_by_round(pace: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    return pace_summary(pace, race_h2h, sel).select(
        *K, "round", "round_label", "driver_id", "driver_code", "consistency_score", "stddev_lap_s", "iqr_s"
    )


def _tenths(score: Column) -> Column:
    return F.round(score * 10).cast("bigint")


def _thousandths(seconds: Column) -> Column:
    return F.round(seconds * 1000).cast("bigint")


def driver_pace_means(pace: DataFrame) -> DataFrame:
    """Per series-season, team and code: sums and counts of the per-round score,
    median and stddev, so means can be rounded exactly. Aggregated once per driver
    before any pairing is attached."""
    return pace.groupBy("series_id", "season", "constructor_id", "driver_code").agg(
        F.sum(_tenths(F.col("consistency_score"))).alias("score10_sum"),
        F.count("consistency_score").alias("score_n"),
        F.sum(_thousandths(F.col("median_lap_s"))).alias("median_ms_sum"),
        F.count("median_lap_s").alias("median_n"),
        F.sum(_thousandths(F.col("stddev_lap_s"))).alias("stddev_ms_sum"),
        F.count("stddev_lap_s").alias("stddev_n"),
    )


def pace_consistency_stats(pace: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    means = driver_pace_means(pace)
    pairs = pairing_keys(race_h2h, sel)

    def side(n: int) -> DataFrame:
        m = means.select(
            "series_id",
            "season",
            "constructor_id",
            F.col("driver_code").alias(f"driver_{n}_code"),
            mean_rounded(F.col("score10_sum"), F.col("score_n"), 1, 10).alias(f"d{n}_avg_consistency"),
            mean_rounded(F.col("stddev_ms_sum"), F.col("stddev_n"), 3, 1000).alias(f"d{n}_avg_stddev"),
        )
        return m

    out = pairs.join(side(1), ["series_id", "season", "constructor_id", "driver_1_code"], "inner").join(
        side(2), ["series_id", "season", "constructor_id", "driver_2_code"], "inner"
    )
    return out.select(
        *K, *_codes(), "d1_avg_consistency", "d2_avg_consistency", "d1_avg_stddev", "d2_avg_stddev"
    )


def _shared_laps(lap_pace: DataFrame) -> DataFrame:
    """Each lap that two entries of a team both have, as sides ``a`` and ``b``, in both orders.

    A team's times of one lap meet in one small array, so the lap table is read and
    shuffled once, without a join with itself.
    """
    entry = F.struct("driver_id", "driver_code", F.round(F.col("lap_time_s") * 1000).cast("bigint").alias("ms"))
    keys = ["series_id", "season", "round", "round_label", "constructor_id"]
    laps = lap_pace.where(F.col("constructor_id").isNotNull()).groupBy(*keys, "lap_number")
    sides = laps.agg(F.collect_list(entry).alias("times")).select(*keys, "times", F.explode("times").alias("a"))
    return sides.select(*keys, "a", F.explode("times").alias("b"))


def race_time_gap(lap_pace: DataFrame, race_h2h: DataFrame, sel=None) -> DataFrame:
    """Per pairing and round: total time over laps both sides kept, and the gap."""
    pairs = pairing_keys(race_h2h, sel).where(F.col("driver_1_code") != F.col("driver_2_code"))
    codes = [F.col("a.driver_code").alias("driver_1_code"), F.col("b.driver_code").alias("driver_2_code")]
    totals = (
        _shared_laps(lap_pace)
        .where("a.driver_code <> b.driver_code")
        .groupBy("series_id", "season", "constructor_id", *codes, "round", "round_label")
        .agg(F.sum("a.ms").alias("ms1"), F.sum("b.ms").alias("ms2"))
        .join(pairs, K)
    )
    totals = totals.where((F.col("ms1") > 0) & (F.col("ms2") > 0))
    faster = F.when(F.col("ms1") < F.col("ms2"), F.col("driver_1_code")).when(
        F.col("ms2") < F.col("ms1"), F.col("driver_2_code")
    ).otherwise(F.lit("Even"))
    return totals.select(
        *K,
        "round",
        "round_label",
        *_codes(),
        (F.col("ms1") / 1000.0).alias("d1_total_time"),
        (F.col("ms2") / 1000.0).alias("d2_total_time"),
        ((F.col("ms2") - F.col("ms1")) / 1000.0).alias("time_gap_s"),
        faster.alias("faster_driver"),
    )


def teammate_pace_delta(lap_pace: DataFrame) -> DataFrame:
    """Race pace head-to-head: per weekend, the median lap time gap over the laps both teammates kept.

    The gap is driver 2's time minus driver 1's, so above 0 driver 1 was faster. Drivers
    are matched by id; missing or shared codes don't matter.
    """
    laps = _shared_laps(lap_pace).where("a.driver_id < b.driver_id")
    drivers = [F.col(f"{s}.driver_{f}").alias(f"driver_{n}_{f}") for n, s in ((1, "a"), (2, "b")) for f in ("id", "code")]
    gaps = laps.groupBy("series_id", "season", "round", "round_label", "constructor_id", *drivers).agg(
        F.count(F.lit(1)).alias("shared_laps"), F.percentile(F.expr("b.ms - a.ms"), F.lit(0.5)).alias("gap_ms")
    )
    faster = F.when(F.col("gap_ms") > 0, F.col("driver_1_id")).when(F.col("gap_ms") < 0, F.col("driver_2_id"))
    return gaps.withColumn("median_gap_s", F.col("gap_ms") * 10 / 10000).withColumn("faster_driver_id", faster).drop("gap_ms")


def pairing_form_trend(race_h2h: DataFrame, rounds: int = 5) -> DataFrame:
    """Race form: each teammate's share of wins over the last ``rounds`` races of the two.

    Races that they did not run together are skipped; ties count as races without a winner.
    """
    side = winning_side(*map(F.col, ("driver_1_finish", "driver_2_finish", "driver_1_laps", "driver_2_laps")))
    pair = ["series_id", "season", "constructor_id", "driver_1_id", "driver_2_id"]
    recent = Window.partitionBy(*pair).orderBy("round").rowsBetween(1 - rounds, Window.currentRow)
    shares = [F.avg((side == n).cast("int")).over(recent).alias(f"d{n}_win_share") for n in (1, 2)]
    return race_h2h.select(
        "series_id",
        "season",
        "round",
        "round_label",
        "constructor_id",
        "driver_1_id",
        "driver_1_code",
        "driver_2_id",
        "driver_2_code",
        F.count(F.lit(1)).over(recent).cast("int").alias("rounds_in_window"),
        *shares,
    )


def lap_pace_filtered(lap_pace: DataFrame, race_h2h: DataFrame, sel=None, round_no: int | None = None) -> DataFrame:
    """Both drivers' kept laps per pairing and round the pairing raced."""
    rounds = select_pairing(race_h2h, sel).select(*K, "round").distinct()
    if round_no is not None:
        rounds = rounds.where(F.col("round") == round_no)
    drivers = rounds.select(
        *K, "round", F.explode(F.array_distinct(F.array("driver_1_code", "driver_2_code"))).alias("driver_code")
    ).where(F.col("driver_code").isNotNull())
    joined = drivers.join(lap_pace, ["series_id", "season", "round", "constructor_id", "driver_code"], "inner")
    return joined.select(
        *K,
        "round",
        "lap_number",
        "driver_id",
        "driver_code",
        "constructor_name",
        "lap_time_s",
        "position",
        "round_label",
        "locality",
    )
