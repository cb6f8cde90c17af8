"""Season recaps per teammate pairing, cached by a fingerprint of their input.

The whole recap run is set-based: contexts for every pairing are built with grouped
aggregates and joins, prompts are fingerprinted with SHA-256 in the JVM, only
pairings whose fingerprint changed are sent to the text generator (the single
Python step, run with ``mapInPandas``), and the cache is replaced by pairing as a new
version.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions import ntz_literal
from pitwall.functions.pairing import select_pairing
from pitwall.functions.rounding import mean_rounded
from pitwall.operators.serving import driver_pace_means, pairing_drivers
from pitwall.schemas import PAIRING

K = PAIRING
DEFAULT_MODEL_ID = "pitwall-template-1"


def _null_safe_join(left: DataFrame, right: DataFrame, how: str = "left", keys: list[str] | None = None) -> DataFrame:
    """Join on the pairing key (or ``keys``) where NULL codes match each other (same group)."""
    keys = keys or K
    r = right.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(r, same, how).drop(*[f"_{k}" for k in keys])


def narrative_pairings(summary: DataFrame, series_id: str | None = None, season: int | None = None) -> DataFrame:
    df = summary
    if series_id is not None:
        df = df.where(F.col("series_id") == series_id)
    if season is not None:
        df = df.where(F.col("season") == season)
    return df.select(*K).distinct()


def points_final(trajectory: DataFrame, pairs: DataFrame) -> DataFrame:
    """The two latest standings rows across both drivers of each pairing (by round
    descending, then code, then driver id). One driver can fill both ranks.

    A per-pairing ``row_number() <= 2``; Spark plans it as a group limit, so each
    task keeps at most two rows per pairing before the final sort.
    """
    candidates = pairing_drivers(pairs).join(
        trajectory.select("series_id", "season", "round", "driver_id", "driver_code", "cumulative_points"),
        ["series_id", "season", "driver_code"],
        "inner",
    )
    w = Window.partitionBy(*K).orderBy(F.desc("round"), F.asc("driver_code"), F.asc("driver_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    return ranked.select(*K, F.col("rank").cast("int"), "driver_code", "cumulative_points")


def pace_averages(pace_summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pairing and code: season mean consistency score (1 dp) and mean round
    median lap (3 dp), over the team's summary rows for that code. Means are taken
    once per driver, then attached to pairings."""
    means = driver_pace_means(pace_summary).select(
        "series_id",
        "season",
        "constructor_id",
        "driver_code",
        mean_rounded(F.col("score10_sum"), F.col("score_n"), 1, 10).alias("avg_consistency"),
        mean_rounded(F.col("median_ms_sum"), F.col("median_n"), 3, 1000).alias("avg_median_lap"),
    )
    return pairing_drivers(pairs).join(means, ["series_id", "season", "constructor_id", "driver_code"], "inner").select(
        *K, "driver_code", "avg_consistency", "avg_median_lap"
    )


def _round_list(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """One sorted list of per-round structs per pairing (a season of rounds)."""
    return df.groupBy(*K).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def narrative_context(
    pairs: DataFrame,
    summary: DataFrame,
    quali: DataFrame,
    race: DataFrame,
    sprint: DataFrame,
    final_points: DataFrame,
    pace: DataFrame,
) -> DataFrame:
    """One context struct per pairing: scorecard, round-ordered qualifying, race and
    sprint rows, final points and pace averages. A missing section is an empty
    list."""
    score_cols = [c for c in summary.columns if c not in K]
    scorecard = summary.select(*K, F.struct(*score_cols).alias("scorecard"))
    sections = [
        scorecard,
        _round_list(
            quali,
            ["round", "round_label", "driver_1_time_ms", "driver_2_time_ms", "gap_ms", "faster_driver_code"],
            "qualifying",
        ),
        _round_list(
            race,
            [
                "round",
                "round_label",
                "driver_1_grid",
                "driver_2_grid",
                "driver_1_finish",
                "driver_2_finish",
                "driver_1_points",
                "driver_2_points",
                "driver_1_status",
                "driver_2_status",
                "race_winner_code",
            ],
            "race",
        ),
        _round_list(
            sprint,
            [
                "round",
                "round_label",
                "driver_1_finish",
                "driver_2_finish",
                "driver_1_points",
                "driver_2_points",
                "sprint_winner_code",
            ],
            "sprint",
        ),
        final_points.groupBy(*K).agg(
            F.sort_array(F.collect_list(F.struct("rank", "driver_code", "cumulative_points"))).alias("final_points")
        ),
        pace.groupBy(*K).agg(
            F.sort_array(F.collect_list(F.struct("driver_code", "avg_consistency", "avg_median_lap"))).alias("pace")
        ),
    ]
    ctx = pairs
    for s in sections:
        ctx = _null_safe_join(ctx, s)
    empty = {
        "qualifying": "qualifying",
        "race": "race",
        "sprint": "sprint",
        "final_points": "final_points",
        "pace": "pace",
    }
    lists = [F.coalesce(F.col(c), F.array().cast(ctx.schema[c].dataType)).alias(a) for c, a in empty.items()]
    return ctx.select(*K, F.struct(F.col("scorecard"), *lists).alias("context"))


PROMPT_TEMPLATE = (
    "Write a short season recap, two or three HTML paragraphs, of the teammate battle between "
    "%s and %s at %s in the %s %d season. The season is %s. "
    "Use only the facts in this JSON document: %s"
)


def narrative_prompts(context: DataFrame, as_of_year: int) -> DataFrame:
    """Fill the prompt template and fingerprint it (lowercase hex SHA-256 of UTF-8).

    The context is serialised with NULL fields kept and lists already sorted, so
    equal contexts give equal text, and any changed value changes the hash.
    """
    complete = F.col("season") < F.lit(as_of_year)
    ctx_json = F.to_json(F.col("context"), {"ignoreNullFields": "false"})
    prompt = F.format_string(
        PROMPT_TEMPLATE,
        F.coalesce(F.col("driver_1_code"), F.lit("(no code)")),
        F.coalesce(F.col("driver_2_code"), F.lit("(no code)")),
        F.col("constructor_id"),
        F.col("series_id"),
        F.col("season"),
        F.when(complete, F.lit("complete")).otherwise(F.lit("still running")),
        ctx_json,
    )
    return context.select(
        *K,
        complete.alias("season_complete"),
        prompt.alias("prompt"),
        F.sha2(prompt, 256).alias("prompt_hash"),
    )


def stale_narratives(prompts: DataFrame, cache: DataFrame, force: bool = False) -> DataFrame:
    """Pairings to (re)generate: no cached recap ('missing'), or none made from this
    prompt ('changed'); with ``force`` every pairing ('forced'). Codes match exactly,
    so a cached row with the codes swapped matches nothing; a missing code matches a
    missing one, so such a pairing is written once and then cached like any other."""
    if force:
        return prompts.select(*K, "prompt_hash", F.lit("forced").alias("reason"))
    cached_keys = cache.select(*K).distinct().withColumn("_cached", F.lit(True))
    cached_hashes = cache.select(*K, "prompt_hash").distinct()
    fresh = _null_safe_join(prompts, cached_hashes, "left_anti", [*K, "prompt_hash"])
    return _null_safe_join(fresh, cached_keys).select(
        *K,
        "prompt_hash",
        F.when(F.col("_cached"), F.lit("changed")).otherwise(F.lit("missing")).alias("reason"),
    )


GENERATED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("constructor_id", T.StringType()),
        T.StructField("driver_1_code", T.StringType()),
        T.StructField("driver_2_code", T.StringType()),
        T.StructField("prompt_hash", T.StringType()),
        T.StructField("narrative_text", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def template_recap(prompt: str) -> str:
    """Offline recap writer: a deterministic HTML summary of the prompt's facts.

    Used when no text generator is configured, so the whole cache cycle runs and can
    be checked without an external service.
    """
    facts = json.loads(prompt[prompt.index("{") :])
    card = facts.get("scorecard") or {}
    head = prompt.split(" at ", 1)[0].rsplit("between ", 1)[-1]
    d1, d2 = head.split(" and ", 1)
    paras = [
        f"<p>{d1} and {d2} met in {card.get('total_rounds', 0)} races: qualifying went "
        f"{card.get('d1_quali_wins', 0)}-{card.get('d2_quali_wins', 0)}, races "
        f"{card.get('d1_race_wins', 0)}-{card.get('d2_race_wins', 0)}.</p>",
        f"<p>Points {card.get('d1_total_points', 0)} to {card.get('d2_total_points', 0)}; "
        f"non-finishes {card.get('d1_dnfs', 0)} to {card.get('d2_dnfs', 0)}; "
        f"verdict on pace in qualifying: {card.get('quali_verdict')}.</p>",
    ]
    return "".join(paras)


class Outcomes:
    """What the generator gave for each prompt of a run, one small file each in a shared folder.

    A file appears complete or not at all, so a task that starts again, or a run that does,
    takes up finished prompts from here and only repeats the call that was cut off.
    """

    def __init__(self, folder: str):
        uri = re.sub("^file:/+", "file:///", folder)
        self._files, self._folder = fs.FileSystem.from_uri(uri)

    def of(self, prompt_hash: str, prompt: str, generator: Callable[[str], str]) -> tuple[str | None, str | None]:
        """Text and error for a prompt, from its file or else from the generator."""
        folder = f"{self._folder}/{prompt_hash[:2]}"
        path = f"{folder}/{prompt_hash}.json"
        if self._files.get_file_info(path).type == fs.FileType.File:
            with self._files.open_input_stream(path) as file:
                return tuple(json.loads(file.read()))
        outcome = _attempt(generator, prompt)
        self._files.create_dir(folder, recursive=True)
        partial = f"{folder}/.{uuid.uuid4().hex}"
        with self._files.open_output_stream(partial) as file:
            file.write(json.dumps(outcome).encode())
        self._files.move(partial, path)
        return outcome


def _attempt(generator: Callable[[str], str], prompt: str) -> tuple[str | None, str | None]:
    try:
        return str(generator(prompt)), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"


def generate_narratives(
    stale_prompts: DataFrame,
    generator: Callable[[str], str] | None = None,
    model_id: str = DEFAULT_MODEL_ID,
    partitions: int | None = None,
    outcomes: str | None = None,
) -> DataFrame:
    """Run the text generator once per stale pairing, on executors.

    ``stale_prompts`` has the pairing key, ``prompt`` and ``prompt_hash``. A row whose
    generation raises is returned with outcome 'failed' and the error text; the
    others carry on. ``partitions`` bounds how many generator calls run at once.
    With ``outcomes``, a shared folder of this run, the outcome of each call is kept there before
    the next one, so neither a retried task nor a restarted run pays for a text twice.
    Without it they call the generator again, and callers should write the result once
    before reading it twice.
    """
    gen = generator or template_recap
    rows = stale_prompts.select(*K, "prompt_hash", "prompt")
    if partitions:
        rows = rows.repartition(partitions)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = Outcomes(outcomes) if outcomes else None
        for batch in batches:
            pairs = zip(batch["prompt_hash"], batch["prompt"], strict=True)
            found = [kept.of(key, prompt, gen) if kept else _attempt(gen, prompt) for key, prompt in pairs]
            out = batch[K + ["prompt_hash"]].copy()
            out["narrative_text"] = [text for text, _ in found]
            out["model_id"] = model_id
            out["outcome"] = ["generated" if error is None else "failed" for _, error in found]
            out["error"] = [error for _, error in found]
            yield out

    return rows.mapInPandas(run, GENERATED_SCHEMA)


CACHE_COLUMNS = K + ["narrative_text", "model_id", "prompt_hash", "generated_at"]


def upsert_narratives(cache: DataFrame, generated: DataFrame, run_time) -> DataFrame:
    """New cache: cached rows of pairings without a successful output stay as they
    are (repeats included); each pairing with one gets exactly one row, stamped
    ``run_time``. Equal inputs give an equal cache, so a rerun changes nothing."""
    ok = generated.where(F.col("outcome") == "generated")
    kept = _null_safe_join(cache, ok.select(*K), "left_anti").select(*CACHE_COLUMNS)
    fresh = ok.select(
        *K,
        "narrative_text",
        "model_id",
        "prompt_hash",
        ntz_literal(run_time).alias("generated_at"),
    )
    return kept.unionByName(fresh)


def narrative_run_report(prompts: DataFrame, stale: DataFrame, generated: DataFrame) -> DataFrame:
    """pairings = generated + cached + failed, in one row."""
    per_pairing = recap_outcomes(prompts, stale, generated)
    return per_pairing.agg(
        F.count(F.lit(1)).alias("pairings"),
        F.count_if(F.col("outcome") == "generated").alias("generated"),
        F.count_if(F.col("outcome") == "cached").alias("cached"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )


def recap_outcomes(prompts: DataFrame, stale: DataFrame, generated: DataFrame) -> DataFrame:
    """Per pairing: 'cached' when not stale, else the generator's outcome."""
    s = stale.select(*K, F.lit(True).alias("_stale"))
    g = generated.select(*K, F.col("outcome").alias("_outcome"))
    out = _null_safe_join(_null_safe_join(prompts.select(*K), s), g)
    outcome = F.when(F.col("_stale").isNull(), F.lit("cached")).otherwise(F.coalesce("_outcome", F.lit("failed")))
    return out.select(*K, outcome.alias("outcome"))


def narrative(season_narrative: DataFrame, sel=None) -> DataFrame:
    """The newest stored recap per pairing (ties: larger prompt hash). A grouped
    ``max`` of a struct, so no sort of whole pairings is needed."""
    rows = select_pairing(season_narrative, sel)
    newest = rows.groupBy(*K).agg(
        F.max(F.struct("generated_at", "prompt_hash", "narrative_text", "model_id")).alias("n")
    )
    return newest.select(
        *K,
        F.col("n.narrative_text").alias("narrative_text"),
        F.col("n.model_id").alias("model_id"),
        F.col("n.generated_at").alias("generated_at"),
    )


def prompts_for(stale: DataFrame, prompts: DataFrame) -> DataFrame:
    """Stale pairings with their prompt text, ready for the generator."""
    return _null_safe_join(stale.select(*K), prompts, "inner")


