"""Rank allowed requests by anomaly score.

A visit is one user's activity in one folder on one day. Its probability is estimated from the user's own visits on
other days, backing off to the visits of the user's team, and then to those of all users. The backoff weight is
higher for users who often open new folders (Witten-Bell smoothing), so accounts that routinely do so are not
penalized for it.

A request's surprise is that of its visit plus two terms: how unlikely its action is for that user in that folder,
and how unlikely that action's daily request count is. All estimates leave out the day being scored, so a burst of
activity cannot inflate its own baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from keyward.functions import keys
from keyward.functions.measures import total
from keyward.learning.teams import (
    FOLDER_LEVELS,
    WRITE_WEIGHT,
    detect_teams,
    is_own_key,
    working_folder,
    working_folder_name,
)
from keyward.operators.keyed import lookup_join, shuffle_lookup_join
from keyward.operators.ordered import build_ordered_groups, sum_before
from keyward.policy import ACTIONS
from keyward.sources.workspace import materialize

_VISIT_KEY_COLUMNS = ("identity_id", "day", "folder")
# Visit and request counts for each action. They are aggregated at several levels.
_COUNT_COLUMNS = [
    f"{action}_{metric}" for action in ACTIONS for metric in ("visits", "requests")
]
# The number of requests in a visit is assumed to have a Pareto tail with this exponent.
_VOLUME_EXPONENT = 3


def score_unusual_access(
    allowed_requests: DataFrame, levels: int = FOLDER_LEVELS
) -> DataFrame:
    """Return each distinct allowed request with its `surprise` in bits and its `rank`, 1 being the most unusual.

    Requests with equal surprise, such as those of one action in one visit, share a rank. The surprise is the sum
    of `folder_bits`, `action_bits` and `volume_bits`. `own_visits` counts the caller's visits to that folder on
    other days, and `team_visits` those of the rest of their team. Folder paths are truncated to `levels`.
    """
    # Treat all users' own folders under a root as one folder, so that accessing one's own is common from the first day.
    folder = F.when(is_own_key(), keys.root()).otherwise(working_folder(levels))
    columns = ["request_id", "ts", "identity_id", "action", "object_key"]
    derived_columns = {
        "day": F.col("ts").cast("date"),
        "folder": F.xxhash64(folder),
        "name": working_folder_name(levels),
    }
    requests = _materialize_compressed(
        allowed_requests.select(*columns, "owner_id").distinct(), "requests"
    ).withColumns(derived_columns)
    visits = _materialize_compressed(_visits(requests), "visits")
    weight = F.when(F.col("write_requests") > 0, WRITE_WEIGHT).otherwise(1)
    teams = detect_teams(
        visits.withColumns({"weight": weight, "folder": F.col("folder").cast("string")})
    ).members
    scores = _materialize_compressed(_score_visits(visits, teams), "scores").withColumn(
        "surprise", _total_surprise()
    )
    ranked = shuffle_lookup_join(scores, _rank_scores(scores), "surprise").drop(
        "surprise"
    )
    return shuffle_lookup_join(
        requests, ranked, [*_VISIT_KEY_COLUMNS, "action"]
    ).select(
        *columns,
        "own_visits",
        "team_visits",
        "folder_bits",
        "action_bits",
        "volume_bits",
        _total_surprise(),
        "rank",
    )


def _materialize_compressed(df: DataFrame, name: str) -> DataFrame:
    """Materialize with zstd compression, since these tables have nearly as many rows as the log."""
    return materialize(df, name, compression="zstd")


def _total_surprise() -> Column:
    return (F.col("folder_bits") + F.col("action_bits") + F.col("volume_bits")).alias(
        "surprise"
    )


def _visits(requests: DataFrame) -> DataFrame:
    counts = (
        F.count_if(F.col("action") == action).alias(f"{action}_requests")
        for action in ACTIONS
    )
    return requests.groupBy(*_VISIT_KEY_COLUMNS, "name").agg(*counts)


def _with_action_visit_counts(visits: DataFrame) -> DataFrame:
    """Add the per-action visit counts in `_COUNT_COLUMNS`. Recomputing them is cheaper than shuffling them."""
    return visits.withColumns(
        {
            f"{action}_visits": F.least(f"{action}_requests", F.lit(1))
            for action in ACTIONS
        }
    )


def _count_aggs(level: str, of: str = "") -> list[Column]:
    """Return aggregates that roll `_COUNT_COLUMNS` up to `level`, from the level `of` if given."""
    return [
        total(f"{of}_{column}" if of else column).alias(f"{level}_{column}")
        for column in _COUNT_COLUMNS
    ]


def _rank_scores(scores: DataFrame) -> DataFrame:
    """Return the `rank` of each `surprise`: one plus the number of requests with a higher value."""
    score_counts = scores.groupBy((-F.col("surprise")).alias("falling")).agg(
        F.sum("n_requests").alias("n_requests")
    )
    cumulative_counts = (
        build_ordered_groups(score_counts, [], ["falling"])
        .scan(n_above=sum_before(F.col("n_requests")))
        .rows()
    )
    return cumulative_counts.select(
        (-F.col("falling")).alias("surprise"), (F.col("n_above") + 1).alias("rank")
    )


def _score_visits(visits: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per visit and `action`, with `n_requests`, the supporting visit counts and the surprise terms."""
    global_totals = (
        _with_action_visit_counts(visits)
        .agg(F.count("*").alias("all_visits"), *_count_aggs("all"))
        .first()
    )
    user_stats = _materialize_compressed(
        lookup_join(_with_user_folder_stats(visits), teams, "identity_id"), "habits"
    )
    team_stats = _materialize_compressed(
        user_stats.groupBy("team", "folder").agg(F.count("*").alias("visits_of_team")),
        "team-visits",
    )
    visit_stats = _materialize_compressed(
        _with_team_and_global_visits(user_stats, team_stats), "counts"
    )
    enriched = shuffle_lookup_join(
        visit_stats,
        _aggregate_daily_totals(visit_stats, team_stats),
        ["identity_id", "day"],
        match_nulls=True,
    )
    own_visits = F.col("visits") - 1
    probability = _smoothed_probability(
        own_visits,
        _leave_out_count("user_visits", "day_visits"),
        _leave_out_count("user_folders", "day_folders"),
        "fallback",
    )
    scored = _with_fallback_probability(
        _with_action_visit_counts(enriched), global_totals.all_visits
    ).select(
        *_VISIT_KEY_COLUMNS,
        own_visits.alias("own_visits"),
        "team_visits",
        (-F.log2(probability)).alias("folder_bits"),
        F.inline(
            F.array(*(_score_action(action, global_totals) for action in ACTIONS))
        ),
    )
    return scored.where(F.col("n_requests") > 0)


def _score_action(action: str, global_totals: Row) -> Column:
    """Return a struct of the action's `n_requests` in a visit and the surprise of its occurrence and its volume."""
    visits_column = f"{action}_visits"
    requests_column = f"{action}_requests"
    global_rate = (global_totals[f"all_{visits_column}"] + 1) / (
        global_totals.all_visits + 2
    )
    global_volume = (
        global_totals[f"all_{requests_column}"] - F.col(requests_column) + 1
    ) / (global_totals[f"all_{visits_column}"] - F.col(visits_column) + 1)

    # Each estimate uses the next broader one as a prior with a pseudocount of one visit.
    user_visits = _leave_out_count(f"user_{visits_column}", f"day_{visits_column}")
    folder_visits = _leave_out_count(f"here_{visits_column}", visits_column)
    user_rate = (user_visits + global_rate) / (
        _leave_out_count("user_visits", "day_visits") + 1
    )
    folder_rate = (folder_visits + user_rate) / F.col("visits")
    user_volume = (
        _leave_out_count(f"user_{requests_column}", f"day_{requests_column}")
        + global_volume
    ) / (user_visits + 1)
    folder_volume = (
        _leave_out_count(f"here_{requests_column}", requests_column) + user_volume
    ) / (folder_visits + 1)
    excess = (F.col(requests_column) - 1) / ((_VOLUME_EXPONENT - 1) * folder_volume)
    return F.struct(
        F.lit(action).alias("action"),
        F.col(requests_column).alias("n_requests"),
        (-F.log2(folder_rate)).alias("action_bits"),
        (_VOLUME_EXPONENT * F.log2(1 + excess)).alias("volume_bits"),
    )


def _with_user_folder_stats(visits: DataFrame) -> DataFrame:
    """Add the `visits` count and `_COUNT_COLUMNS` totals per user and folder, and an `is_first` visit flag."""
    # A user has at most one visit per folder per day, so window partitions stay small even for busy users or folders.
    user_folder_window = Window.partitionBy("identity_id", "folder").orderBy("day")
    unbounded_window = user_folder_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_action_visit_counts(visits).select(
        *_VISIT_KEY_COLUMNS,
        *(f"{action}_requests" for action in ACTIONS),
        (F.row_number().over(user_folder_window) == 1).alias("is_first"),
        F.count("*").over(unbounded_window).alias("visits"),
        *(
            F.sum(column).over(unbounded_window).alias(f"here_{column}")
            for column in _COUNT_COLUMNS
        ),
    )


def _with_team_and_global_visits(
    user_stats: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Add each folder's visit counts for the user's whole team (null if they have none) and for all users."""
    folder_totals = team_stats.groupBy("folder").agg(
        F.sum("visits_of_team").alias("visits_of_all")
    )
    team_visits = F.when(F.col("team").isNotNull(), F.col("visits_of_team"))
    folder_stats = lookup_join(team_stats, folder_totals, "folder").withColumn(
        "visits_of_team", team_visits
    )
    return shuffle_lookup_join(
        user_stats, folder_stats, ["team", "folder"], match_nulls=True
    )


def _aggregate_daily_totals(visit_stats: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Return the day, user and team totals per user and day, so that a single join adds them all to the visits."""
    is_first = F.col("is_first")
    is_only_team_visitor = F.col("visits") == F.col("visits_of_team")
    by_day = _with_action_visit_counts(visit_stats).groupBy(
        "identity_id", "team", "day"
    )
    daily_totals = by_day.agg(
        F.count("*").alias("day_visits"),
        F.count_if(F.col("visits") == 1).alias("day_folders"),
        F.count_if(is_first).alias("new_folders"),
        F.count_if(is_first & is_only_team_visitor).alias("new_folders_alone"),
        *_count_aggs("day"),
    )
    daily_totals = _materialize_compressed(daily_totals, "days")
    user_totals = daily_totals.groupBy("identity_id", "team").agg(
        F.sum("day_visits").alias("user_visits"),
        F.sum("new_folders").alias("user_folders"),
        F.sum("new_folders_alone").alias("folders_of_user_alone"),
        *_count_aggs("user", of="day"),
    )
    team_totals = team_stats.groupBy("team").agg(
        F.sum("visits_of_team").alias("all_team_visits"),
        F.count("*").alias("team_folders"),
    )
    # Visits with a null date do not belong to a single day, so their daily totals are set to null.
    day_columns = [f"day_{name}" for name in ("visits", "folders", *_COUNT_COLUMNS)]
    masked_day_columns = (
        F.when(F.col("day").isNotNull(), F.col(name)).alias(name)
        for name in day_columns
    )
    user_team_totals = lookup_join(user_totals, team_totals, "team").drop("team")
    return shuffle_lookup_join(
        daily_totals.select("identity_id", "day", *masked_day_columns),
        user_team_totals,
        "identity_id",
    )


def _with_fallback_probability(visit_stats: DataFrame, all_visits: int) -> DataFrame:
    """Add `team_visits` and the folder's `fallback` probability, both excluding the user's own visits."""
    team_visits = _leave_out_count("visits_of_team", "visits")
    global_probability = (_leave_out_count("visits_of_all", "visits") + 1) / (
        all_visits - F.col("user_visits") + 2
    )
    team_folders = _leave_out_count("team_folders", "folders_of_user_alone")
    team_probability = _smoothed_probability(
        team_visits,
        _leave_out_count("all_team_visits", "user_visits"),
        team_folders,
        "by_anyone",
    )
    return visit_stats.withColumn("by_anyone", global_probability).withColumns(
        {"team_visits": team_visits, "fallback": team_probability}
    )


def _leave_out_count(total_column: str, excluded_column: str) -> Column:
    """Return the total minus the excluded count, or 0 if either is null, as for a user without a team."""
    return F.coalesce(F.col(total_column) - F.col(excluded_column), F.lit(0))


def _smoothed_probability(
    n_folder_visits: Column,
    n_total_visits: Column,
    n_folders: Column,
    fallback_column: str,
) -> Column:
    """Return the Witten-Bell smoothed probability of a folder, given visits to `n_folders` distinct folders."""
    return (n_folder_visits + (n_folders + 1) * F.col(fallback_column)) / (
        n_total_visits + n_folders + 1
    )
