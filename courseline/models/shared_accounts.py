"""Identify the people who share an account and assign each reading to one of them.

A *body profile* (`build`) is a weight with its accompanying body fat and height. An account's
profiles are processed chronologically: each is matched to the most likely person, given the time
since their last observation, or starts a new person. Same-day variation is small, so concurrent
series can be separated even when their values are close.

Large accounts are split into *chunks* (`part`), each processed in its own task. The *tracks* found
in adjacent chunks are then treated as *segments* (`stretch`) and merged by the same rule, a few
chunks at a time, until one chunk remains.

Unrelated users of a public scale also form tracks, but these are unstable and match the same
profiles as neighbouring tracks. They are flagged as *mixed tracks* (`is_crowd`). The number of
people or readings on an account is not a criterion: a stable track is treated as a person, even
alongside mixed tracks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseline.functions.metrics import PLAUSIBLE_WEIGHT, WEIGHT, source_or_unknown
from courseline.functions.values import numeric_value, value_text
from courseline.operators.documents import explode_measurement, without_entries
from courseline.operators.readings import has_client_and_date
from courseline.operators.skew import salted_join, with_salts
from courseline.operators.spreading import compute_task_count_for_frames
from courseline.sources.scratch import Scratch

# Allowed variation for one person: (same day, between days, additional drift per elapsed day).
_TOLERANCES = {"kg": (2.5, 4.0, 0.15), "fat": (8.0, 8.0, 0.05), "cm": (4.0, 4.0, 0.0)}
_PLAUSIBLE_HEIGHT_RANGE = (100, 220)
_PLAUSIBLE_FAT_RANGE = (2, 75)
_BODY_PROFILE_METRICS = [WEIGHT, "body_fat", "fat_rate", "height", "bmi"]

# A match is ambiguous if a runner-up of similar weight is over a third as likely as the best.
_MIN_COST_MARGIN = 2 * math.log(3)
# A track is unstable if half its steps are jumps. An ambiguous match counts as this many jumps.
_JUMPS_PER_AMBIGUOUS_MATCH = 4
# On a public scale, this many unrelated users may have similar profiles by chance.
_SIMILAR_TRACK_THRESHOLD = 3
# Occasional users fall within this many standard deviations of the mixed tracks' mean.
_MIXED_TRACK_DEVIATIONS = 4
_MERGE_FAN_IN = 8

_CLIENT_DAY_KEY = ["client_id", "date"]
_TRACK_KEY = ["client_id", "track"]
_READING_COLUMNS = [
    "client_id",
    "date",
    "key",
    "value",
    "source",
    "measurement_id",
    "origin",
]
_BODY_PROFILE_SCHEMA = "struct<kg: double, fat: double, cm: double>"
# A track is identified by its first observation.
_OBSERVATION_SCHEMA = f"struct<date: date, build: {_BODY_PROFILE_SCHEMA}>"
_PERSON_SCHEMA = f"struct<part: long, track: {_OBSERVATION_SCHEMA}, date: date, build: {_BODY_PROFILE_SCHEMA}, sightings: long>"
_STEP_SCHEMA = f"struct<sighting: {_OBSERVATION_SCHEMA}, track: {_OBSERVATION_SCHEMA}, misfit: double, is_contested: boolean>"


def split_accounts(
    entries: DataFrame, documents: DataFrame, profiles_per_chunk: int = 1_000
) -> DataFrame:
    """Return one row per entry and per orphan document field, with its `person` and `basis`.

    People are numbered from 1 per account, by descending number of weigh-in days. `role` is
    'holder' for the first, 'guest' for others seen on several days and 'stray' for those seen on
    one (including the first, if the account has mixed tracks). `account_people` counts the holder
    and guests. `basis` records how the person was assigned:

    - 'weighing': the reading is a weight, or comes from a document with a single weight;
    - 'only user': nobody else uses the account on more than one day;
    - 'same day': only one person weighed in that day.

    For unassigned readings it gives the reason: 'no account', 'misread' (implausible weight),
    'ambiguous' (several candidates) or 'crowd' (many indistinguishable users).
    """
    scratch = Scratch(entries.sparkSession)
    readings = scratch.stage(_union_readings(entries, documents))
    body_readings = readings.filter(
        has_client_and_date() & _normalised_metric_key().isin(_BODY_PROFILE_METRICS)
    )
    weigh_ins = _with_body_profiles(
        body_readings.repartition(*_CLIENT_DAY_KEY), _CLIENT_DAY_KEY
    ).filter("build IS NOT NULL")
    profiles = scratch.stage(weigh_ins.select(*_CLIENT_DAY_KEY, "build").distinct())
    steps = scratch.stage(
        _with_drift_flag(
            _link_segments_to_tracks(
                _split_into_chunks(profiles, profiles_per_chunk), scratch
            )
        )
    )
    tracks = scratch.stage(
        _number_people(_with_mixed_track_flag(_summarise_tracks(steps)))
    )
    assignments = scratch.stage(
        salted_join(steps, tracks, _TRACK_KEY).selectExpr(
            *_CLIENT_DAY_KEY,
            "build",
            "is_contested",
            "is_crowd OR is_blurred AS is_crowd",
            "if(is_contested OR is_blurred, NULL, whose) AS weigher",
        )
    )
    accounts = tracks.groupBy("client_id").agg(
        F.expr("count_if(whose.role != 'stray') AS regulars"),
        F.expr("bool_or(is_crowd) AS has_crowd"),
    )
    return _assign_readings(_with_person_context(readings, assignments, accounts))


def _with_person_context(
    readings: DataFrame, assignments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Add account, day and body profile context to each reading in a single shuffle.

    `assignments` is unioned with the readings to share that shuffle. Skewed accounts are salted by
    date.
    """
    assignment_expr = "struct(is_contested, is_crowd, weigher) AS verdict"
    assignment_rows = assignments.selectExpr(
        *_CLIENT_DAY_KEY, "build AS known_build", assignment_expr
    )
    combined = readings.unionByName(assignment_rows, allowMissingColumns=True)
    join_keys = ["client_id", "_salt"]
    num_partitions = compute_task_count_for_frames(combined)
    salted_sides = with_salts(
        combined, accounts, ["client_id"], readings, together=["date"]
    )
    salted_rows, replicated_accounts = (
        side.repartition(num_partitions, *join_keys) for side in salted_sides
    )

    day_keys = [*join_keys, "date"]
    day_window = Window.partitionBy(*day_keys)
    profile_window = Window.partitionBy(*day_keys, "build")
    min_person, max_person = (
        agg_fn("verdict.weigher").over(day_window) for agg_fn in (F.min, F.max)
    )
    all_assigned = F.count("verdict.weigher").over(day_window) == F.count(
        "verdict"
    ).over(day_window)
    return (
        _with_body_profiles(
            salted_rows.join(replicated_accounts.hint("merge"), join_keys, "left"),
            day_keys,
        )
        .withColumns(
            {
                "build": F.coalesce("known_build", "build"),
                "is_crowded": F.max("verdict.is_crowd").over(day_window),
                "is_alone": all_assigned & (min_person == max_person),
                "seen": min_person,
            }
        )
        .withColumn(
            "of_build", F.first("verdict", ignorenulls=True).over(profile_window)
        )
        .filter("verdict IS NULL")
        .select("*", "of_build.*")
    )


def _union_readings(entries: DataFrame, documents: DataFrame) -> DataFrame:
    entry_readings = entries.withColumns(
        {
            "value": value_text(F.col("number_value"), F.col("string_value")),
            "source": source_or_unknown(),
            "origin": F.lit("entry"),
        }
    )
    document_readings = explode_measurement(
        without_entries(documents, entries)
    ).withColumn("origin", F.lit("document"))
    return entry_readings.select(*_READING_COLUMNS).unionByName(
        document_readings.select(*_READING_COLUMNS)
    )


def _normalised_metric_key() -> Column:
    return F.lower(F.trim("key"))


def _with_body_profiles(readings: DataFrame, day_keys: Sequence[str]) -> DataFrame:
    """Add a body profile (`build`) to weights and to readings from single-weight documents."""

    def plausible_value(metrics: list[str], bounds: tuple[int, int]) -> Column:
        number = F.col("number")
        return F.when(F.col("metric").isin(metrics) & number.between(*bounds), number)

    reading_kg = plausible_value([WEIGHT], PLAUSIBLE_WEIGHT)
    is_weight = F.col("metric") == WEIGHT
    implied_cm = 100 * F.sqrt(F.col("kg") / F.col("bmi"))
    cm = F.coalesce(
        "cm", F.when(implied_cm.between(*_PLAUSIBLE_HEIGHT_RANGE), implied_cm)
    )
    document_window = Window.partitionBy(*day_keys, "measurement_id")
    measures = {
        "least_kg": F.min(reading_kg),
        "kg": F.max(reading_kg),
        "fat": F.max(plausible_value(["body_fat", "fat_rate"], _PLAUSIBLE_FAT_RANGE)),
        "cm": F.max(plausible_value(["height"], _PLAUSIBLE_HEIGHT_RANGE)),
        "bmi": F.max(plausible_value(["bmi"], (1, 200))),
    }
    is_weigh_in = has_client_and_date() & F.expr(
        "measurement_id IS NOT NULL AND least_kg = kg"
    )
    kg = F.when(is_weight, reading_kg).when(is_weigh_in, F.col("kg"))
    other_measures = (F.when(is_weigh_in, F.round(measure)) for measure in ("fat", cm))
    profile = F.struct(F.round(kg, 1), *other_measures).cast(_BODY_PROFILE_SCHEMA)
    number = numeric_value(F.col("value")).cast("double")
    return (
        readings.withColumn("metric", _normalised_metric_key())
        .withColumn(
            "number", F.when(F.col("metric").isin(_BODY_PROFILE_METRICS), number)
        )
        .withColumns(
            {name: measure.over(document_window) for name, measure in measures.items()}
        )
        .select(
            *readings.columns,
            F.when(kg.isNotNull(), profile).alias("build"),
            (is_weight & F.isnotnull("number") & reading_kg.isNull()).alias(
                "is_misread"
            ),
        )
    )


def _split_into_chunks(profiles: DataFrame, profiles_per_chunk: int) -> DataFrame:
    """Convert profiles to single-observation segments, chunked by date and then by 1 kg bucket."""
    account_window = Window.partitionBy("client_id")
    bucketed = profiles.withColumn("band", F.floor("build.kg"))
    chunks = (
        bucketed.groupBy(*_CLIENT_DAY_KEY, "band")
        .count()
        .withColumn(
            "so_far", F.sum("count").over(account_window.orderBy("date", "band"))
        )
        .selectExpr(
            *_CLIENT_DAY_KEY,
            "band",
            f"(so_far - count) DIV {profiles_per_chunk} AS part",
        )
        .withColumn("last_part", F.max("part").over(account_window))
    )
    segment = F.struct(
        F.lit(None), F.struct("date", "build"), "date", "build", F.lit(1)
    )
    return bucketed.join(chunks, [*_CLIENT_DAY_KEY, "band"]).select(
        "client_id", "part", "last_part", segment.cast(_PERSON_SCHEMA).alias("stretch")
    )


def _link_segments_to_tracks(segments: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each segment's `track` and match quality, keyed by its first observation."""
    chunk_results = scratch.stage(_match_segments_in_chunks(segments))
    steps = chunk_results.selectExpr("client_id", "inline(steps)")
    unmerged = chunk_results.filter("last_part > 0")
    if unmerged.isEmpty():
        return steps

    next_segments = unmerged.withColumn("stretch", F.explode("people")).select(
        "client_id",
        F.expr(f"part DIV {_MERGE_FAN_IN} AS part"),
        F.expr(f"last_part DIV {_MERGE_FAN_IN} AS last_part"),
        F.col("stretch").withField("part", F.col("part")).alias("stretch"),
    )
    merged_tracks = _link_segments_to_tracks(next_segments, scratch).selectExpr(
        "client_id",
        "struct(track, misfit, is_contested) AS joined",
        "sighting AS track",
    )
    return salted_join(steps, merged_tracks, _TRACK_KEY, "left").selectExpr(
        "client_id",
        "sighting",
        "coalesce(joined.track, track) AS track",
        "coalesce(misfit, joined.misfit) AS misfit",
        "if(misfit IS NULL, joined.is_contested IS TRUE, is_contested) AS is_contested",
    )


def _match_segments_in_chunks(segments: DataFrame) -> DataFrame:
    """Greedily match each chunk's segments chronologically, returning its `people` and `steps`.

    Segments from the same sub-chunk are matched in descending order of observation count.
    """
    initial_state = F.struct(F.array(), F.array()).cast(
        f"struct<people: array<{_PERSON_SCHEMA}>, steps: array<{_STEP_SCHEMA}>>"
    )

    def match_segment(state: Column, segment: Column) -> Column:
        people = state["people"]
        matches = F.transform(
            people, lambda person, index: _compute_match_cost(person, segment, index)
        )
        ranked = F.sort_array(F.filter(matches, lambda match: match.isNotNull()))

        def apply_best_match(candidates: Column) -> Column:
            best = F.get(candidates, 0)
            runner_up = F.get(candidates, 1)
            index = F.coalesce(best["place"], F.size(people))
            updated_person = _update_person_state(F.get(people, index), segment)
            tail = F.slice(people, index + 2, F.size(people))
            cost_margin = runner_up["cost"] - best["cost"]
            is_ambiguous = (
                runner_up["is_near"] & (cost_margin < _MIN_COST_MARGIN)
            ).eqNullSafe(True)
            step = F.struct(
                segment["track"], updated_person["track"], best["misfit"], is_ambiguous
            )
            return F.struct(
                F.concat(
                    F.slice(people, 1, index), F.array(updated_person), tail
                ).alias("people"),
                F.concat(state["steps"], F.array(step.cast(_STEP_SCHEMA))).alias(
                    "steps"
                ),
            )

        return F.transform(F.array(ranked), apply_best_match)[0]

    sorted_segments = "sort_array(collect_list(struct(stretch.part, -stretch.sightings, stretch))).stretch"
    return (
        segments.groupBy("client_id", "part", "last_part")
        .agg(F.expr(f"{sorted_segments} AS stretches"))
        .withColumn("state", F.aggregate("stretches", initial_state, match_segment))
        .selectExpr("client_id", "part", "last_part", "inline(array(state))")
    )


def _compute_match_cost(person: Column, segment: Column, index: Column) -> Column:
    """Return the cost of matching a segment to a person, or null if it is out of tolerance.

    The cost is -2 * log(normal likelihood * the person's prior observation count). Segments from
    the same chunk have already been separated, so they cannot match.
    """
    first_observation = segment["track"]
    elapsed_days = F.datediff(first_observation["date"], person["date"])
    tolerances = {
        measure: F.when(elapsed_days == 0, same_day).otherwise(
            between_days + drift * elapsed_days
        )
        for measure, (same_day, between_days, drift) in _TOLERANCES.items()
    }
    profile = {
        name: F.coalesce(first_observation["build"][name], segment["build"][name])
        for name in tolerances
    }
    residuals = [
        F.coalesce(F.abs(profile[name] - person["build"][name]) / limit, F.lit(0.0))
        for name, limit in tolerances.items()
    ]
    squared_error = sum((3 * residual) ** 2 for residual in residuals)
    cost = squared_error + 2 * F.ln(tolerances["kg"] / person["sightings"])
    is_eligible = segment["part"].isNull() | (segment["part"] != person["part"])
    has_similar_weight = (
        F.abs(profile["kg"] - person["build"]["kg"]) <= _TOLERANCES["kg"][1]
    )
    fields = dict(
        cost=cost, place=index, misfit=squared_error, is_near=has_similar_weight
    )
    return F.when(
        is_eligible & (F.greatest(*residuals) <= 1),
        F.struct(*(value.alias(name) for name, value in fields.items())),
    )


def _update_person_state(person: Column, segment: Column) -> Column:
    """Merge a segment into a person's state (null if new), averaging recent measures for noise."""
    is_recent = F.datediff(segment["date"], person["date"]) <= 7
    measures = []
    for name in _TOLERANCES:
        new = segment["build"][name]
        old = person["build"][name]
        measures.append(
            F.coalesce(F.when(is_recent, (new + old) / 2), new, old).alias(name)
        )
    return F.struct(
        segment["part"].alias("part"),
        F.coalesce(person["track"], segment["track"]).alias("track"),
        segment["date"].alias("date"),
        F.struct(*measures).alias("build"),
        (F.coalesce(person["sightings"], F.lit(0)) + segment["sightings"]).alias(
            "sightings"
        ),
    )


def _with_drift_flag(steps: DataFrame) -> DataFrame:
    """Add `is_blurred` for days on which a track's weight drifts too far to be one person."""
    day_window = Window.partitionBy(*_TRACK_KEY, "date")
    weight_range = F.max("build.kg").over(day_window) - F.min("build.kg").over(
        day_window
    )
    return steps.select(*_TRACK_KEY, "sighting.*", "misfit", "is_contested").withColumn(
        "is_blurred", weight_range > 2 * _TOLERANCES["kg"][0]
    )


def _summarise_tracks(steps: DataFrame) -> DataFrame:
    """Compute each track's profile `mean`, mean `square` and stability statistics."""
    measures = {name: F.col("build")[name] for name in _TOLERANCES}
    return (
        steps.groupBy(*_TRACK_KEY)
        .agg(
            F.expr("size(collect_set(date)) AS days"),
            F.expr("count(*) AS sightings"),
            F.expr("count_if(misfit > 1) AS jumps"),
            F.expr("count_if(is_contested) AS contests"),
            F.expr("avg(int(is_blurred)) >= 0.5 AS is_blur"),
            F.struct(*(F.avg(x).alias(name) for name, x in measures.items())).alias(
                "mean"
            ),
            F.struct(*(F.avg(x * x).alias(name) for name, x in measures.items())).alias(
                "square"
            ),
        )
        .withColumn(
            "doubts", F.col("jumps") + _JUMPS_PER_AMBIGUOUS_MATCH * F.col("contests")
        )
        .withColumn(
            "is_unsteady",
            F.expr(f"is_blur OR 2 * doubts >= sightings - {_SIMILAR_TRACK_THRESHOLD}"),
        )
    )


def _with_mixed_track_flag(tracks: DataFrame) -> DataFrame:
    """Add `is_crowd` to flag tracks that do not represent a single person.

    Core mixed tracks either have excessive same-day drift, or are unstable and ambiguous with at
    least two such neighbours. Other unstable tracks and single observations on the same account
    are flagged if they fall within the profile range of its unstable tracks.
    """
    account_window = Window.partitionBy("client_id")
    mean = F.col("mean")
    is_candidate = F.expr("is_unsteady AND jumps > 1 AND contests > 0")

    def none_of(conditions: list[Column]) -> Column:
        return ~F.greatest(*conditions, F.lit(False))

    def is_neighbour(other: Column) -> Column:
        tolerances = {
            name: between_days for name, (_, between_days, _) in _TOLERANCES.items()
        }
        return none_of(
            [
                F.abs(other[name] - mean[name]) > 2 * tolerances[name]
                for name in tolerances
            ]
        )

    def average_unstable_tracks(value: Column) -> Column:
        weight = F.when(F.col("is_unsteady") & value.isNotNull(), F.col("sightings"))
        return F.sum(weight * value).over(account_window) / F.sum(weight).over(
            account_window
        )

    def is_outlier(name: str) -> Column:
        pooled_mean = average_unstable_tracks(mean[name])
        variance = average_unstable_tracks(F.col("square")[name]) - pooled_mean**2
        max_squared_distance = F.greatest(
            _MIXED_TRACK_DEVIATIONS**2 * variance, F.lit(_TOLERANCES[name][1] ** 2)
        )
        return (mean[name] - pooled_mean) ** 2 > max_squared_distance

    in_range = F.col("has_crowd") & none_of([is_outlier(name) for name in _TOLERANCES])
    has_enough_neighbours = F.size(F.filter("mixed", is_neighbour)) > 2
    return (
        tracks.withColumn(
            "mixed", F.collect_list(F.when(is_candidate, mean)).over(account_window)
        )
        .withColumn(
            "is_core", F.col("is_blur") | (is_candidate & has_enough_neighbours)
        )
        .withColumn("has_crowd", F.max("is_core").over(account_window))
        .withColumn("is_crowd", F.col("is_core") | (F.col("is_unsteady") & in_range))
    )


def _number_people(tracks: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("client_id").orderBy(
        "is_crowd", F.desc("days"), "track"
    )
    role = """CASE
        WHEN days = 1 AND (person > 1 OR has_crowd) THEN 'stray'
        WHEN person = 1 THEN 'holder'
        ELSE 'guest' END"""
    return tracks.withColumn("person", F.row_number().over(rank_window)).selectExpr(
        *_TRACK_KEY,
        "is_crowd",
        f"if(is_crowd, NULL, struct(person, {role} AS role)) AS whose",
    )


def _assign_readings(readings: DataFrame) -> DataFrame:
    """Assign each reading to a person using its `weigher` and its day and account context."""
    basis = """CASE
        WHEN client_id IS NULL THEN 'no account'
        WHEN is_misread THEN 'misread'
        WHEN weigher IS NOT NULL THEN 'weighing'
        WHEN coalesce(is_crowd, is_crowded) THEN 'crowd'
        WHEN is_contested THEN 'ambiguous'
        WHEN coalesce(regulars = 1 AND NOT has_crowd, true) THEN 'only user'
        WHEN is_alone THEN 'same day'
        ELSE 'ambiguous' END"""
    assigned_person = """CASE basis
        WHEN 'weighing' THEN weigher
        WHEN 'only user' THEN struct(1 AS person, 'holder' AS role)
        WHEN 'same day' THEN seen END"""
    return (
        readings.withColumn("basis", F.expr(basis))
        .withColumn("whose", F.expr(assigned_person))
        .selectExpr(
            *_READING_COLUMNS,
            "whose.person",
            "whose.role",
            "basis",
            "if(client_id IS NULL, NULL, int(coalesce(regulars, 1))) AS account_people",
        )
    )
