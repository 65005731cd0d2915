"""Check calibrations against reference solutions, and name matching and account splitting against
the ground truth of synthetic readings."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from courseline.models import name_evidence
from courseline.models.devices import estimate_scale_biases
from courseline.models.dietitians import estimate_adjusted_effects
from courseline.models.metric_names import match_names
from courseline.models.ranges import compute_sigma_clipped_ranges
from courseline.models.shared_accounts import split_accounts
from courseline.operators.documents import as_documents
from courseline.sources.scratch import stage
from tests.building import (
    START,
    a_class,
    day,
    document,
    entry,
    make_table_df,
    make_df,
    log_row,
)


@pytest.fixture
def rng():
    return random.Random(0)


def one_hot_encode(labels, levels):
    return np.array(
        [[label == level for level in levels] for label in labels], dtype=float
    )


def test_scale_biases_match_dense_least_squares_fit(spark, rng):
    observed = {
        (offset, source): [
            round(70 + rng.random() * 2, 3) for _ in range(rng.choice([1, 2]))
        ]
        for offset in range(30)
        for source in rng.sample([1, 2, 8, 12], rng.choice([2, 3]))
    }
    entries = [
        entry(day(offset), "weight", kg, source=source)
        for (offset, source), weights in observed.items()
        for kg in [weights[0], *weights]
    ]
    disconnected = [(40, 5, 70), (40, 6, 73)]
    excluded = [
        (41, 1, 70),
        (41, 2, 73.01),
        (42, 9, 70),
        (42, 99, 70),
        (42, None, 70),
        (0, 13, 0),
    ]
    entries += [
        entry(day(n), "weight", kg, source=source)
        for n, source, kg in disconnected + excluded
    ]
    by_source = {
        r.source: r
        for r in estimate_scale_biases(
            make_table_df(spark, "client_entries", entries)
        ).collect()
    }

    days, sources = zip(*observed)
    design = np.hstack(
        [one_hot_encode(sources, [1, 8, 12]), one_hot_encode(days, range(30))]
    )
    coefficients, *_ = np.linalg.lstsq(
        design, [np.mean(weights) for weights in observed.values()], rcond=None
    )
    assert [by_source[source].bias for source in (1, 8, 12)] == pytest.approx(
        coefficients[:3]
    )
    assert [by_source[source].bias for source in (2, 5, 6)] == [0, None, None]
    assert {source: row.day_count for source, row in by_source.items()} == Counter(
        [*sources, 5, 6]
    )


def test_dietitian_effects_match_dense_ridge_fit(spark, rng):
    classes = [
        a_class(n, program_id=2**40 + n % 4, user_id=rng.randrange(6))
        for n in range(14)
    ]
    outcomes = [
        (rng.choice(classes), rng.choice([60, 91.5, 95, 98, 101, 130]))
        for _ in range(150)
    ]
    orphaned = [(a_class(99, user_id=None), 50), (a_class(404), 50)]
    logs = [
        log_row(which_day, value=kg, class_id=class_row["id"], client_id=client)
        for client, (class_row, final_kg) in enumerate(outcomes + orphaned)
        for which_day, kg in [(0, 100), (20, 100), (50, final_kg), (55, "n/a")]
    ]
    classes_df = make_table_df(spark, "classes", [*classes, orphaned[0][0]])
    actual = sorted(
        estimate_adjusted_effects(
            make_table_df(spark, "class_logs", logs), classes_df
        ).collect()
    )

    users = sorted({class_row["user_id"] for class_row, _ in outcomes})
    user_one_hot = one_hot_encode(
        [class_row["user_id"] for class_row, _ in outcomes], users
    )
    program_one_hot = one_hot_encode(
        [class_row["program_id"] % 4 for class_row, _ in outcomes], range(4)
    )
    design = np.hstack([np.ones((len(outcomes), 1)), user_one_hot, program_one_hot])
    losses = np.clip([100 - final_kg for _, final_kg in outcomes], -20, 20)
    penalty = np.diag([0] + [10] * (design.shape[1] - 1))
    intercept, *effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ losses
    )
    counts = user_one_hot.sum(axis=0)
    expected = zip(
        users, counts, losses @ user_one_hot / counts, intercept + np.array(effects)
    )
    np.testing.assert_allclose(actual, list(expected), rtol=1e-9)


@pytest.mark.parametrize("max_passes, max_broadcast_bytes", [(20, 10_000), (1, 0)])
def test_sigma_clipped_ranges_match_reference_loop(
    spark, rng, max_passes, max_broadcast_bytes
):
    metrics = {
        "weight": [round(rng.uniform(60, 80)) for _ in range(300)] + [1e18, 700, 0],
        "flat": [0.1] * 7,
        "on the limit": [0.3] * 9 + [0.7],
        "": [5],
    }
    entries = [
        entry(START, key, value)
        for key, values in metrics.items()
        for value in [*values, None]
    ]
    entries_df = make_table_df(
        spark, "client_entries", [*entries, entry(START, None, 1)]
    )
    actual = compute_sigma_clipped_ranges(
        entries_df, max_passes=max_passes, max_broadcast_bytes=max_broadcast_bytes
    )

    by_key = {key: stats for key, *stats in actual.collect()}
    assert by_key.keys() == metrics.keys()
    for key, values in metrics.items():
        inliers, passes = np.array(values, dtype=float), 0
        while passes < max_passes and any(
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-12
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected = [
            len(values),
            len(inliers),
            passes,
            inliers.mean(),
            inliers.std(),
            min(inliers),
            max(inliers),
        ]
        assert by_key[key] == pytest.approx(expected)


def get_matches(rows):
    return {
        row.name: (row.proposed_name, row.evidence)
        for row in rows
        if row.status == "matched"
    }


def test_matches_metric_aliases_but_not_similar_distinct_metrics(spark, rng):
    entries = [entry(None, None, client_id=None)]
    documents = [document(-1, None, "{bad")]
    for client in range(600):
        weight = rng.gauss(72, 12)
        fat = rng.gauss(32, 6)
        arm = rng.gauss(2.5, 0.4)
        scan_values = dict(
            weight=weight, body_fat=fat, left_arm=arm, right_arm=arm * 1.01
        )
        documents.append(
            document(client, START, json.dumps(scan_values), member_id=client)
        )
        manual_values = dict(
            weight=weight, pulse=rng.gauss(72, 7), heart_rate=rng.gauss(72, 7)
        )
        if client < 40:
            manual_values |= {
                "體重": weight + 0.3,
                "Weight ": weight,
                "pulse ": 72,
                "Fat-Rate": None,
            }
            payload = json.dumps({"fat_rate": f"{fat - 0.4:.1f}"})
            documents.append(document(1000 + client, day(2), payload, member_id=client))
        entries += [
            entry(day(1), key, value, client_id=client)
            for key, value in manual_values.items()
        ]
    actual = match_names(
        make_table_df(spark, "client_entries", entries),
        as_documents(make_table_df(spark, "measurements", documents)),
    ).collect()

    assert [row.name for row in actual if row.status == "kept apart"] == ["left_arm"]
    assert get_matches(actual) == {
        "Weight ": ("weight", "spelling"),
        "體重": ("weight", "paired values"),
        "fat_rate": ("body_fat", "paired values"),
        "Fat-Rate": ("body_fat", "spelling"),
        "pulse ": ("pulse", "spelling"),
        "heart_rate": ("pulse", "distribution"),
    }
    canonical_names = {row.proposed_name for row in actual}
    assert canonical_names == {"weight", "body_fat", "left_arm", "right_arm", "pulse"}


def test_splits_shared_account_by_person(spark, rng):
    ground_truth = [
        *((1, "dieter", n, 90 - n / 3, 170) for n in range(40)),
        *((1, "dieter", 200 + n, 99, None) for n in range(3)),
        *((1, "partner", n * 5, 58, None) for n in range(6)),
        *((1, "taller twin", n * 7, 84, 190) for n in range(4)),
        (1, "visitor", 9, 120, None),
        (1, "typo", 10, 850, None),
        *((2, "single", n, 70 + rng.random(), 160) for n in range(9)),
        *(
            (3, "anyone", n // 9, rng.gauss(72, 9), rng.gauss(165, 7))
            for n in range(400)
        ),
    ]
    documents = [
        document(
            doc_id,
            day(offset),
            json.dumps(dict(weight=kg, height=cm)),
            member_id=account,
        )
        for doc_id, (account, _, offset, kg, cm) in enumerate(ground_truth)
    ]
    entries = [entry(None, "weight", 70), entry(START, "weight", 70, client_id=None)]
    actual = split_accounts(
        make_table_df(spark, "client_entries", entries),
        as_documents(make_table_df(spark, "measurements", documents)),
    ).collect()

    document_rows = [row for row in actual if row.origin == "document"]
    assert len(actual) == len(document_rows) + len(entries)
    field_counts = Counter(row.measurement_id for row in document_rows)
    assert field_counts == dict.fromkeys(range(len(ground_truth)), 2)
    assignments = defaultdict(set)
    for row in document_rows:
        if row.key == "weight":
            assignments[ground_truth[row.measurement_id][1]].add(
                (row.person, row.role, row.basis)
            )
    assert assignments == {
        "dieter": {(1, "holder", "weighing")},
        "partner": {(2, "guest", "weighing")},
        "taller twin": {(3, "guest", "weighing")},
        "visitor": {(4, "stray", "weighing")},
        "typo": {(None, None, "misread")},
        "single": {(1, "holder", "weighing")},
        "anyone": {(None, None, "crowd")},
    }


def test_splits_similar_concurrent_weight_series_and_preserves_all_readings(spark, rng):
    profiles_by_account = {
        1: [(70, 14), (72, 38)],
        2: [(60.2, None), (64.9, None)],
        3: [(66, None), (69.2, None)],
    }
    entries, ground_truth = [], {}
    for account, profiles in profiles_by_account.items():
        for n in range(40):
            (kg, fat), ids = profiles[n % 2], dict(
                client_id=account, measurement_id=len(ground_truth)
            )
            ground_truth[len(ground_truth)] = account, n % 2
            entries.append(
                entry(day(n // 2), "weight", kg + rng.uniform(-0.2, 0.2), **ids)
            )
            entries.append(entry(day(n // 2), "body_fat", fat, **ids))
    entry_by_basis = {
        "ambiguous": entry(day(3), "waist", 80, client_id=1),
        "weighing": entry(day(21), "weight", string_value="60.0", client_id=2),
        "same day": entry(day(21), "waist", 80, client_id=2),
        "only user": entry(None, "systolic", 120, client_id=4),
        "no account": entry(START, "weight", 70, client_id=None),
    }
    crowd_entries = [
        entry(START, "weight", 40 + n / 10, client_id=5) for n in range(600)
    ]
    entries_df = make_table_df(
        spark,
        "client_entries",
        [*entries, *entry_by_basis.values(), *entry_by_basis.values(), *crowd_entries],
    )

    actual = split_accounts(
        entries_df, as_documents(make_table_df(spark, "measurements", []))
    ).collect()

    linked_rows = [row for row in actual if row.measurement_id is not None]
    assert len(linked_rows) == len(entries) and {
        row.account_people for row in linked_rows
    } == {2}
    identities = {
        (*ground_truth[row.measurement_id], row.person) for row in linked_rows
    }
    assert (
        len(identities)
        == len({(account, person) for account, _, person in identities})
        == 6
    )
    unlinked_counts = Counter(row.basis for row in actual if row.measurement_id is None)
    assert unlinked_counts == dict.fromkeys(entry_by_basis, 2) | {
        "crowd": len(crowd_entries)
    }
    unassigned_reasons = {"ambiguous", "no account", "crowd"}
    assert all(
        (row.person is None) == (row.basis in unassigned_reasons) for row in actual
    )


def test_matches_text_converted_units_and_negative_values_but_not_left_right_pairs(
    spark, rng
):
    entries = []
    for client in range(100):
        weight = rng.gauss(72, 12)
        arm = rng.gauss(2.5, 0.4)
        t_score = rng.gauss(-3, 1)
        scan_values = dict(
            weight=weight, limb_a=arm, limb_c=arm * 1.002, t_score=t_score
        )
        manual_values = dict(
            weight_lb=weight * 2.2046, limb_b=arm * 1.001, bone=t_score
        )
        calf = rng.gauss(36, 3)
        manual_values |= dict(left_calf=calf, right_calf=calf, calf=calf)
        if client < 2:
            manual_values["kilos"] = weight
        for values, doc_id in ((scan_values, client), (manual_values, None)):
            for key, value in values.items():
                entries.append(
                    entry(START, key, value, client_id=client, measurement_id=doc_id)
                )
        for key in ("note", "備註"):
            entries.append(
                entry(START, key, string_value=f"remark {client % 7}", client_id=client)
            )
    entries += [entry(None, "weight"), entry(None, "note"), entry(START, "unused")]

    actual = match_names(
        make_table_df(spark, "client_entries", entries),
        as_documents(make_table_df(spark, "measurements", [])),
    ).collect()

    by_name = {row.name: row for row in actual}
    assert get_matches(actual) == {
        "weight_lb": ("weight", "constant ratio"),
        "備註": ("note", "equal text"),
        "bone": ("t_score", "paired values"),
        "limb_b": ("limb_c", "paired values"),
        "calf": ("right_calf", "paired values"),
    }
    assert by_name["weight_lb"].factor == pytest.approx(2.2046)
    # limb_a would match limb_c transitively via limb_b, but the two co-occur in the same documents.
    assert (by_name["limb_a"].status, by_name["limb_a"].matched_name) == (
        "kept apart",
        "limb_b",
    )
    assert by_name["left_calf"].status == "kept apart"
    assert (by_name["kilos"].status, by_name["kilos"].matched_name) == (
        "thin evidence",
        "weight",
    )
    assert (by_name["unused"].status, by_name["weight"].status) == (
        "no values",
        "no match",
    )


def test_candidate_count_scales_linearly_for_metrics_of_similar_magnitude(spark):
    def count_candidates(name_count):
        observations = spark.range(name_count * 4).selectExpr(
            "string(id DIV 4) AS name",
            "id % 4 AS client_id",
            "DATE'2025-01-01' AS date",
            "50 + pmod(xxhash64(id), 1000) / 100 AS number",
            "bigint(NULL) AS text",
            "false AS is_field",
        )
        profiles = name_evidence.profile_names(observations)
        return name_evidence.generate_candidate_pairs(
            name_evidence.aggregate_monthly_values(observations, profiles), profiles
        ).count()

    small_count = count_candidates(1000)
    large_count = count_candidates(4000)
    assert large_count < 4.3 * small_count and large_count < 30 * 4000


def test_matches_names_with_low_client_overlap(spark, rng):
    entries = [entry(None, "note"), entry(None, "dose")]
    for client in range(1200):
        text = f"remark {client}"
        amount = rng.gauss(50 if client < 610 else 80, 8)
        variants = [("note", "dose", 1)] * (client < 610) + [("備註", "drops", 7.3)] * (
            client >= 590
        )
        for text_key, number_key, factor in variants:
            entries.append(entry(START, text_key, string_value=text, client_id=client))
            entries.append(entry(START, number_key, amount * factor, client_id=client))

    actual = match_names(
        make_table_df(spark, "client_entries", entries),
        as_documents(make_table_df(spark, "measurements", [])),
    ).collect()

    assert get_matches(actual) == {
        "備註": ("note", "equal text"),
        "drops": ("dose", "constant ratio"),
    }


def test_candidates_include_all_strong_evidence_pairs_regardless_of_rank_distance(
    spark,
):
    observations = (
        spark.range(30 * 500)
        .selectExpr("id DIV 500 AS n", "id % 500 AS client")
        .selectExpr(
            "string(n) AS name",
            "if(n < 20, client, n * 500 + client) AS client_id",
            "DATE'2025-01-01' AS date",
            "if(n < 10, NULL, if(n < 20, n * (client + 1), client - 275D + n)) AS number",
            "if(n < 10, client, NULL) AS text",
            "false AS is_field",
        )
    )
    profiles = stage(name_evidence.profile_names(observations))
    monthly_values = stage(
        name_evidence.aggregate_monthly_values(observations, profiles)
    )
    all_pairs = list(combinations(sorted(map(str, range(30))), 2))
    all_pairs_df = make_df(spark, "name string, matched_name string", all_pairs)
    strong_pairs_df = name_evidence.evaluate_value_evidence(
        all_pairs_df, monthly_values, profiles
    ).filter("is_firm")

    expected = set(strong_pairs_df.select(*name_evidence.PAIR_KEY).collect())
    assert len(expected) == 3 * 45
    assert expected <= set(
        name_evidence.generate_candidate_pairs(monthly_values, profiles).collect()
    )
