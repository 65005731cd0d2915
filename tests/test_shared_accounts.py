"""Test splitting high-volume shared accounts into distinguishable people. All readings are synthetic."""

import json
import random
from collections import defaultdict

from courseline.models.shared_accounts import split_accounts
from courseline.operators.documents import as_documents
from tests.building import day, document, make_table_df


def test_identifies_distinct_people_regardless_of_account_volume(spark):
    rng = random.Random(0)
    ground_truth = [
        *((1, label, n, 45 + 10 * label, None) for label in range(9) for n in range(5)),
        *(
            (
                2,
                label,
                n,
                45 + 9 * (label % 10) + rng.uniform(-0.4, 0.4),
                150 + 15 * (label // 10),
            )
            for label in range(30)
            for n in range(40)
        ),
        *(
            (3, "anyone", n // 30, rng.gauss(72, 9), rng.gauss(165, 7))
            for n in range(1200)
        ),
        *((3, "regular", n, 100 + rng.random(), 140) for n in range(40)),
        (3, "visitor", 5, 160, 200),
        *((4, kg, n, kg, None) for kg in (66, 70) for n in range(9)),
        (4, "either", 9, 68, None),
    ]
    documents = [
        document(
            measurement_id,
            day(offset),
            json.dumps(dict(weight=kg, height=cm)),
            member_id=account_id,
        )
        for measurement_id, (account_id, _, offset, kg, cm) in enumerate(ground_truth)
    ]

    result_rows = split_accounts(
        make_table_df(spark, "client_entries", []),
        as_documents(make_table_df(spark, "measurements", documents)),
    ).collect()

    assert len(result_rows) == 2 * len(ground_truth)
    assert {row.client_id: row.account_people for row in result_rows} == {
        1: 9,
        2: 30,
        3: 1,
        4: 2,
    }
    assignments = defaultdict(set)
    for row in result_rows:
        assignments[ground_truth[row.measurement_id][:2]].add((row.person, row.basis))
    assert assignments[3, "anyone"] == {(None, "crowd")}
    assert assignments[4, "either"] == {(None, "ambiguous")}
    separable_labels = {
        1: range(9),
        2: range(30),
        3: ["regular", "visitor"],
        4: [66, 70],
    }
    for account_id, labels in separable_labels.items():
        actual = sorted(
            assignment
            for label in labels
            for assignment in assignments[account_id, label]
        )
        assert actual == [(person + 1, "weighing") for person in range(len(labels))]
