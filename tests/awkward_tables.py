"""Synthetic tables dense in edge cases: ties, nulls, duplicates, overlaps and malformed text.

Values are sampled from small pools, so rows collide on every key, and half are skewed to one client.
"""

import datetime
import json
import random
from decimal import Decimal

from courseline.functions.metrics import LIMB_MUSCLES
from tests.building import (
    FINISH,
    START,
    a_class,
    at,
    day,
    document,
    make_leave,
    log_row,
    order,
)

CLASS_IDS = [1, 2, 3, 4, 5, 4095, 4096, 9000, -7, 2**40]
CLIENT_IDS = [11] * 8 + [12, 13, 14, 15, 16, 17, -1, 2**62]
KEYS = ["weight"] * 8 + [*LIMB_MUSCLES] * 3 + ["body_fat", "waist", "hip", "leftmuscle"]
EDGE_CASE_KEYS = [
    "",
    "weight ",
    "Weight",
    "albumin",
    "WEIGHT_MAX",
    "so_score",
    "體重",
    "k" * 64,
    "k" * 65,
]
NUMBERS = [
    "0",
    "-2.5",
    "2.5",
    "30",
    "66.5",
    "70",
    "73",
    "73.000001",
    "80",
    "90.5",
    "300",
    "701",
]
TEXTS = [
    "",
    " ",
    "it's",
    "70.50",
    " 70.5 ",
    "7e1",
    "70,5",
    "７０",
    "null",
    "🥦" * 32,
    'a,"b"\r\n',
]
DAY_OFFSETS = [-8, -7, -2, -1, 0, 1, 2, 3, 4, 10, 11, 17, 42, 44, 55, 56, 62, 63]
# The last two times fall into the hours that daylight saving skips and repeats in New York.
TIMES = [
    None,
    at(START, "08:00"),
    at(START, "08:10"),
    at(START, "08:20:00.000001"),
    at(FINISH, "23:59:59.999999"),
    at(day(57), "00:00"),
    datetime.datetime(2025, 3, 9, 2, 30),
    datetime.datetime(2024, 11, 3, 1, 30),
]
MALFORMED_JSON = [
    None,
    "",
    "{}",
    "[1]",
    "{bad",
    '{"weight":1} x',
    "{'weight':1}",
    '{"a":1,"a":2}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def choice_or_null(values: list):
        return choice([None, *[choice(values)] * 15])

    def random_date():
        return choice_or_null([day(offset) for offset in DAY_OFFSETS])

    def random_payload():
        values = [
            70,
            2.5,
            80.25,
            "73",
            None,
            True,
            " a  'b' ",
            {"z": [1, '🥦  "'], "a": {}},
        ]
        fields = {choice(KEYS + EDGE_CASE_KEYS): choice(values) for _ in range(4)}
        return choice(
            [choice(MALFORMED_JSON), '{"weight":70}', *[json.dumps(fields)] * 2]
        )

    def random_entry():
        return dict(
            client_id=choice_or_null(CLIENT_IDS),
            date=random_date(),
            key=choice_or_null(KEYS + EDGE_CASE_KEYS),
            number_value=choice([None, *[Decimal(choice(NUMBERS))] * 4]),
            string_value=choice([None, None, "x" * 33, choice(TEXTS)]),
            source=choice_or_null([1, 2, 2, 8, -1, 99]),
            measurement_id=choice([None, choice(range(330))]),
            created_at=choice(TIMES),
            updated_at=choice(TIMES),
        )

    def random_log_row():
        return log_row(
            choice([-3, 0, 0, 0, 1, 2, 7, 8, 20, 56, 57]),
            choice(KEYS + EDGE_CASE_KEYS[:-1]),
            choice(NUMBERS * 3 + TEXTS),
            class_id=choice([1] * 9 + CLASS_IDS + [404]),
            client_id=choice(CLIENT_IDS),
            finished_at=choice([FINISH] * 5 + [day(49)]),
            source=choice([2, 2, 2, 8]),
            by_measurements=choice([0, 0, 0, 9, 10]),
            user_id=choice([900] * 5 + [1000]),
        )

    classes = [
        *(a_class(class_id, kind=2) for class_id in (1, 4095, 4096)),
        a_class(2, started_at=day(-84), finished_at=day(-28), user_id=901),
        a_class(3, started_at=FINISH, finished_at=day(112), program_id=8),
        a_class(4, started_at=day(20), user_id=None),
        a_class(5, started_at=None),
        a_class(9000, started_at=day(60), program_id=None),
        a_class(-7, finished_at=None),
        a_class(2**40, aasm_state="Finished"),
    ]
    states = ["registered"] * 3 + ["Registered", "registered ", "cancelled", None]
    entries = [random_entry() for _ in range(2500)]
    providers = ["tanita", "tanita", "tanita ", "InBody", "FileUpload"]
    unique_logs = {
        tuple(row.items()): row for row in (random_log_row() for _ in range(4000))
    }
    return dict(
        classes=classes,
        class_orders=[
            order(choice_or_null(CLASS_IDS), choice_or_null(CLIENT_IDS), choice(states))
            for _ in range(200)
        ],
        service_leaves=[
            make_leave(
                random_date(),
                random_date(),
                choice_or_null(CLASS_IDS),
                choice_or_null(CLIENT_IDS),
            )
            for _ in range(60)
        ],
        client_entries=entries + entries[:200],
        measurements=[
            document(
                document_id,
                random_date(),
                random_payload(),
                choice_or_null(providers),
                choice_or_null(CLIENT_IDS),
            )
            for document_id in range(300)
        ],
        backfill_requests=[
            dict(
                class_id=choice_or_null(CLASS_IDS),
                measurement_id=choice_or_null(range(330)),
            )
            for _ in range(200)
        ],
        class_logs=list(unique_logs.values()),
        recent_logs=list(unique_logs.values())[:50] * 2,
    )
