"""Sample input tables and hand-calculated expected output for a class spanning a year boundary."""

from collections import Counter
from datetime import date

from tests.building import (
    FINISH,
    START,
    a_class,
    at,
    day,
    document,
    entry,
    make_leave,
    order,
)

_FULL_BODY_SCAN = (
    '{"weight":80,"left_arm_muscle":2.5,"right_arm_muscle":2.6,'
    '"left_leg_muscle":7.4,"right_leg_muscle":7.6,"weight_max":85}'
)
_LONG_MEMO = '{"at":"08:30","fat":null,"memo":"this remark is longer than thirty-two characters"}'


def _make_audit_timestamps(created_time: str, updated_time: str) -> dict:
    return dict(
        created_at=at(day(7), created_time), updated_at=at(day(7), updated_time)
    )


TABLES = dict(
    classes=[
        a_class(1),
        a_class(2, kind=1),
        a_class(3, kind=2, aasm_state="started"),
        a_class(4, kind=2, started_at=day(7), finished_at=day(63)),
    ],
    class_orders=[
        order(1, 11),
        order(1, 12),
        order(1, 12),
        order(1, 13, "cancelled"),
        *(order(class_id, 13) for class_id in (2, 3, 4)),
    ],
    service_leaves=[
        make_leave(date(2024, 12, 9), date(2024, 12, 13)),
        make_leave(date(2024, 12, 28), date(2025, 1, 2)),
        make_leave(date(2025, 1, 6), None),
        make_leave(date(2024, 12, 2), date(2024, 12, 16), class_id=2, client_id=12),
    ],
    client_entries=[
        entry(day(-8), "waist", 90, source=None),
        entry(day(-7), "hip", 100, source=None),
        entry(day(-1), "weight", 81),
        entry(day(-1), "left_arm_muscle", 2.5),
        entry(day(1), "weight", "80.50", string_value="heavy"),
        entry(day(3), "waist", 88, source=None),
        entry(
            day(7), "weight", 80.2, source=8, **_make_audit_timestamps("08:00", "12:00")
        ),
        entry(
            day(7),
            "weight",
            79.9,
            measurement_id=501,
            **_make_audit_timestamps("09:00", "09:00")
        ),
        entry(
            day(7),
            "weight",
            79.8,
            measurement_id=501,
            **_make_audit_timestamps("09:00", "10:00")
        ),
        entry(day(7), "weight", None, **_make_audit_timestamps("11:00", "11:00")),
        entry(day(7), "weight_max", 85),
        entry(day(7), "albumin", 4.2),
        entry(day(9), "weight", 79.5),
        entry(date(2024, 12, 30), "note", string_value="it's ok", source=8),
        entry(date(2025, 1, 19), "weight", 76),
        entry(date(2025, 1, 20), "weight", 75.9),
        entry(START, "weight", 60, source=1, client_id=12),
        entry(START, "left_arm_muscle", 2, source=1, client_id=12),
        entry(FINISH, "weight", 58, source=1, client_id=12),
        entry(day(7), "weight", 70, source=1, client_id=13),
    ],
    measurements=[
        document(501, day(7), '{"weight":79.8,"bmi":26}', "InBody"),
        document(502, day(14), _FULL_BODY_SCAN),
        document(503, day(14), '{"weight":1}', "FileUpload"),
        document(504, day(14), '{"weight":2}', None),
        document(505, date(2025, 1, 19), '{"weight":3}', "omron"),
        document(506, day(9), _LONG_MEMO, "inbody", member_id=12),
    ],
)

# key, client_id, week, which_day, date, value, source, by_measurements
_EXPECTED_READINGS = [
    ("hip", 11, 46, 0, day(-7), "100", -1, 0),
    ("weight", 11, 46, 0, day(-1), "81", 2, 0),
    ("left_arm_muscle", 11, 46, 0, day(-1), "2.5", 2, 0),
    ("so_score", 11, 46, 0, day(-1), "3.09", 2, 0),
    ("weight", 11, 47, 2, day(1), "80.5", 2, 0),
    ("waist", 11, 47, 4, day(3), "88", -1, 0),
    ("weight", 11, 48, 8, day(7), "79.8", 2, 501),
    ("weight", 11, 48, 10, day(9), "79.5", 2, 0),
    ("weight", 11, 49, 15, day(14), "80", 12, 502),
    ("left_arm_muscle", 11, 49, 15, day(14), "2.5", 12, 502),
    ("right_arm_muscle", 11, 49, 15, day(14), "2.6", 12, 502),
    ("left_leg_muscle", 11, 49, 15, day(14), "7.4", 12, 502),
    ("right_leg_muscle", 11, 49, 15, day(14), "7.6", 12, 502),
    ("weight_max", 11, 49, 15, day(14), "85", 12, 502),
    ("so_score", 11, 49, 15, day(14), "25.13", 12, 502),
    ("note", 11, 1, 43, date(2024, 12, 30), "its ok", 8, 0),
    ("weight", 11, 3, 63, date(2025, 1, 19), "76", 2, 0),
    ("weight", 12, 46, 0, START, "60", 1, 0),
    ("left_arm_muscle", 12, 46, 0, START, "2", 1, 0),
    ("so_score", 12, 46, 1, START, "3.33", 1, 0),
    ("weight", 12, 47, 1, START, "60", 1, 0),
    ("left_arm_muscle", 12, 47, 1, START, "2", 1, 0),
    ("so_score", 12, 47, 1, START, "3.33", 1, 0),
    ("at", 12, 48, 10, day(9), "08:30", -1, 506),
    ("fat", 12, 48, 10, day(9), "null", -1, 506),
]
EXPECTED_LOG = Counter(
    (7, 1, START, FINISH, *reading, 900) for reading in _EXPECTED_READINGS
)

# The day 8 weight is the only reading superseded by a later one in the same week.
EXPECTED_WEEKLY_RESULTS = Counter(
    tuple(map(str, row)) for row in EXPECTED_LOG if "79.8" not in row
)
