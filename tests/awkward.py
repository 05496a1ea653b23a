"""Small, deterministic edge-case tables with much dirtier data than the samples.

All data is synthetic, including the malformed API responses and corrupted frames.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import (
    DAY,
    EPOCH,
    MICROSECOND,
    NOW,
    make_arrow_table,
    make_fetch,
    encode_framed_review,
    make_page,
    make_record,
    make_api_review,
    make_statistic,
)

HALF_STAR_RATINGS = [f"{half_stars / 2:.1f}" for half_stars in range(1, 11)]
UNUSUAL_RATINGS = ["4", "0.0", "4.25", "4.50", "10.0", "3.3", "-4", "-0.0"]
MALFORMED_RATINGS = [
    "NaN",
    "--4.0",
    "4,5",
    " 4.0",
    "4.0\n",
    "",
    "４.０",
    "1e1",
    "4.",
    None,
]
LOG_RATINGS = (
    ["5.0"] * 40
    + HALF_STAR_RATINGS * 2
    + UNUSUAL_RATINGS
    + MALFORMED_RATINGS
    + ["-5.0"] * 3
)
TEXTS = [
    None,
    "",
    " ",
    "Clear and useful.",
    "line\nbreak",
    "é 👍🏽",
    'a "quote"',
    "long " * 900,
]
AUTHORS = [f"Author {i}" for i in range(60)] + ["", "Anonymous Learner", "author 1"]
MIDNIGHT = NOW.replace(hour=0)
BOUNDARY_TIMESTAMPS = [
    boundary + offset
    for boundary in (
        EPOCH,
        NOW - 90 * DAY,
        NOW - 91 * DAY,
        MIDNIGHT - 90 * DAY,
        MIDNIGHT + DAY,
    )
    for offset in (-MICROSECOND, timedelta(), MICROSECOND)
] + [EPOCH - 400 * DAY, NOW + 3000 * DAY]


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    reviews = _generate_reviews(rng)
    tables = {
        "reviews": reviews,
        "review_frames": _generate_frames(rng),
        "fraud_labels": _generate_verdicts(rng, reviews),
        "crawls": _generate_crawls(rng),
        "api_fetches": _generate_fetches(rng),
        "served_lifetime": _generate_served_statistics(rng, [1, 2, 3, 90, 91]),
        "served_recent": _generate_served_statistics(rng, [1, 4, 90, -5]),
        "stats_updates": _generate_messages(rng),
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(make_arrow_table(name, shuffled), f"{output_dir}/{name}.parquet")


def _generate_reviews(rng):
    """Generate reviews with bursts, long gaps, out-of-order arrivals and one skewed review id."""
    rows, current_time = [], NOW - 540 * DAY
    for i in range(1500):
        current_time += timedelta(minutes=rng.choice([0, 0, 0, 1, 1, 5, 30]))
        current_time += rng.randrange(28) * DAY if i % 40 == 0 else timedelta()
        arrived_at = current_time - timedelta(minutes=rng.choice([0] * 6 + [1, 6, 45]))
        delay = rng.choice([0] * 12 + [-1, -20, 1, 30, 89, 90, 91, 200]) * DAY
        created = arrived_at - delay - rng.choice([0, 0, 1, 1500]) * MICROSECOND
        row = make_record(
            i * 3 - 50,
            rng.choice(LOG_RATINGS),
            course_id=rng.choice([1] * 6 + [2, 3, 4, 5, -5, 2**62]),
            course_title=rng.choice(["Knots"] * 12 + ["Knots II", "", None]),
            author=rng.choice(AUTHORS),
            source_partition=rng.randrange(3),
            arrived_at=arrived_at,
            review_id=rng.choice([7, i, i, max(i - rng.randrange(60), 0)]),
            title=rng.choice(TEXTS[:5]),
            content=rng.choice(TEXTS),
            created=rng.choice(BOUNDARY_TIMESTAMPS) if rng.random() < 0.06 else created,
            modified=MIDNIGHT + rng.randrange(-200, 2) // 50 * 50 * DAY,
        )
        if rows and rng.random() < 0.1:
            row = rng.choice(rows[-30:]) | {
                name: row[name] for name in ("record_id", "arrived_at")
            }
        if rng.random() < 0.1:
            row[rng.choice(list(row)[3:])] = None
        if i < 3 or rng.random() < 0.01:
            row |= dict.fromkeys(list(row)[3:])
        rows.append(row)
    return rows


def _generate_frames(rng):
    rows = []
    for frame_id in range(300):
        review = make_record(
            rng.choice([frame_id, -(2**63), 2**63 - 1]),
            rng.choice(HALF_STAR_RATINGS + UNUSUAL_RATINGS + MALFORMED_RATINGS[:3]),
            course_id=rng.choice([1, 1, 2, -5]),
            course_title=rng.choice(["Knots", "Nœuds", ""]),
            content=rng.choice([*TEXTS, b"\xff\xfe"]),
            created=rng.choice(BOUNDARY_TIMESTAMPS),
        )
        frame = encode_framed_review(review)
        offset = rng.randrange(len(frame))
        bit_flipped = (
            frame[:offset]
            + bytes([frame[offset] ^ 1 << rng.randrange(8)])
            + frame[offset + 1 :]
        )
        corrupted_frames = [
            None,
            b"",
            frame[:offset],
            frame + b"\x00",
            encode_framed_review(review, 2),
            bit_flipped,
            bit_flipped,
        ]
        payload = rng.choice([frame] * 10 + corrupted_frames)
        rows.append(
            {
                "frame_id": frame_id,
                "source_partition": 0,
                "arrived_at": NOW,
                "payload": payload,
            }
        )
    return rows


def _generate_verdicts(rng, reviews):
    delays = [
        0 * DAY,
        2 * DAY,
        14 * DAY,
        -14 * DAY,
        14 * DAY + MICROSECOND,
        -MICROSECOND,
        40 * DAY,
    ]
    sampled_reviews = rng.sample(
        [row for row in reviews if row["review_id"] is not None], 300
    )
    label_events = sorted(
        (row["arrived_at"] + rng.choice(delays), row["review_id"])
        for row in sampled_reviews
    )
    return [
        {
            "label_id": label_id,
            "review_id": review_id if rng.random() < 0.95 else -1,
            "is_fraud": rng.choice([True, False, False, None]),
            "labeled_at": labeled_at,
        }
        for label_id, (labeled_at, review_id) in enumerate(label_events)
    ]


def _generate_crawls(rng):
    sizes = [
        (40, 5),
        (1, 50),
        (50, 50),
        (51, 50),
        (0, 50),
        (None, 50),
        (9, 0),
        (-3, 5),
        (9, 2),
    ]
    crawls = [
        {
            "crawl_id": crawl_id,
            "course_id": rng.randrange(1, 4),
            "started_at": NOW,
            "page_size": page_size,
            "reported_count": count,
        }
        for crawl_id, (count, page_size) in enumerate(sizes, 1)
    ]
    empty_crawl = {
        "crawl_id": 10,
        "course_id": 4,
        "started_at": NOW - 200 * DAY,
        "reported_count": 0,
    }
    return [*crawls, crawls[0] | empty_crawl]


def _generate_api_review(rng):
    timestamps = [
        "2025-04-01T00:00:00Z",
        "2025-03-31T16:59:59.9999-07:00",
        "2025-06-02T10:00:00.250731+05:30",
        "1969-12-31T23:59:59.9995Z",
        "2024-02-29T08:00:00Z",
    ]
    review = make_api_review(
        rng.randrange(40),
        rating=rng.choice([4, 4.0, 4.5, 0.0, 10.0, -2.5, "4.50", "5"]),
        content=rng.choice([*TEXTS[:7], 17, ["list"]]),
        created=rng.choice(timestamps),
        modified=rng.choice(timestamps),
        course={
            "id": rng.choice([1, "2"]),
            "title": rng.choice(["Knots", ""]),
            "url": "/k/",
        },
    )
    malformed_fields = [
        {"id": rng.choice(["12", "r-17", 1.5, 2**63, None, True, "1\n", [1]])},
        {"rating": rng.choice(["NaN", "--4.0", None, True, {}, "4,5"])},
        {
            "created": rng.choice(
                ["junk", "2025-02-30T00:00:00Z", "2025-01-01T00:00:00", 17]
            )
        },
        {"modified": rng.choice(["2025-01-01", None, "2025-01-01 00:00:00Z"])},
        {
            "user": rng.choice(
                [None, "Vey", {"title": "", "name": 3, "display_name": ""}]
            )
        },
        {
            "course": rng.choice(
                [[], {"id": 1.5, "title": "", "url": ""}, {"id": 1, "title": ""}]
            )
        },
        {"ID": 3, "tags": [{"a": 1}], "user.name": False, "reply": {"id": 1}},
    ]
    non_object = rng.choice([None, "removed", 3, [], json.dumps(review)])
    return rng.choice(
        [review, review, review | rng.choice(malformed_fields)] * 4 + [non_object]
    )


def _generate_fetches(rng):
    rows = []
    for fetch_id in range(120):
        results = [_generate_api_review(rng) for _ in range(rng.choice([0, 3, 20]))]
        valid_body = make_page(
            results, previous=rng.choice([None, "https://example.test/?a=1&b=é", 5])
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            "[]",
            valid_body[:-9],
            valid_body + " x",
            f"{valid_body},{valid_body}",
        ]
        invalid_bodies += [make_page(results, count="3"), make_page(results, count=2.5)]
        invalid_bodies += ['{"count": 1, "results": 1}']
        rows.append(
            make_fetch(
                fetch_id,
                rng.choice(
                    [valid_body, f" {valid_body}\n", rng.choice(invalid_bodies)]
                ),
                crawl_id=rng.choice([1] * 5 + [2, 3, 4, 5, 9, 77]),
                page_no=rng.randrange(1, 8),
                http_status=rng.choice([200] * 6 + [None, 429, 503]),
                fetched_at=MIDNIGHT
                - rng.randrange(4) * DAY
                - rng.randrange(2) * MICROSECOND,
            )
        )
    return rows


def _generate_served_statistics(rng, course_ids):
    return [
        make_statistic(
            course_id,
            rng.randrange(3),
            4.5,
            last_review_time=rng.choice(BOUNDARY_TIMESTAMPS),
        )
        for course_id in course_ids
    ]


def _generate_messages(rng):
    rows = []
    for i in range(200):
        count = rng.randrange(-1, 4)
        averages = [4.5 / (count or 1)] * 5 + [float("nan"), float("-inf"), 3.0]
        statistic = make_statistic(
            rng.choice([1, 1, 1, 2, 4, -5, 6]),
            count,
            4.5,
            average_rating=rng.choice(averages),
            count_two_stars=rng.choice([0, 0, 1, -1, 9]),
            last_review_time=NOW + (i - rng.choice([0, 0, 30])) * MICROSECOND,
        )
        feed = rng.choice(["long-term-stats", "recent-stats"] * 5 + ["Recent-Stats"])
        message = {"update_id": i - 20, "feed": feed, "published_at": NOW, **statistic}
        rows += [message] * rng.choice([1, 1, 2])
    return rows
