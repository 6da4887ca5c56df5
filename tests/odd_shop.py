"""A small synthetic shop dataset with many edge cases. All malformed text is synthetic too.

One user and one product each account for about a third of the ratings, IDs include the int64
minimum and maximum, many ratings share a timestamp, and some factor vectors are duplicates.
"""

import math
import random
from datetime import datetime, timedelta, timezone

from shelfwise import schemas
from shelfwise.settings import RATING_MARKER

GUEST, BESTSELLER = 7, 7
USER_IDS = [GUEST, 0, -3, 2**63 - 1, -(2**63), 2**33 + 1, *range(100, 130)]
PRODUCT_IDS = [BESTSELLER, 0, -5, 2**63 - 1, -(2**63), 2**40, *range(200, 284)]
NAN, INF = math.nan, math.inf

_BASE_ARRIVAL_TIME = datetime(2024, 1, 31, tzinfo=timezone.utc)
_FEBRUARY_START_EPOCH = 1_706_745_600
_TIMESTAMPS = [
    *(0, -1, -(2**31), 2**31 - 1),
    *(_FEBRUARY_START_EPOCH + offset for offset in (-28801, -28800, -1, 0)),
    *range(_FEBRUARY_START_EPOCH - 400_000, _FEBRUARY_START_EPOCH + 200_000, 25_000),
]

_EDGE_CASE_RATING_FIELDS = [
    [" +100", "0200\t", "4.", " 12 "],
    ["100", "200", "4.0E+00", "12", "extra", ""],
    ["101", "201", "-0", "-7\r"],
    ["101", "201", "0.0", "-7"],
    ["101", "201", ".5", "-2147483648"],
    ["102", "202", "1e-999", "5"],
    [""],
    ["user", "product", "score", "ts"],
    ["100", "200", "4"],
    ["100", "200", "4", ""],
    ["100.0", "200", "4", "1"],
    ["9223372036854775808", "200", "4", "1"],
    ["100", "２００", "4", "1"],
    ["100", "200\x7f", "4", "1"],
    ["100", "200", "NaN", "1"],
    ["100", "200", "1e999", "1"],
    ["100", "200", "4f", "1"],
    ["100", "200", "4", "2147483648"],
    ["100", "200", "4", "1\u2028"],
]
_EDGE_CASE_PRODUCT_LINES = [
    '200^ 无线 "mouse", black\t^1,2^X^\x01https://example.com/a,b.jpg ^ b|a| a||B ^',
    "0201^\xa0kept\u3000^^^^^^extra",
    "202^shifted^name^1^X^url^\xe9|e\u0301^tags",
    "203^too^few^fields^here^only",
    "two^bad id^1^X^url^a^t",
    "",
]


def tables():
    rng = random.Random(11)
    return {
        schemas.PRODUCT_LINES: _add_line_numbers(_generate_product_lines(rng)),
        schemas.RATING_LINES: _add_line_numbers(
            line for line in _generate_rating_texts(rng, ",", 300) if "\r" not in line
        ),
        schemas.RATINGS: _generate_stored_ratings(rng),
        schemas.APP_LOGS: [
            (n, _generate_arrival_time(rng), line)
            for n, line in _add_line_numbers(_generate_log_lines(rng))
        ],
        schemas.RATING_MESSAGES: [
            (
                n,
                _generate_arrival_time(rng),
                rng.choice(["logProcessor", None]),
                payload,
            )
            for n, payload in _add_line_numbers(
                [None, *_generate_rating_texts(rng, "|", 200), "555|666|4|1"]
            )
        ],
        schemas.RECENT_LISTS: _generate_recent_rating_lists(rng),
        schemas.USER_FACTORS: _generate_factors(rng, [*USER_IDS[:-4], 999]),
        schemas.PRODUCT_FACTORS: _generate_factors(rng, [*PRODUCT_IDS[:-6], 888]),
        schemas.SIMILARITY_LISTS: [
            (p, _generate_neighbours(rng, p)) for p in [*PRODUCT_IDS[:-8], 777]
        ],
        schemas.LIVE_RECS: [
            (user, _generate_realtime_recs(rng)) for user in [*USER_IDS[::2], 444, 445]
        ],
    }


def _add_line_numbers(texts):
    return [(3 * index + 1, text) for index, text in enumerate(texts)]


def _sample_skewed_id(rng, ids):
    return ids[0] if rng.random() < 1 / 3 else rng.choice(ids)


def _generate_rating(rng):
    return (
        _sample_skewed_id(rng, USER_IDS),
        _sample_skewed_id(rng, PRODUCT_IDS),
        rng.randint(1, 10) / 2,
        rng.choice(_TIMESTAMPS),
    )


def _generate_stored_ratings(rng):
    rows = [_generate_rating(rng) for _ in range(700)]
    rows += [
        (*_generate_rating(rng)[:2], score, 5)
        for score in (None, NAN, INF, -INF, -1.0, 10.0) * 3
    ]
    rows += [(*_generate_rating(rng)[:3], None) for _ in range(12)]
    rows += [(333, 334, None, None), (333, 334, NAN, 1), (100, 200, 4.0, 12)]
    return rows + rows[:20] + [rows[0]] * 30


def _generate_rating_texts(rng, separator, count):
    rows = [list(map(str, _generate_rating(rng))) for _ in range(count)]
    texts = [separator.join(row) for row in rows + rows[:15] + _EDGE_CASE_RATING_FIELDS]
    rng.shuffle(texts)
    return texts


def _generate_arrival_time(rng):
    return _BASE_ARRIVAL_TIME + timedelta(
        hours=6 * rng.randrange(12), microseconds=rng.choice([-1, 0])
    )


def _generate_product_lines(rng):
    catalog_ids = [*PRODUCT_IDS[:-10], *PRODUCT_IDS[:10], 555]
    valid_lines = [
        f"{product}^name {index}^1^X^https://example.com/{index}^all|{rng.choice('abc')}^tag"
        for index, product in enumerate(catalog_ids)
    ]
    return valid_lines + valid_lines[:2] + _EDGE_CASE_PRODUCT_LINES


def _generate_log_lines(rng):
    rating_logs = [
        f"INFO {RATING_MARKER}{payload}"
        for payload in _generate_rating_texts(rng, "|", 120)
    ]
    return [
        *rating_logs,
        None,
        "",
        "INFO page view",
        f"{RATING_MARKER.lower()}100|200|4|1",
        f"INFO {RATING_MARKER} \n",
        f"{RATING_MARKER}{RATING_MARKER}100|200|4|1",
        f"X{RATING_MARKER} 103|203|4|9 {RATING_MARKER}104|204|4|9",
        f"trace\n{RATING_MARKER}\n105|205|4|9|\nat frame\xa0",
    ]


def _generate_recent_rating_lists(rng):
    def generate_entries():
        edge_cases = [
            None,
            "",
            "200",
            "x:4",
            "200:NaN",
            " 201 : 3 :extra",
            "+202:3.5e0",
        ]
        valid_entries = [
            f"{_sample_skewed_id(rng, PRODUCT_IDS)}:{rng.randint(-2, 10) / 2}"
            for _ in range(40)
        ]
        return rng.sample(
            edge_cases + valid_entries, rng.choice([0, 3, 20, 21, 22, 40])
        )

    invalid_keys = [
        "uid:128",
        "userid:128",
        "userId:0128",
        "userId: 128",
        "userId:+128",
        "userId:-0",
    ]
    keys = [
        *(f"userId:{user}" for user in [*USER_IDS[:-3], 222]),
        *invalid_keys,
        "userId:",
        "",
    ]
    return [(key, generate_entries()) for key in keys]


def _generate_factors(rng, ids):
    centroid_rng = random.Random(5)
    centroids = [[centroid_rng.gauss(0.3, 1) for _ in range(50)] for _ in range(3)]
    vectors = [
        [(x + rng.gauss(0, 0.8)) / 4 for x in rng.choice(centroids)] for _ in ids
    ]
    vectors[2] = [0.0] * 50
    vectors[6] = [-5 * sum(column) for column in zip(*centroids)]
    vectors[8::3] = [vectors[1]] * len(vectors[8::3])
    return list(zip(ids, vectors))


def _generate_neighbours(rng, product_id):
    def sample_score():
        return rng.choice(
            [0.4, 0.6, 0.7, 0.39, -0.2, *(rng.uniform(0.3, 1) for _ in range(5))]
        )

    count = len(PRODUCT_IDS) if product_id == BESTSELLER else rng.choice([0, 2, 15, 35])
    entries = [
        (neighbour_id, sample_score())
        for neighbour_id in rng.sample(PRODUCT_IDS, count)
    ]
    if entries:
        first_id = entries[0][0]
        entries += [
            None,
            (None, 0.9),
            (first_id, sample_score()),
            (first_id, NAN),
            (666, INF),
            (665, None),
        ]
    return entries


def _generate_realtime_recs(rng):
    entries = [(_sample_skewed_id(rng, PRODUCT_IDS), rng.random()) for _ in range(25)]
    return rng.sample(
        [*entries, None, (None, 1.0), (200, None)], rng.choice([0, 1, 8, 28])
    )
