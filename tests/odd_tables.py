"""Small versions of the standard tables that cover the edge cases their schemas allow.

All rows, including the malformed lines, are synthetic test data.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

USER_IDS = [-7, 0, *range(3, 120, 3), 2**31 - 1, 2**31, 2**40 + 3]
ITEM_IDS = [-2, 0, *range(1, 150, 2), 2**32 + 1]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
_PEAK_HOUR_START = datetime(2024, 9, 30, 23, 30, tzinfo=UTC)

_EDGE_CASE_FIELDS = [
    ("+1", "007", "1e0"),
    ("-1", "2", " .5 "),
    ("1", "2", "2."),
    ("1", "2", "-0"),
    ("2147483647", "-2147483648", "-1"),
    ("2147483648", "2", "3"),
    ("1", " 2", "3"),
    ("1.0", "2", "3"),
    ("١", "2", "3"),
    ("1", "", "3"),
    ("1", "2", ""),
    ("1", "2", "NaN"),
    ("1", "2", "1e999"),
    ("1", "2", "3f"),
    ("1", "2", "3\xa0"),
    ("1", "2"),
    ("",),
]

_EDGE_CASE_REVIEWS = [
    "",
    "null",
    '[{"reviewer":"a","game":"b","stars":1}]',
    '{"reviewer":"a","game":"b","stars":1} tail',
    '{"reviewer":"a","game":"b","stars":1},{"reviewer":"a","game":"b","stars":1}',
    '{"reviewer":"a","game":"b","stars":1,"text"',
    '{"reviewer":"a","game":"b","stars":"4"}',
    '{"reviewer":"a","game":"b","stars":true}',
    '{"reviewer":7,"game":"b","stars":1}',
    '{"reviewer":"a","game":{"id":"b"},"stars":1}',
    '{"reviewer":"","game":"b","stars":1}',
    '{"Reviewer":"a","game":"b","stars":1}',
    ' { "stars" : 25e-1 , "reply" : {"game":"x"}, "game" : "\\u00e9" , "reviewer" : "a\\"b" } ',
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    tables = {
        "movie_lines": _build_lines_table(
            rng, _generate_delimited_lines(rng, "\t", "")
        ),
        "book_lines": _build_lines_table(rng, _generate_delimited_lines(rng, ",", "")),
        "restaurant_lines": _build_lines_table(
            rng, _generate_delimited_lines(rng, ",", "U") + ["🍜15,2,1", "1077,2,1"]
        ),
        "game_review_lines": _build_lines_table(rng, _generate_reviews(rng)),
        "rating_events": _generate_events(rng),
        "shown_scores": _generate_impressions(rng),
        "rec_requests": _generate_requests(rng),
        "user_factors": _generate_factors(rng, USER_IDS[:12] + USER_IDS[20:], 4),
        "item_factors": _generate_factors(rng, ITEM_IDS[:30] + ITEM_IDS[36:], 4),
        "prior_user_factors": _generate_factors(rng, USER_IDS[:30], 2),
        "prior_item_factors": _generate_factors(rng, ITEM_IDS[:7], 2),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _sample_skewed(rng: Random, values: list):
    """Return the first value with probability 1/3, otherwise sample uniformly."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.03 else value


def _generate_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.5:
        return _PEAK_HOUR_START + timedelta(minutes=10 * rng.randrange(14))
    return _START_TIME + timedelta(hours=12 * rng.randrange(732))


def _generate_rating(rng: Random) -> float | None:
    edge_cases = [None, math.nan, math.inf, 0.0, -1.0, 10.0, rng.random()]
    return rng.choice(edge_cases) if rng.random() < 0.1 else rng.randrange(2, 11) / 2


def _build_table_with_duplicates(
    rng: Random, rows: list[tuple], schema: dict
) -> pa.Table:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return pa.table([list(column) for column in zip(*rows)], schema=pa.schema(schema))


def _generate_pair(rng: Random) -> tuple:
    return tuple(
        _maybe_null(rng, _sample_skewed(rng, ids)) for ids in (USER_IDS, ITEM_IDS)
    )


def _generate_events(rng: Random) -> pa.Table:
    delays = [timedelta(hours=h) for h in (0, 0, 0, 1, -1, 168)] + [
        timedelta(hours=168, seconds=1)
    ]
    rows = [(0, USER_IDS[0], ITEM_IDS[0], 4.0, _PEAK_HOUR_START, _PEAK_HOUR_START)]
    for event_id in range(1, 900):
        rated_at = _generate_timestamp(rng)
        timestamps = _maybe_null(rng, rated_at), rated_at + rng.choice(delays)
        rows.append(
            (event_id, *_generate_pair(rng), _generate_rating(rng), *timestamps)
        )
    id_fields = dict.fromkeys(("event_id", "user_id", "item_id"), pa.int64())
    schema = {
        **id_fields,
        "rating": pa.float64(),
        "rated_at": _TIMESTAMP_TYPE,
        "received_at": _TIMESTAMP_TYPE,
    }
    return _build_table_with_duplicates(rng, rows, schema)


def _generate_impressions(rng: Random) -> pa.Table:
    rows = [
        (
            score_id,
            *_generate_pair(rng),
            _generate_rating(rng),
            _maybe_null(rng, _generate_timestamp(rng)),
        )
        for score_id in range(400)
    ]
    id_fields = dict.fromkeys(("score_id", "user_id", "item_id"), pa.int64())
    return _build_table_with_duplicates(
        rng, rows, {**id_fields, "score": pa.float64(), "shown_at": _TIMESTAMP_TYPE}
    )


def _generate_requests(rng: Random) -> pa.Table:
    flags = ["-i", "-i", "-u", "-u", " -U\t", "-I", "-x", "i", "", None]
    raw_ids = [
        *map(str, USER_IDS + ITEM_IDS[:20]),
        " +003\n",
        "3.0",
        "",
        None,
        "9" * 30,
    ]
    rows = [
        (
            request_id,
            rng.choice(flags),
            _sample_skewed(rng, raw_ids),
            _maybe_null(rng, _generate_timestamp(rng)),
        )
        for request_id in range(600)
    ]
    string_fields = dict.fromkeys(("mode_flag", "raw_id"), pa.string())
    return _build_table_with_duplicates(
        rng,
        rows,
        {"request_id": pa.int64(), **string_fields, "requested_at": _TIMESTAMP_TYPE},
    )


def _generate_factors(rng: Random, ids: list[int], rank: int) -> pa.Table:
    """Generate quantized vectors to force tied scores. About a third are equal and two are zero."""
    pool = [[rng.randrange(-4, 9) / 4 for _ in range(rank)] for _ in ids]
    vectors = [_sample_skewed(rng, pool) for _ in ids]
    vectors[2] = vectors[5] = [0.0] * rank
    return pa.table({"id": ids[::-1], "features": vectors[::-1]})


def _generate_delimited_lines(rng: Random, delimiter: str, prefix: str) -> list[str]:
    user_ids = list(range(100))
    item_ids = list(range(60))
    rows = [
        (
            _sample_skewed(rng, user_ids),
            _sample_skewed(rng, item_ids),
            rng.randrange(-1, 6),
        )
        for _ in range(900)
    ]
    return [
        prefix + delimiter.join(map(str, fields))
        for fields in rows + _EDGE_CASE_FIELDS * 2
    ]


def _generate_reviews(rng: Random) -> list[str]:
    names = ["a", "A", "a ", "e\u0301", "\u00e9", "\uffee", "🎲", "null"]
    names += [f"n{n}" for n in range(20)]
    reviews = [
        {
            "reviewer": _sample_skewed(rng, names),
            "game": _sample_skewed(rng, names),
            "stars": n % 9 / 2 + 1,
        }
        for n in range(300)
    ]
    lines = [json.dumps(review, ensure_ascii=rng.random() < 0.5) for review in reviews]
    return lines + _EDGE_CASE_REVIEWS


def _build_lines_table(rng: Random, lines: list[str]) -> pa.Table:
    return pa.table(
        {
            "line_id": rng.sample(range(-50, 10**6), len(lines)),
            "source_file": [
                _sample_skewed(rng, ["a.txt", "b.txt", "c.txt"]) for _ in lines
            ],
            "raw_line": lines,
        }
    )
