"""Query tests on small synthetic tables with hand-computed expected results.

The model comes from ``make_toy_model``: users 1 = (1, 0), 2 = (0, 2) and 3 = (1, 1), and items
10 = (4, 1), 20 = 40 = (2, 2) and 30 = (1, 0.5). User 9 and item 99 have no vector.
"""

from __future__ import annotations

from datetime import UTC, date, datetime
from math import log2, nan, sqrt

import pytest

from tasteloom.queries import analysis, evaluation, recommendation
from tasteloom.session import create_small_df
from tasteloom.sources import feeds
from tests.support import rows_of, make_toy_model

SEPTEMBER = date(2024, 9, 1)
OCTOBER = date(2024, 10, 1)
BEFORE = datetime(2024, 9, 30, 23, 59, tzinfo=UTC)
AFTER = datetime(2024, 10, 1, tzinfo=UTC)

# (user, item, rating, timestamp). Trailing comments give the prediction and error of scored events.
EVENTS = [
    (1, 10, 5.0, BEFORE),  # 4, -1
    (1, 20, 4.0, AFTER),  # 2, -2
    (1, 30, 5.0, AFTER),  # 1, -4
    (1, 40, 1.0, AFTER),  # 2, +1
    (2, 10, 0.0, BEFORE),  # 2, +2
    (2, 99, 4.0, AFTER),
    *[(9, 10, 3.0, BEFORE)] * 9,
    (9, 99, 3.0, BEFORE),
    (3, 10, nan, BEFORE),
    (None, 10, 2.0, BEFORE),
]

# Books 1, 2 and 3 have rating vectors (1, 2, 2, 4), (2, 1, 2, 0) and (0, 0, 5, 0) over users 1 to 4.
# User 4 rated only book 1, first with 1 star and then with 4.
BOOK_LINES = "1,1,1 2,1,2 3,1,2 4,1,1 04,1,4 1,2,2 2,2,1 3,2,2 1,3,0 2,3,0 3,3,5 3,3,5 bad".split()

# Cosine similarities of the item pairs (10, 30) and (20, 30).
C13 = 4.5 / sqrt(17 * 1.25)
C23 = 3 / sqrt(8 * 1.25)

EXPECTED_RESULTS = {
    evaluation.cold_start_report: [
        (SEPTEMBER, "cold_both", 1, 1, 1, 1 / 12),
        (SEPTEMBER, "cold_user", 9, 1, 1, 9 / 12),
        (SEPTEMBER, "scored", 2, 2, 1, 2 / 12),
        (OCTOBER, "cold_item", 1, 1, 1, 1 / 4),
        (OCTOBER, "scored", 3, 1, 3, 3 / 4),
    ],
    evaluation.error_by_item: [
        (10, 2, 2, 2.5, 3, sqrt(5 / 2), 5 / 26),
        (20, 1, 1, 4, 2, 2, 4 / 26),
        (30, 1, 1, 5, 1, 4, 16 / 26),
        (40, 1, 1, 1, 2, 1, 1 / 26),
    ],
    evaluation.error_by_activity: [
        (0, 0, 16, 5, sqrt(26 / 5)),
        (0, 1, 5, 3, sqrt(21 / 3)),
        (0, 10, 11, 2, sqrt(5 / 2)),
        (1, 0, 6, 5, sqrt(26 / 5)),
        (1, 1, 4, 3, sqrt(21 / 3)),
        (1, 10, 2, 2, sqrt(5 / 2)),
        (10, 0, 10, 0, None),
        (10, 1, 1, 0, None),
        (10, 10, 9, 0, None),
    ],
    evaluation.prediction_calibration: [
        (1, 1, 1, 1, 1, 5),
        (3, 1, 2, 2, 2, 4),
        (5, 1, 2, 2, 2, 1),
        (7, 1, 2, 2, 2, 0),
        (9, 1, 4, 4, 4, 5),
    ],
    evaluation.als_objective: [
        (5, 26, 0.1 * (4 + 4), 0.1 * (34 + 8 + 1.25 + 8), 31.925)
    ],
    # User 1 is recommended 20, 40, 30, with hits at ranks 1 and 3. User 2 likes only the unknown item.
    evaluation.ranking_metrics_at_10: [
        (1, 2, 2, 0.2, 1, 1, (1 + 1 / 2) / (1 + 1 / log2(3))),
        (2, 1, 0, 0, 0, 0, 0),
    ],
    # Concordant pairs: (10, 20), (10, 40). Tied: (20, 40). Discordant: (30, 20), (30, 40).
    evaluation.user_rank_agreement: [(1, 5, 2, 1, 0.5)],
    analysis.catalog_exposure: [
        (10, 3, 2, 3, 0.25),
        (20, 3, 1, 1, 0.5),
        (30, 3, 0, 1, 0.75),
        (40, 3, 0, 1, 1),
    ],
    recommendation.explain_recommendations: [
        (1, 1, 10, 4, 30, C13),
        (1, 2, 20, 2, 30, C23),
        (1, 3, 40, 2, 20, 1),
        (1, 4, 30, 1, 10, C13),
        *(
            (2, *rec, None, None)
            for rec in [(1, 20, 4), (2, 40, 4), (3, 10, 2), (4, 30, 1)]
        ),
        *(
            (3, *rec, None, None)
            for rec in [(1, 10, 5), (2, 20, 4), (3, 40, 4), (4, 30, 1.5)]
        ),
    ],
    analysis.rating_matrix_profile: [
        (
            "books",
            12,
            4,
            3,
            10,
            1,
            10 / 12,
            0,
            5,
            25 / 12,
            sqrt(85 / 12 - (25 / 12) ** 2),
            4,
            5,
        ),
        ("restaurants", 2, 1, 2, 2, 0, 1, 0, 2, 1, 1, 2, 1),
    ],
    recommendation.recommend_books_by_neighbors: [
        (4, 1, 2, 4 * 8 / 15),
        (4, 2, 3, 4 * 10 / 25),
    ],
}


@pytest.fixture(scope="module")
def tiny_folder(spark, tmp_path_factory) -> str:
    def make_lines_df(texts: list[str]):
        return create_small_df(
            spark,
            [(n, "file", text) for n, text in enumerate(texts)],
            feeds.LINES_SCHEMA,
        )

    events = [(n, *event, event[-1]) for n, event in enumerate(EVENTS)]
    folder = tmp_path_factory.mktemp("tiny")
    model = make_toy_model(spark)
    tables = {
        "rating_events": create_small_df(spark, events, feeds.RATING_EVENTS_SCHEMA),
        "user_factors": model.users.rows,
        "item_factors": model.items.rows,
        "book_lines": make_lines_df(BOOK_LINES),
        "movie_lines": make_lines_df(["user\titem\trating"]),
        "restaurant_lines": make_lines_df(["U7,1,0", "X+7,2,2"]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, tiny_folder, query):
    assert rows_of(query(spark, tiny_folder)) == list(
        map(pytest.approx, EXPECTED_RESULTS[query])
    )
