"""Tests for how tasks process blocks of packed ratings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tasteloom.operators.rating_blocks import RatingBlocks
from tests.support import (
    make_large_scale_settings,
    get_physical_plan,
    rows_of,
    settings,
)


def test_packs_join_their_vectors_without_cogrouping_blocks(spark):
    encoded_df = spark.range(600).selectExpr(
        "int(id % 200 - 100) AS user_id", "int(id % 7) AS item_id", "1d AS rating"
    )
    vectors_df = spark.range(-100, 100).selectExpr(
        "int(id) AS id", "array(float(id), 1f) AS features"
    )

    def extract_first_feature(packs):
        for pack, pack_vectors in packs:
            yield pa.record_batch(
                {"id": pack.ids, "first": pack_vectors[:, 0].astype(np.int32)}
            )

    with settings(spark, make_large_scale_settings(20)), RatingBlocks(
        encoded_df, "user_id", 600, 2
    ) as blocks:
        result_df = blocks.apply_with_own(
            vectors_df, extract_first_feature, "id int, first int"
        )
        assert "CoGroups" not in get_physical_plan(result_df)
        assert "hashpartitioning" not in get_physical_plan(result_df)
        assert rows_of(result_df) == [(user, user) for user in range(-100, 100)]
