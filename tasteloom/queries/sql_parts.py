"""SQL fragments shared by multiple queries."""

CUTOFF_SQL = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"

VALID_RATINGS_SQL = """
    SELECT *,
           CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS rated_on,
           CAST(date_trunc('month', make_timestamp(epoch_us(received_at))) AS DATE) AS month_start,
           epoch_us(received_at) - epoch_us(rated_at) > 168 * 3600000000 AS is_late
    FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
"""

CURRENT_RATINGS_SQL = f"""
    SELECT user_id, item_id, rating, rated_at, event_id
    FROM ({VALID_RATINGS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""

PREDICTED_RATINGS_SQL = f"""
    SELECT r.*, u.features AS user_vector, i.features AS item_vector,
           list_dot_product(u.features, i.features) AS prediction,
           list_dot_product(pu.features, pi.features) AS prior_prediction,
           prediction - rating AS error
    FROM ({VALID_RATINGS_SQL}) r
    LEFT JOIN user_factors u ON u.id = r.user_id
    LEFT JOIN item_factors i ON i.id = r.item_id
    LEFT JOIN prior_user_factors pu ON pu.id = r.user_id
    LEFT JOIN prior_item_factors pi ON pi.id = r.item_id
"""

SCORED_RATINGS_SQL = (
    f"SELECT * FROM ({PREDICTED_RATINGS_SQL}) WHERE prediction IS NOT NULL"
)


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_id_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INT) END"


def cosine_sql(left: str, right: str) -> str:
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"list_dot_product({left}, {right}) / nullif({norm_product}, 0)"


def validated_lines_sql(table: str, delimiter: str, user_prefix_len: int = 0) -> str:
    """Build SQL that parses each line's fields and sets ``reason`` for malformed lines."""
    return rf"""
    SELECT line_id, source_file, raw_line, string_split(raw_line, {delimiter}) AS fields,
           {parse_id_sql(f"substr(fields[1], {user_prefix_len + 1})")} AS user_id,
           {parse_id_sql("fields[2]")} AS item_id,
           {trim_sql("fields[3]")} AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(bare AS DOUBLE) END AS rating,
           CASE WHEN len(fields) < 3 THEN 'few_fields'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN item_id IS NULL THEN 'bad_item'
                WHEN rating IS NULL OR NOT isfinite(rating) THEN 'bad_rating' END AS reason
    FROM {table}
    """


VALIDATED_LINES_SQL = f"""
    SELECT 'movies' AS domain, * FROM ({validated_lines_sql("movie_lines", "chr(9)")})
    UNION ALL SELECT 'books', * FROM ({validated_lines_sql("book_lines", "','")})
    UNION ALL SELECT 'restaurants', * FROM ({validated_lines_sql("restaurant_lines", "','", 1)})
"""


def parsed_ratings_sql(domain: str) -> str:
    return f"""
    SELECT line_id, user_id, item_id, rating
    FROM ({VALIDATED_LINES_SQL}) WHERE domain = '{domain}' AND reason IS NULL
    """


GAME_REVIEWS_SQL = """
    SELECT line_id, (doc ->> 'reviewer') AS reviewer, (doc ->> 'game') AS game,
           TRY_CAST((doc ->> 'stars') AS DOUBLE) AS stars
    FROM (SELECT line_id, CASE WHEN json_valid(raw_line) THEN raw_line ELSE '{}' END AS doc
          FROM game_review_lines)
    WHERE json_type(doc, '$.reviewer') = 'VARCHAR' AND reviewer <> ''
      AND json_type(doc, '$.game') = 'VARCHAR' AND game <> ''
      AND json_type(doc, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(stars)
"""


def top_recommendations_sql(
    query_col: str, candidate_col: str, prefix: str = "", barred: str | None = None
) -> str:
    """Build brute-force top-10 SQL per ``query_col``, excluding pairs in subquery ``barred``."""
    return f"""
    SELECT {query_col},
           CAST(row_number() OVER (PARTITION BY {query_col} ORDER BY score DESC, {candidate_col}) AS INT)
               AS rec_rank,
           {candidate_col}, score
    FROM (SELECT u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
          FROM {prefix}user_factors u, {prefix}item_factors i)
    {f"ANTI JOIN ({barred}) USING (user_id, item_id)" if barred else ""}
    QUALIFY rec_rank <= 10
    """
