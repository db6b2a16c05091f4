"""Parsers that convert raw lines into ratings.

A parser is any callable that takes a DataFrame of lines and adds four columns: ``user_id``,
``item_id``, ``rating`` and ``reason``. ``reason`` is null for a well-formed line and otherwise
names the validation failure. Parsers never drop rows; the job decides how to handle malformed ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    nullif,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from tasteloom.functions.parsing import is_finite, parse_id, parse_rating

Parser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DelimitedParser:
    """Parses unquoted delimited lines with 32-bit ids, using only the three configured fields.

    The first ``user_prefix`` characters of the user field are stripped without being validated.
    """

    delimiter: str
    user_prefix: int = 0
    user_field: int = 0
    item_field: int = 1
    rating_field: int = 2

    def __call__(self, lines: DataFrame) -> DataFrame:
        n_fields = max(self.user_field, self.item_field, self.rating_field) + 1
        fields = split("raw_line", re.escape(self.delimiter), n_fields + 1)
        user = substr(get("_fields", self.user_field), lit(self.user_prefix + 1))
        parsed = lines.withColumn("_fields", fields).withColumns(
            {
                "user_id": parse_id(user),
                "item_id": parse_id(get("_fields", self.item_field)),
                "rating": parse_rating(get("_fields", self.rating_field)),
            }
        )
        return _validate_lines(lines, parsed, size("_fields") < n_fields, "few_fields")


@dataclass(frozen=True)
class JsonParser:
    """Parses one JSON object per line, with top-level non-empty string ids and a numeric rating."""

    user_field: str
    item_field: str
    rating_field: str

    def __call__(self, lines: DataFrame) -> DataFrame:
        user, item, rating = (
            col("_object")[name]
            for name in (self.user_field, self.item_field, self.rating_field)
        )
        parsed = self._with_object(lines).withColumns(
            {
                "user_id": _parse_json_string(user),
                "item_id": _parse_json_string(item),
                "rating": _parse_json_number(rating),
            }
        )
        return _validate_lines(lines, parsed, col("_object").isNull(), "bad_json")

    def _with_object(self, lines: DataFrame) -> DataFrame:
        """Add an ``_object`` struct of the line's fields, as variants to preserve their JSON types.

        Spark ignores trailing content after the first JSON value. To detect it, the line is
        wrapped in an array with a sentinel appended: the line is exactly one object only if the
        sentinel is the second element. The sentinel is derived from the line's hash, so the line
        cannot contain it.
        """
        names = (self.user_field, self.item_field, self.rating_field)
        schema = f"array<struct<_seal bigint, {', '.join(f'`{name}` variant' for name in names)}>>"
        sentinel = xxhash64("raw_line")
        wrapped = concat(lit("["), "raw_line", lit(',{"_seal":'), sentinel, lit("}]"))
        strict_options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        }
        is_single_object = get("_values", 1)["_seal"] == sentinel
        return lines.withColumn(
            "_values", from_json(wrapped, schema, strict_options)
        ).withColumn("_object", when(is_single_object, get("_values", 0)))


MOVIE_PARSER = DelimitedParser("\t")
BOOK_PARSER = DelimitedParser(",")
RESTAURANT_PARSER = DelimitedParser(",", user_prefix=1)


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the well-formed ratings from a parser's output."""
    return parsed.filter(col("reason").isNull()).select(
        "line_id", "user_id", "item_id", "rating"
    )


def _validate_lines(
    lines: DataFrame, parsed: DataFrame, is_malformed: Column, malformed_reason: str
) -> DataFrame:
    """Return the lines with their parsed fields and the first validation failure as ``reason``.

    The fields pass through a generator to block predicate pushdown. Otherwise Spark would copy
    the parsing expressions into any filter on ``reason`` and parse each line several times.
    """
    reason = (
        when(is_malformed, malformed_reason)
        .when(col("user_id").isNull(), "bad_user")
        .when(col("item_id").isNull(), "bad_item")
        .when(col("rating").isNull(), "bad_rating")
    )
    parse_result = struct("user_id", "item_id", "rating", reason.alias("reason"))
    return parsed.select(*lines.columns, inline(array(parse_result)))


def _parse_json_string(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "STRING", nullif(value.cast("string"), lit(""))
    )


def _parse_json_number(value: Column) -> Column:
    number = value.try_cast("double")
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN") & is_finite(number), number
    )
