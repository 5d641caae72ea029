"""Mine log templates from warning and error messages to classify failures.

Quoted text and tokens containing digits are masked as variables up front. Any other token is a
variable if several messages differ only in that token, such as the table name in `load <*>`.
Messages are grouped by a hash of their remaining tokens, which avoids pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    to_json,
)

from feedmill.operators.frames import skew_safe_join, materialize, materialize_as_table
from feedmill.sources.log_lines import read_job_log_entries

WILDCARD = "<*>"

# Minimum number of distinct tokens at a position for it to be treated as a variable.
MIN_VARIANTS = 3

# Text in braces or double quotes, and names, paths or numbers that contain a digit.
_VARIABLE_PATTERN = r'\{.*\}|"[^"]*+"|(?<![\w./:-])[A-Za-z_./:-]*+\d(?:[\w./:-]*\w)?'


def _merge_duplicate_templates(templates: DataFrame) -> DataFrame:
    """Aggregate templates to one row per distinct `words` array."""
    return templates.groupBy("words").agg(
        F.sum("entry_count").alias("entry_count"),
        F.sum("error_count").alias("error_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    )


def _find_variable_positions(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return each template's last position that varies among otherwise identical templates."""
    # XORing one token's hash out of the combined hash gives a hash of the remaining tokens.
    hashed = templates.selectExpr(
        "shape_id",
        "words",
        "transform(words, (word, place) -> xxhash64(place, word)) AS hashes",
    ).selectExpr(
        "*", "aggregate(hashes, 0L, (all_words, one) -> all_words ^ one) AS all_words"
    )
    tokens = hashed.selectExpr(
        "shape_id",
        "all_words",
        "posexplode(arrays_zip(words, hashes)) AS (place, slot)",
    ).selectExpr(
        "shape_id",
        "place",
        "all_words ^ slot.hashes AS context",
        f"slot.words = '{WILDCARD}' AS is_value",
    )
    # Single-token messages have no context; exclude them so they do not merge into one template.
    variable_contexts = (
        tokens.filter("context <> 0")
        .groupBy("place", "context")
        .agg(expr(f"count(*) >= if(bool_or(is_value), 2, {min_variants}) AS varies"))
        .filter("varies")
    )
    matches = skew_safe_join(
        tokens.filter("NOT is_value"),
        variable_contexts,
        ["place", "context"],
        "left_semi",
    )
    return matches.groupBy("shape_id").agg(F.max("place").alias("place"))


def learn_templates(entries: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Return one row per template with its entry counts, time range and an example message.

    Each iteration masks at most one more token per message, so that two weak matches cannot
    combine into an overly generic template. Iteration stops when no variable positions remain.
    """
    masked = regexp_replace("message", _VARIABLE_PATTERN, WILDCARD)
    tokens = regexp_extract_all(masked, lit(r"\S+"), 0)
    templates = entries.withColumn("words", tokens).selectExpr(
        "words",
        "1L AS entry_count",
        "bigint(level = 'ERROR') AS error_count",
        "logged_at AS first_seen",
        "logged_at AS last_seen",
        "message AS example",
    )
    while True:
        template_id = md5(to_json("words"))
        templates = materialize_as_table(
            _merge_duplicate_templates(templates).withColumn("shape_id", template_id)
        )
        variable_positions = materialize(
            _find_variable_positions(templates, min_variants)
        )
        if variable_positions.isEmpty():
            break
        templates = templates.join(variable_positions, "shape_id", "left").withColumn(
            "words",
            expr(f"transform(words, (word, at) -> if(at = place, '{WILDCARD}', word))"),
        )
    return templates.selectExpr(
        "shape_id AS template_id",
        "array_join(words, ' ') AS template",
        "* EXCEPT (shape_id, words)",
    )


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn templates from warnings and errors so that reports can count failures by type."""
    entries = read_job_log_entries(spark, data_dir, ["[WARN]", "[ERROR]"])
    return learn_templates(entries.filter("level IN ('WARN', 'ERROR')"))
