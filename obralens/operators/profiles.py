"""The publisher rule table.

Each publisher is one row of rules: how to tell the month is published, how to
find the bulletin link and which value strategies to try, in order.  Adding a
publisher is adding a row; a new strategy plugs in as a DataFrame function in
``obralens.plans.collector``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Value strategies the extraction job knows, by name.
KNOWN_STRATEGIES = [
    "card_value", "table_cell_value", "middle_band", "right_band", "labelled_value",
    "page_fallback_value", "multiline_value", "line_scan_value", "section_value", "index_value",
]
CROP_STRATEGIES = ["middle_band", "right_band"]
GATED_STRATEGIES = ["labelled_value", "page_fallback_value"]


def _has_any(rules: str, names: list[str]) -> F.Column:
    return F.arrays_overlap(F.col(rules), F.array(*[F.lit(n) for n in names]))


def source_profiles(publishers: DataFrame) -> DataFrame:
    """One row per publisher with its rule count and completeness checks.

    ``complete`` needs every strategy to be known and its parameters present:
    a band height for crops, a gate pattern for labelled or fallback lines and
    a marker template for the visible-marker availability rule.
    """
    rules = F.coalesce(F.col("value_rules"), F.array().cast("array<string>"))
    known = F.forall(rules, lambda r: F.array_contains(F.array(*[F.lit(n) for n in KNOWN_STRATEGIES]), r))
    needs_crop = F.coalesce(_has_any("value_rules", CROP_STRATEGIES), F.lit(False))
    gated = F.coalesce(_has_any("value_rules", GATED_STRATEGIES), F.lit(False))
    complete = (
        known
        & (~needs_crop | F.col("band_height").isNotNull())
        & (~gated | F.col("gate_pattern").isNotNull())
        & ((F.col("availability_rule") != "visible_marker") | F.col("marker_template").isNotNull())
    )
    return publishers.select(
        "source_id", "source_ord", F.size(rules).cast("int").alias("n_rules"),
        needs_crop.alias("needs_crop"), F.col("link_rule").isNotNull().alias("needs_link"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def capture_rules(captures: DataFrame, publishers: DataFrame) -> DataFrame:
    """Each capture with its publisher's rules (one row per publisher, joined on its code)."""
    return captures.select("capture_id", "source_id", "period", "run_id").join(
        publishers, "source_id")


def uses(strategy: str) -> F.Column:
    return F.array_contains(F.col("value_rules"), strategy)
