"""Report tables: many small result tables stacked into one long table, and the
publication layout with one formatted text cell per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions import display_label, number_text, round_stat
from cohortkit.operators.stats import QUARTILES, exact_quantiles, frequency, mean_sd, median_range, with_share
from cohortkit.plans import analysis as A
from cohortkit.plans import study as S
from cohortkit.plans import tables as T
from cohortkit.plans.cohort import Cohort

# (section, builder, group column or None, cell layout) in report order.
BASELINE_SECTIONS = (
    ("age", A.baseline_age, None, "mean_sd"),
    ("ethnicity", A.baseline_ethnicity, "eth", "count"),
    ("family_history", A.baseline_family_history, "has_first_degree", "count"),
    ("first_psa", A.baseline_first_psa, None, "quartiles"),
    ("first_grade", A.baseline_first_grade, "first_grade", "count"),
    ("first_cores", A.baseline_first_cores, "first_cores", "count"),
    ("first_density", A.baseline_first_density, "band", "count"),
)
FOLLOWUP_SECTIONS = (
    ("followup_length", A.followup_length, None, "quartiles"),
    ("biopsy_count", A.biopsy_count_summary, None, "range"),
    ("biopsy_interval", A.biopsy_interval_summary, None, "quartiles"),
    ("time_to_upgrade", A.time_to_upgrade_summary, None, "range"),
    ("max_grade", A.max_grade_table, "max_grade", "count"),
    ("upgrade_grade", A.upgrade_grade_table, "next_grade", "count"),
    ("treatment_uptake", A.treatment_uptake, "trt_mod", "count"),
    ("treatment_wait", A.treatment_wait_summary, None, "range"),
    ("time_to_treatment", A.time_to_treatment_summary, None, "range"),
    ("first_treatment", A.first_treatment_table, "first_line", "count"),
)
LAYOUTS = {
    "count": ("%s (%s)", ("n", "pct")),
    "mean_sd": ("%s (%s)", ("mean", "sd")),
    "quartiles": ("%s (%s - %s)", ("median", "q1", "q3")),
    "range": ("%s (%s - %s)", ("median", "min", "max")),
}


def _long(section: str, table: DataFrame, group: str | None, order: int, digits: int) -> DataFrame:
    stats = [c for c in table.columns if c != group]
    level = F.col(group).cast("string") if group else F.lit(None).cast("string")
    sort_value = F.col(group).try_cast("double") if group else F.lit(None).cast("double")
    items = F.array(*[F.struct(F.lit(s).alias("stat"), round_stat(F.col(s), digits).alias("value"), F.lit(i).alias("stat_pos")) for i, s in enumerate(stats)])
    return table.select(
        F.lit(section).alias("section"),
        F.lit(order).alias("section_pos"),
        level.alias("level"),
        sort_value.alias("level_num"),
        F.explode(items).alias("_s"),
    ).select("section", "section_pos", "level", "level_num", "_s.stat", "_s.value", "_s.stat_pos")


def stacked_report(c: Cohort, sections: Sequence, digits: int = 2) -> DataFrame:
    """All sections as (section, level, stat, value) plus sort helpers, numbers rounded."""
    parts = [_long(name, build(c), group, i, digits) for i, (name, build, group, _) in enumerate(sections)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report(c: Cohort, sections: Sequence, digits: int = 2) -> DataFrame:
    return stacked_report(c, sections, digits).select("section", "level", "stat", "value")


def _cell(layout: str) -> Column:
    fmt, stats = LAYOUTS[layout]
    picks = [number_text(F.max(F.when(F.col("stat") == s, F.col("value")))) for s in stats]
    return F.format_string(fmt, *[F.coalesce(p, F.lit("NA")) for p in picks])


def publication_table(c: Cohort, sections: Sequence, digits: int = 2) -> DataFrame:
    """One row per (section, level): heading, title-cased subheading and a formatted cell,
    numbered by section order then level (numeric levels by value, nulls last)."""
    stacked = stacked_report(c, sections, digits)
    layouts = F.create_map(*[x for name, _, _, layout in sections for x in (F.lit(name), F.lit(layout))])
    grouped = stacked.groupBy("section", "section_pos", "level", "level_num").agg(
        *[_cell(layout).alias(f"_cell_{layout}") for layout in LAYOUTS]
    )
    layout = layouts[F.col("section")]
    cell = F.coalesce(*[F.when(layout == F.lit(name), F.col(f"_cell_{name}")) for name in LAYOUTS])
    # One row per (section, level): a small table, so one ordered window is cheap.
    order = F.row_number().over(Window.orderBy("section_pos", F.col("level").isNull(), "level_num", "level"))
    return grouped.select(
        order.cast("int").alias("sort_key"),
        F.col("section").alias("heading"),
        display_label(F.col("level")).alias("subheading"),
        cell.alias("cell"),
    )


def _section(name: str, table: DataFrame, group: str | None = None) -> DataFrame:
    """A result table as (section, level, stat, value) rows, values as they are."""
    stats = [c for c in table.columns if c != group]
    items = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats])
    level = F.col(group).cast("string") if group else F.lit(None).cast("string")
    return table.select(F.lit(name).alias("section"), level.alias("level"), F.explode(items).alias("_s")).select("section", "level", "_s.*")


def _stack(sections: Sequence[DataFrame]) -> DataFrame:
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def archived_baseline(c: Cohort) -> DataFrame:
    """Baseline tables as the study first printed them: every subject, unknown values (0 included)
    left out before percentages are taken, and every biopsy on the earliest date counted."""
    known = lambda col: F.when(F.col(col) != 0, F.col(col))
    subjects = c.subjects.select(known("age_dx").alias("age_dx"))
    ethnicity = c.header_rows.groupBy(S.KEY).agg(F.min_by(F.struct("eth"), S.ORDER).alias("_h")).select("_h.eth")
    close = c.relatives.where("degree = 1").select(S.KEY).distinct().agg(F.count(F.lit(1)).alias("n"))
    first = T.first_biopsy_all_ties(c)
    density = known("biopsy_psa") / known("biopsy_vol")
    first = first.select(
        *[known(x).alias(x) for x in ("biopsy_psa", "grade", "pos_cores")],
        F.when(density < 0.15, "low").when(density.isNotNull(), "high").alias("band"),
    )
    return _stack([
        _section("age", mean_sd(subjects, "age_dx")),
        _section("ethnicity", frequency(ethnicity, "eth", keep_null=False), "eth"),
        _section("family_history", with_share(close, "n", c.subject_count, "n")),
        _section("first_psa", exact_quantiles(first, "biopsy_psa", QUARTILES)),
        _section("first_density", frequency(first, "band", keep_null=False), "band"),
        _section("first_grade", frequency(first, "grade", keep_null=False), "grade"),
        _section("first_cores", frequency(first, "pos_cores", keep_null=False), "pos_cores"),
    ])


def archived_followup(c: Cohort) -> DataFrame:
    """Follow-up tables as the study first printed them: every subject, untrimmed histories, and
    intervals in years of 365.25 days."""
    dated = c.biopsies.where("biopsy_date IS NOT NULL AND origin_raw IS NOT NULL")
    counts = dated.groupBy(S.KEY, "origin_raw").agg(F.count(F.lit(1)).alias("n"))
    return _stack([
        _section("followup_length", exact_quantiles(c.subjects.where("fu_years > 0"), "fu_years", QUARTILES)),
        _section("biopsy_count", median_range(counts, "n")),
        _section("biopsy_interval", exact_quantiles(T.grade_transitions(c), "years_since_prev", QUARTILES)),
        _section("upgrades", A.upgrade_events_by_grade(c).withColumnRenamed("n_events", "n"), "grade"),
        _section("treatment_wait", A.treatment_wait_by_modality(c).drop("n"), "trt_mod"),
        _section("first_treatment", A.earliest_treatment_mix(c), "trt_mod"),
    ])
