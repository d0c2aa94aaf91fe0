"""Names and constants of the active-surveillance study.

Operators elsewhere take these as arguments; this module is the only place that knows the
sheet's column groups and the study's recoding rules.
"""

from __future__ import annotations

KEY = "id"
ORDER = "row_no"

# Subject (demographic) fields; only a block's first row should carry them.
SUBJECT_FIELDS = ("age_dx", "eth", "last_fu", "last_fu_origin", "fu_years")

# Side-by-side event lists that share the sheet rows.
FAMILY_FIELDS = ("fam_hx",)
BIOPSY_FIELDS = ("biopsy_date", "biopsy_origin", "biopsy_psa", "biopsy_vol", "grade", "pos_cores")
READING_FIELDS = ("closest_date", "closest_psa")
TREATMENT_FIELDS = ("trt_date", "trt_mod")

# Numeric columns in which a negative value is an entry error (the key is never masked).
MASKED_NUMBERS = ("age_dx", "fu_years", "biopsy_psa", "closest_psa", "biopsy_vol", "grade", "pos_cores")
# Columns checked by the negative-value audit, the key included.
AUDITED_NUMBERS = ("id",) + MASKED_NUMBERS

# Unit suffix removed before the follow-up length is read as a number.
FOLLOW_UP_UNIT = {"fu_years": " years"}

# Ethnic group recoding, applied in order to the first occurrence of each substring.
ETHNICITY_RULES = (
    ("latin", "hispanic"),
    ("south east asian", "asian"),
    ("native american", "first nations"),
)
# Biopsy origin recoding, applied in order to the first occurrence of each substring.
ORIGIN_RULES = (
    ("biopsy_diagnostic", "biopsy"),
    ("biopsy_posttreatment", "biopsy"),
)
# Treatment recoding, every occurrence: both hormone therapies count as one modality.
TREATMENT_RULES = (("adt", "lhrh"),)

# Relations that count as a first-degree family history.
FIRST_DEGREE = ("son", "sibling", "brother", "parent", "father")

# Marker density band: below the cut is low, at or above it high.
DENSITY_CUTS = (0.15,)
DENSITY_LABELS = ("low", "high")

# First-line treatment: hormone therapy followed by radiotherapy or surgery counts as the latter.
FIRST_LINE_BRIDGES = (("lhrh", "rt", "rt"), ("lhrh", "rp", "rp"))
# Treatment modalities after recoding.
MODALITIES = ("lhrh", "rt", "rp")
NO_TREATMENT = "no_treat"

# Origin of diagnostic biopsies (before recoding) and of exported biopsies (after recoding).
DIAGNOSTIC_ORIGIN = "biopsy_diagnostic"
EXPORTED_ORIGIN = "biopsy"

G1, GX, UNGRADED = "g1", "gx", "ungraded"
