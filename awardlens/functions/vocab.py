"""Fixed vocabularies of the completions data: code books, label rules and display orders.

These values are part of the domain, not of the engine: they decide which labels a result carries and in
which order a chart lists them. Every analysis takes them as defaults and accepts other lists.
"""

from __future__ import annotations

# Race codes inside count column names (C + code + sex letter), with the group name each one stands for.
RACE_NAMES: dict[str, str] = {
    "AIAN": "NativeAmerican",
    "ASIA": "Asian",
    "BKAA": "Black",
    "HISP": "Hispanic",
    "NHPI": "PacificIslander",
    "WHIT": "White",
    "2MOR": "MultiRacial",
    "UNKN": "UnknownRace",
    "NRAL": "NonResident",
}

# Race codes in the column order of the yearly completions files.
RACE_CODES: list[str] = ["AIAN", "ASIA", "BKAA", "HISP", "NHPI", "WHIT", "2MOR", "UNKN", "NRAL"]

# Sex letter at the end of a count column name.
SEX_NAMES: dict[str, str] = {"T": "Total", "M": "Male", "W": "Woman"}

# Award label rules, applied to the code book's label in this order; the first substring that occurs
# (case-sensitive) gives the short label, and a label matching none passes through unchanged.
AWARD_RULES: list[tuple[str, str]] = [
    ("less than 1", "< 1 year"),
    ("at least 1", "1 year"),
    ("Associate's", "Associates"),
    ("at least 2", "2+ years, no degree"),
    ("Bachelor's", "Bachelors"),
    ("Postbacc", "Postbac"),
    ("Master", "Masters"),
    ("Post-mast", "Post-Masters cert"),
    ("research", "PhD"),
    ("professional", "Doctor(MD, JD, etc.)"),
    ("other", "Doctor_other"),
]

# Short award labels in academic order; a label outside this list has no place in the composition.
ACADEMIC_ORDER: list[str] = [
    "< 1 year",
    "1 year",
    "Associates",
    "2+ years, no degree",
    "Bachelors",
    "Postbac",
    "Masters",
    "Post-Masters cert",
    "PhD",
    "Doctor_other",
    "Doctor(MD, JD, etc.)",
]

# Order of the horizontal award bars (Doctor_other is not drawn).
BAR_ORDER: list[str] = [
    "Bachelors",
    "Associates",
    "Masters",
    "< 1 year",
    "1 year",
    "Doctor(MD, JD, etc.)",
    "PhD",
    "Postbac",
    "2+ years, no degree",
    "Post-Masters cert",
]

# Snake-case column names of the race by award cross-tab, one per label in academic order.
AWARD_COLUMN_NAMES: dict[str, str] = {
    "< 1 year": "lt_1_year",
    "1 year": "one_year",
    "Associates": "associates",
    "2+ years, no degree": "two_plus_years_no_degree",
    "Bachelors": "bachelors",
    "Postbac": "postbac",
    "Masters": "masters",
    "Post-Masters cert": "post_masters_cert",
    "PhD": "phd",
    "Doctor_other": "doctor_other",
    "Doctor(MD, JD, etc.)": "doctor_md_jd_etc",
}

# The four core degrees, by short label and by two-digit award code.
CORE_AWARDS: list[str] = ["Associates", "Bachelors", "Masters", "PhD"]
CORE_AWARD_CODES: list[str] = ["03", "05", "07", "17"]

# Order of the rarefied composition's groups.
GROUP_ORDER: list[str] = ["PhD", "Masters", "Bachelors", "Associates"]

# Groups left out of the race charts, and the order of the races that remain.
OMITTED_RACES: list[str] = ["MultiRacial", "PacificIslander", "UnknownRace"]
RACE_ORDER: list[str] = ["NativeAmerican", "Black", "Asian", "Hispanic", "NonResident", "White"]

# Trend labels in display order (doctoral labels are folded into PhD first).
TREND_LABEL_ORDER: list[str] = ["Associate's degree", "Bachelor's degree", "Master's degree", "PhD"]

# Canonical code of the all-fields total row.
ALL_FIELDS_CIP = "99.0000"

# Population that the census fractions are scaled to.
US_POPULATION = 335_000_000

# Rarefaction depth used for the one-year comparison.
RAREFACTION_DEPTH = 31_382

DEFAULT_YEAR = 2022
PANEL_FIRST_YEAR = 2011
PANEL_LAST_YEAR = 2022


def race_total_columns() -> list[str]:
    """The nine per-race total count columns, in file order."""
    return [f"C{r}T" for r in RACE_CODES]


def race_count_columns() -> list[str]:
    """The 27 per-race count columns (total, men, women for each race), in file order."""
    return [f"C{r}{s}" for r in RACE_CODES for s in ("T", "M", "W")]


def sex_split_columns() -> list[str]:
    """The 18 per-race men and women count columns."""
    return [f"C{r}{s}" for r in RACE_CODES for s in ("M", "W")]


COUNT_COLUMNS: list[str] = ["CTOTALT", "CTOTALM", "CTOTALW"] + race_count_columns()
FLAG_COLUMNS: list[str] = ["XCTOTALT", "XCTOTALM", "XCTOTALW"]
