"""Standard categories for free-text adverse effect reports.

A report is normalised (trimmed, white space runs made one space, lower case)
and given the first category whose pattern it matches; texts that normalise to
'none' report no effect and are left out. Patterns cover the
English, German and French wordings seen in reports; a report matching none
is 'other', and an empty report 'unspecified'. All of it is built-in regular
expressions, evaluated inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxflow.functions.columns import is_adverse
from vaxflow.functions.current import current_rows
from vaxflow.operators.approx import effect_text
from vaxflow.sources.parquet import Tables

# Category and the words that put a report in it, checked in this order.
CATEGORIES: list[tuple[str, str]] = [
    ("allergic", r"anaphyla|allerg|hives|urticaria|swollen (lips|tongue|face)"),
    ("fever", r"fever|fièvre|fieber|pyrexia|febrile|temperature"),
    ("rash", r"rash|hautausschlag|éruption|eruption|exanth"),
    ("local_reaction", r"sore arm|injection[- ]?site|swelling|\bredness|site pain|painful arm|\blocal"),
    ("headache", r"head ?pain|headache|migraine|kopfschmerz|céphal"),
    ("fatigue", r"tired|fatigue|müdigkeit|exhaust|letharg|malaise"),
    ("muscle_pain", r"muscle|myalg|body ache|gliederschmerz|courbature"),
    ("nausea", r"queas|nause|vomit|übelkeit"),
    ("dizziness", r"dizz|vertigo|light-?headed|schwindel|vertige"),
    ("chills", r"chill|shiver|rigor|schüttelfrost|frisson"),
]


def category_of(effect: Column) -> Column:
    out = F.when(effect == "", F.lit("unspecified"))
    for name, pattern in CATEGORIES:
        out = out.when(effect.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def adverse_text_categories(t: Tables) -> DataFrame:
    """One row per current appointment reporting an adverse effect: its text and category."""
    effect = effect_text(F.col("AdverseEffectEvent"))
    appts = current_rows(t, "appointments").where(is_adverse(F.col("AdverseEffectEvent")) & (effect != "none"))
    return appts.select("AppointmentId", "AdverseEffectEvent", effect.alias("Effect"),
                        category_of(effect).alias("Category"))


def category_counts(t: Tables) -> DataFrame:
    """Reports per category."""
    return adverse_text_categories(t).groupBy("Category").agg(F.count(F.lit(1)).alias("Reports"))


# Expected-result SQL (DuckDB) for adverse_text_categories.
ADVERSE_TEXT_CATEGORIES_SQL = """
WITH {ctes},
e AS (SELECT AppointmentId, AdverseEffectEvent,
        lower(regexp_replace(regexp_replace(AdverseEffectEvent, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS Effect
      FROM cur_appt WHERE AdverseEffectEvent IS NOT NULL AND lower(AdverseEffectEvent) <> 'none')
SELECT AppointmentId, AdverseEffectEvent, Effect,
  CASE WHEN Effect = '' THEN 'unspecified'
       WHEN regexp_matches(Effect, 'anaphyla|allerg|hives|urticaria|swollen (lips|tongue|face)') THEN 'allergic'
       WHEN regexp_matches(Effect, 'fever|fièvre|fieber|pyrexia|febrile|temperature') THEN 'fever'
       WHEN regexp_matches(Effect, 'rash|hautausschlag|éruption|eruption|exanth') THEN 'rash'
       WHEN regexp_matches(Effect, 'sore arm|injection[- ]?site|swelling|\\bredness|site pain|painful arm|\\blocal')
         THEN 'local_reaction'
       WHEN regexp_matches(Effect, 'head ?pain|headache|migraine|kopfschmerz|céphal') THEN 'headache'
       WHEN regexp_matches(Effect, 'tired|fatigue|müdigkeit|exhaust|letharg|malaise') THEN 'fatigue'
       WHEN regexp_matches(Effect, 'muscle|myalg|body ache|gliederschmerz|courbature') THEN 'muscle_pain'
       WHEN regexp_matches(Effect, 'queas|nause|vomit|übelkeit') THEN 'nausea'
       WHEN regexp_matches(Effect, 'dizz|vertigo|light-?headed|schwindel|vertige') THEN 'dizziness'
       WHEN regexp_matches(Effect, 'chill|shiver|rigor|schüttelfrost|frisson') THEN 'chills'
       ELSE 'other' END AS Category
FROM e WHERE Effect <> 'none'
"""
