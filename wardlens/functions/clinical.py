"""Clinical formulas and recodings. Units are not converted unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, year

from wardlens.functions.numbers import divide_or_null

METRES_PER_INCH = 0.0254

# De-identified exports shift birth dates back by centuries for patients older than this.
MAX_AGE = 89

# Charted answers that mean a patient has never used tobacco.
NO_TOBACCO_ANSWERS = ("0", "Never used")


def tobacco_use(answer: Column) -> Column:
    """Return 0 if the patient never used tobacco, and 1 for any other non-null answer."""
    return (~answer.isin(*NO_TOBACCO_ANSWERS)).cast("double")


def capped_age(birth: Column, admission: Column) -> Column:
    """Compute age as admission year minus birth year, capped at `MAX_AGE`."""
    age = year(admission) - year(birth)
    return when(age > MAX_AGE, MAX_AGE).otherwise(age)


def death_flag(deathtime: Column) -> Column:
    """Return 1 if a time of death is recorded, otherwise 0."""
    return deathtime.isNotNull().cast("int")


def body_mass_index(weight_kg: Column, height_inches: Column) -> Column:
    """Compute BMI in kg/m^2, converting height from inches to metres."""
    return divide_or_null(weight_kg, F.pow(height_inches * METRES_PER_INCH, 2))


def oxygenation_ratio(pao2: Column, fio2: Column) -> Column:
    """Compute the PaO2/FiO2 ratio, using each value in its charted unit."""
    return divide_or_null(pao2, fio2)


def respiratory_compliance(
    tidal_ml: Column, plateau: Column, total_peep: Column
) -> Column:
    """Divide tidal volume by driving pressure (plateau pressure minus total PEEP)."""
    return divide_or_null(tidal_ml, plateau - total_peep)
