"""Lookup tables of the transit domain, as map expressions with a default.

The values below are the network's own codes and labels and must stay exactly
as written for results to match the published warehouse.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle capacity class by line type (exact, case-sensitive type match).
LINE_CAPACITY = {"FLEXO": 20, "PROXIMO": 40, "TRAM": 200, "SCOL": 60, "C38_AUTRE": 60}

# Network name by three-letter network code; anything else is AUTRE.
NETWORK_NAMES = {
    "SEM": "SEMITAG",
    "SNC": "SNCF",
    "GSV": "GRESIVAUDAN",
    "C38": "TRANSISERE",
    "TPV": "TRANSPORT PAYS VOIRONNAIS",
    "BUL": "TELEPHERIQUE BASTILLE",
    "FUN": "FUNICULAIRE DU TOUVET",
    "MCO": "MCO",
}
OTHER_NETWORK = "AUTRE"

# Survey directions of travel.
WAYS = ["S1", "S2"]

# Survey time bands: sheet-name code to band label.
TIME_BANDS = {
    "PpetitM": "02H00-06H45",
    "PPM": "06H45-08H45",
    "Pcm": "08H45-11H30",
    "PPMidi": "11H30-13H30",
    "Pcam": "13H30-15H30",
    "PPS": "15H30-18H30",
    "Pfj": "18H30-21H00",
    "Pnuit": "21H00-02H00",
}

# Survey trip purposes: sheet-name code to purpose label.
PURPOSES = {
    "MOTIFOD1": "Domicile --> Travail",
    "MOTIFOD2": "Domicile --> Ecole|Collège|Lycée",
    "MOTIFOD3": "Domicile --> Université|Fac",
    "MOTIFOD4": "Domicile --> Achats|Courses",
    "MOTIFOD5": "Domicile --> Loisirs|Visites",
    "MOTIFOD6": "Domicile --> Démarches Administrative|Medecin",
    "MOTIFOD7": "Domicile --> Autres Motifs",
    "MOTIFOD8": "Autres Motifs",
}

# Survey sheet typologies that carry passenger matrices.
SURVEY_TYPOLOGIES = ["MD", "MLIG", "DLIG", "MMOD", "DMOD"]

# Day parts by a band's end time, inclusive bounds, first match wins.
DAY_PARTS = [
    ("07:30:00", "11:30:00", "MATIN"),
    ("11:30:00", "13:30:00", "MIDI"),
    ("13:30:00", "18:30:00", "APRES-MIDI"),
    ("18:30:00", "21:30:00", "SOIR"),
]
NIGHT = "NUIT"


def map_lookup(mapping: dict, key: Column, default=None) -> Column:
    """Look ``key`` up in a literal map; missing or null keys give ``default``."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    value = F.try_element_at(literal, key)
    return value if default is None else F.coalesce(value, F.lit(default))


def line_capacity(line_type: Column) -> Column:
    return map_lookup(LINE_CAPACITY, line_type, 0).cast("int")


def network_name(code: Column) -> Column:
    return map_lookup(NETWORK_NAMES, code, OTHER_NETWORK)


def band_label(code: Column) -> Column:
    return map_lookup(TIME_BANDS, code)


def purpose_label(code: Column) -> Column:
    return map_lookup(PURPOSES, code)


def day_part(end_hour: Column) -> Column:
    """Classify an ``HH:MM:SS`` band end (text compares like time here)."""
    expr = None
    for low, high, name in DAY_PARTS:
        cond = end_hour.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(NIGHT))


def band_at(seconds: Column) -> Column:
    """The survey time band that holds a moment of the day; a band has its start, not its end."""
    found = None
    for label in TIME_BANDS.values():
        start, end = (int(clock[:2]) * 3600 + int(clock[3:]) * 60 for clock in label.split("-"))
        inside = (seconds >= start) & (seconds < end) if start < end else (seconds >= start) | (seconds < end)
        found = F.when(inside, label) if found is None else found.when(inside, label)
    return found
