"""Study constants: region, measures, unit factors, crop stages and fertility rules.

Every operator takes these as defaults and accepts an override, so another region,
crop or grading scheme is configuration rather than code.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field


def _nfc(name: str) -> str:
    return unicodedata.normalize("NFC", name)


# The fifteen municipalities of the study region, in composed Unicode (NFC).
REGION_CITIES: tuple[str, ...] = tuple(
    _nfc(c)
    for c in (
        "Pariquera-Açu",
        "Barra do Turvo",
        "Itariri",
        "Cananéia",
        "Pedro de Toledo",
        "Iporanga",
        "Eldorado",
        "Miracatu",
        "Cajati",
        "Sete Barras",
        "Juquiá",
        "Jacupiranga",
        "Ilha Comprida",
        "Registro",
        "Iguape",
    )
)

# Accented city names recoded to plain spelling in the published tables.
CITY_RECODES: dict[str, str] = {
    _nfc("Pariquera-Açu"): "Pariquera-Acu",
    _nfc("Cananéia"): "Cananeia",
    _nfc("Juquiá"): "Juquia",
}

# The seventeen hourly measures of the weather feed, in feed order.
MEASURES: tuple[str, ...] = (
    "prcp", "stp", "smax", "smin", "gbrd", "temp", "dewp", "tmax", "dmax",
    "tmin", "dmin", "hmdy", "hmax", "hmin", "wdsp", "wdct", "gust",
)

# Key of one station-hour in the feed; re-sends share it.
STATION_HOUR_KEY: tuple[str, ...] = ("station_id", "yr", "mo", "da", "hr")

# Month columns of the radiation lookup, January to December.
MONTH_COLUMNS: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Hour that splits morning (before) from afternoon (from it on).
NOON = 12


@dataclass(frozen=True)
class Et0Formula:
    """Hargreaves-Samani reference evapotranspiration, mm/day.

    ET0 = coefficient * (mean temperature + offset) * sqrt(tmax - tmin) * Ra, with Ra in
    mm/day of equivalent evaporation. 0.002565 is 0.0135 * 0.19, a coastal coefficient.
    """

    coefficient: float = 0.002565
    offset: float = 17.78


# Base temperature (deg C) below which a day adds no growing degree-days.
GDD_BASE_C = 10.0

# Crop coefficients of the six growth stages (months after planting) applied to ET0.
CROP_STAGES: tuple[tuple[str, float], ...] = (
    ("1_6", 0.81),
    ("7_13", 1.22),
    ("14_16", 1.23),
    ("17_20", 0.89),
    ("21_24", 0.94),
    ("25_27", 0.54),
)


@dataclass(frozen=True)
class StockFactors:
    """Unit chain mmolc/dm3 -> cmolc/dm3 -> mg/dm3 -> kg/ha for exchangeable cations.

    The default magnesium factor is 230 mg per cmolc; magnesium's own equivalent mass
    is about 121.5 mg, so the default overstates Mg stocks about 1.9 times. Use
    ``MG_CORRECTED_FACTORS`` for the chemically consistent value.
    """

    k: float = 391.0
    ca: float = 200.4
    mg: float = 230.0
    mmolc_per_cmolc: float = 10.0
    kg_ha_per_mg_dm3: float = 2.0


STUDY_FACTORS = StockFactors()
MG_CORRECTED_FACTORS = StockFactors(mg=121.5)


@dataclass(frozen=True)
class NutrientBand:
    """Score bands of one nutrient: each edge starts a band (lower bound included)."""

    nutrient: str
    edges: tuple[float, float, float, float]
    weight: int


# Band scores from the lowest band to the highest: they peak at the optimum band.
BAND_SCORES: tuple[float, ...] = (0.25, 0.5, 1.0, 0.5, 0.25)

# Nutrient bands and weights of the fertility grade.
NUTRIENT_BANDS: tuple[NutrientBand, ...] = (
    NutrientBand("K", (61.0, 121.0, 181.0, 241.0), 5),
    NutrientBand("N", (61.0, 121.0, 181.0, 241.0), 4),
    NutrientBand("Ca", (31.0, 61.0, 91.0, 121.0), 3),
    NutrientBand("P", (16.0, 31.0, 46.0, 61.0), 2),
    NutrientBand("Mg", (12.6, 25.0, 41.0, 56.0), 1),
)

# Fertility classes by upper bound (included) of the weighted score; anything else is
# the error class.
FERTILITY_CLASSES: tuple[tuple[float, str], ...] = (
    (0.25, "Pessimo"),
    (0.5, "Ruim"),
    (0.75, "Bom"),
    (1.0, "Ideal"),
)
FERTILITY_ERROR_CLASS = "Erro"

# Soil chemistry columns of the lab export, in export order.
SOIL_MEASURES: tuple[str, ...] = (
    "mo", "ph_cacl2", "k", "ca", "mg", "h_al", "al", "s", "b", "cu", "fe", "mn", "zn",
)

# Nutrient level columns of the fertility export.
NUTRIENTS: tuple[str, ...] = ("N", "P", "K", "Ca", "Mg")


@dataclass(frozen=True)
class Region:
    """A study region: the exact city spellings kept and their published recodes."""

    cities: tuple[str, ...] = REGION_CITIES
    recodes: dict[str, str] = field(default_factory=lambda: dict(CITY_RECODES))


DEFAULT_REGION = Region()
