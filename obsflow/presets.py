"""Domain presets: column lists, feature sets, filter orders and model settings.

These are the fixed vocabularies of the pipeline, kept in one place so jobs and
tests agree on them.
"""

from __future__ import annotations

MISSING_SENTINEL = -999.0

# Columns of the production (incubation) table, in delivered order.
PRODUCTION_COLUMNS = [
    "row_id", "id", "station", "yymmdd_in", "yymmdd_out", "decy_in", "decy_out", "hhmm_in",
    "hhmm_out", "lat_in", "lat_out", "long_in", "long_out", "qf", "depth", "pres", "prod_temp",
    "salt", "lt1", "lt2", "lt3", "dark", "t0", "pp", "loaded_at",
]

# Bottle variables from temp through naneu, in table order.
BOTTLE_VARIABLES = [
    "temp", "ctd_s", "sal", "sig_th", "o2", "oxfixt", "anom1", "co2", "alk", "no3", "no21",
    "po4", "si1", "poc", "pon", "toc", "tn", "bact", "pop", "tdp", "srp", "bsi", "lsi", "pro",
    "syn", "piceu", "naneu",
]

# Pigment data lines hold these 29 fields, in this order.
PIGMENT_FIELDS = [
    "id", "yyyymmdd", "decy", "time", "latn", "lonw", "qf", "depth",
    "p1", "p2", "p3", "p4", "p5", "p6", "p7", "p8", "p9", "p10", "p11", "p12", "p13", "p14",
    "p15", "chl", "phae", "p18", "p19", "p20", "p21",
]
PIGMENT_LONG_FIELDS = ("id", "yyyymmdd", "time")
PIGMENT_PREAMBLE_LINES = 51

# Fields of a data line in a station's production and bottle files, which name the station in their path.
PRODUCTION_FILE_FIELDS = [c for c in PRODUCTION_COLUMNS if c not in ("row_id", "station", "loaded_at")]
BOTTLE_FILE_FIELDS = ["id", "yyyymmdd", "decy", "time", "latn", "lonw", "qf", "depth", *BOTTLE_VARIABLES]
PRODUCTION_PREAMBLE_LINES = 39
BOTTLE_PREAMBLE_LINES = 60
TEXT_LONG_FIELDS = (*PIGMENT_LONG_FIELDS, "yymmdd_in", "yymmdd_out", "hhmm_in", "hhmm_out")

# Variables attached to each production row by matching: chlorophyll from the
# pigment files, the rest from bottle samples.
PIGMENT_MATCH_COLUMNS = ["chl"]
BOTTLE_MATCH_COLUMNS = ["temp", "sal", "o2", "no3", "po4", "poc", "pon", "pop", "toc", "tn",
                        "tdp", "bact"]
MATCH_COLUMNS = PIGMENT_MATCH_COLUMNS + BOTTLE_MATCH_COLUMNS

# The trimmed table: a date, calendar parts and the modelling variables.
TRIMMED_COLUMNS = [
    "yymmdd", "day_of_year", "depth", "chl", "temp", "sal", "o2", "no3", "po4", "poc", "pon",
    "pop", "toc", "ton", "top", "bac", "pp", "year", "month", "day",
]
# Aliases applied when trimming: new name -> matched column.
TRIM_ALIASES = {"ton": "tn", "top": "tdp", "bac": "bact"}

CALENDAR_PREFIX = ["yymmdd", "year", "month", "day", "day_of_year"]
FEATURE_SETS = {
    "A": TRIMMED_COLUMNS,
    "B": CALENDAR_PREFIX + ["depth", "chl", "temp", "sal", "o2", "no3", "po4", "poc", "pon",
                            "pop", "bac", "pp"],
    "C": CALENDAR_PREFIX + ["depth", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "bac",
                            "pp"],
    "D": CALENDAR_PREFIX + ["depth", "temp", "o2", "no3", "po4", "pp"],
}

# Order in which each feature set is screened by Chauvenet's criterion.
CHAUVENET_ORDER = {
    "A": ["o2", "no3", "po4", "poc", "pon", "pop", "toc", "ton", "top", "bac", "pp", "year",
          "month", "day"],
    "B": ["chl", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "pop", "bac", "pp"],
    "C": ["temp", "sal", "o2", "no3", "po4", "poc", "pon", "bac", "pp"],
    "D": ["temp", "o2", "no3", "po4", "pp"],
}

# The sequence pipeline's own feature sets: cyclical day features added, and a
# different screening order.
SEQUENCE_PREFIX = ["year", "month", "day", "sin_doy", "cos_doy"]
SEQUENCE_FEATURE_SETS = {
    "A": TRIMMED_COLUMNS + ["sin_doy", "cos_doy"],
    **{k: SEQUENCE_PREFIX + v[v.index("depth"):] for k, v in FEATURE_SETS.items() if k != "A"},
}
SEQUENCE_CHAUVENET_ORDER = {
    "A": ["temp", "sal"] + CHAUVENET_ORDER["A"] + ["sin_doy", "cos_doy"],
    **{k: ["cos_doy", "depth"] + CHAUVENET_ORDER[k] for k in ("B", "C", "D")},
}
# Sets screened for implausible chlorophyll (chl > -100) before Chauvenet.
SEQUENCE_CHL_SCREEN = ("A", "B")
CHL_FLOOR = -100.0

LABEL = "pp"
CALENDAR_PARTS = ["year", "month", "day"]


def linear_features(feature_set: str) -> list[str]:
    """Linear-model inputs of a set: its non-date columns except the label and calendar parts."""
    drop = {"yymmdd", LABEL, *CALENDAR_PARTS}
    return [c for c in FEATURE_SETS[feature_set] if c not in drop]


def tree_features(feature_set: str) -> list[str]:
    """Tree-model inputs of a set: the linear inputs plus year, month and day."""
    return linear_features(feature_set) + CALENDAR_PARTS


# Variables regressed one at a time against pp, and correlated with each other.
UNIVARIATE_FEATURES = ["day_of_year", "depth", "chl", "temp", "sal", "o2", "no3", "po4", "poc",
                       "pon", "pop", "toc", "ton", "top", "bac"]
CORRELATION_VARIABLES = UNIVARIATE_FEATURES[1:]
PAIRWISE_VARIABLES = ["depth", "temp", "sal", "o2", "no3", "po4", "poc", "pon", "bac", "pp"]
LABELLED_VARIABLES = UNIVARIATE_FEATURES + ["pp"]

# Nominal sampling depths of the production casts, in metres.
DEPTH_LEVELS = [1.0, 20.0, 40.0, 60.0, 80.0, 100.0, 120.0, 140.0]
DEPTH_LEVEL_TOLERANCE = 10.0
MAIN_STATION = 0

# Sequence forecasting: window length, features and ordered split fractions.
SEQUENCE_LENGTH = 100
SEQUENCE_FEATURES = ["year", "month", "day", "sin_doy", "cos_doy", "depth", "temp", "sal", "o2",
                     "no3", "po4", "poc", "pon", "bac"]
SPLIT_TRAIN = 0.7
SPLIT_VAL = 0.15
# Ridge penalties tried on the validation windows by the linear sequence forecaster.
SEQUENCE_RIDGE_GRID = [0.001, 0.01, 0.1, 1.0]
# The boosted sequence forecaster sorts each variable into so many bins.
SEQUENCE_BINS = 32
# Early stopping ends boosting when validation error changes by less than this fraction.
SEQUENCE_VALIDATION_TOL = 0.001
SEQUENCE_BOOSTED = dict(maxIter=50, stepSize=0.1, maxDepth=4, subsamplingRate=0.8,
                        featureSubsetStrategy="0.5", minInstancesPerNode=5)

# Model settings of the comparison study.
RUNS = 10
TEST_FRACTION = 0.2
LINEAR_SPLIT_SEED = 42
TREE_SPLIT_SEED = 0
FOREST_SINGLE = dict(numTrees=300, maxDepth=30, featureSubsetStrategy="all")
FOREST_REPEATED = dict(numTrees=500, maxDepth=30, featureSubsetStrategy="all")
# The shallow forest whose first tree is inspected: depth 10, at least 70 rows per leaf.
FOREST_SHALLOW = dict(numTrees=300, maxDepth=10, minInstancesPerNode=70, featureSubsetStrategy="all")
BOOSTED = dict(maxIter=500, stepSize=0.1, maxDepth=10, subsamplingRate=0.6,
               featureSubsetStrategy="0.8", minInstancesPerNode=5, lossType="squared")
# Concurrent model fits in repeated holdouts; each fit is itself distributed.
FIT_PARALLELISM = 8
