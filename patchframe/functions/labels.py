"""Land-cover label cleaning, hashing and multi-hot encoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 44 CORINE land-cover level-3 class names used by the patch archive, in the
# nomenclature's own order (artificial surfaces, agriculture, forest and
# semi-natural areas, wetlands, water bodies).
CORINE_CLASSES = [
    "Continuous urban fabric", "Discontinuous urban fabric", "Industrial or commercial units",
    "Road and rail networks and associated land", "Port areas", "Airports", "Mineral extraction sites",
    "Dump sites", "Construction sites", "Green urban areas", "Sport and leisure facilities",
    "Non-irrigated arable land", "Permanently irrigated land", "Rice fields", "Vineyards",
    "Fruit trees and berry plantations", "Olive groves", "Pastures",
    "Annual crops associated with permanent crops", "Complex cultivation patterns",
    "Land principally occupied by agriculture, with significant areas of natural vegetation",
    "Agro-forestry areas", "Broad-leaved forest", "Coniferous forest", "Mixed forest", "Natural grassland",
    "Moors and heathland", "Sclerophyllous vegetation", "Transitional woodland/shrub",
    "Beaches, dunes, sands", "Bare rock", "Sparsely vegetated areas", "Burnt areas",
    "Glaciers and perpetual snow", "Inland marshes", "Peatbogs", "Salt marshes", "Salines",
    "Intertidal flats", "Water courses", "Water bodies", "Coastal lagoons", "Estuaries", "Sea and ocean",
]

# Spellings the archive uses for four of the classes, and the class name each stands for.
LABEL_ALIASES = {
    "Bare rocks": "Bare rock",
    "Natural grasslands": "Natural grassland",
    "Peat bogs": "Peatbogs",
    "Transitional woodland-shrub": "Transitional woodland/shrub",
}

# Multi-hot vectors index the classes in code point order of their names.
MULTI_HOT_ORDER = sorted(CORINE_CLASSES)


def normalize_labels(labels: Column) -> Column:
    """Replace alias spellings; order, repeats and unknown labels are kept. Matching is exact."""
    def fix(x: Column) -> Column:
        expr = None
        for alias, name in LABEL_ALIASES.items():
            expr = (F.when(x == alias, F.lit(name)) if expr is None else expr.when(x == alias, F.lit(name)))
        return expr.otherwise(x)
    return F.transform(labels, fix)


def label_hash_ordered(labels: Column) -> Column:
    """Lower-case hex SHA-256 of the labels joined by '-' in their given order."""
    return F.sha2(F.array_join(labels, "-"), 256)


def label_hash_sorted(labels: Column) -> Column:
    """SHA-256 of the labels sorted by code point, then joined by '-'; independent of order."""
    return F.sha2(F.array_join(F.array_sort(labels), "-"), 256)


def binarize_labels(labels: Column, vocabulary: list[str] | None = None) -> Column:
    """Multi-hot ``array<int>`` over the sorted vocabulary; labels outside it are ignored."""
    vocab = F.array(*[F.lit(c) for c in (vocabulary or MULTI_HOT_ORDER)])
    return F.transform(vocab, lambda c: F.array_contains(labels, c).cast("int"))


def decode_multilabel(probabilities: Column, thresholds: Column | float = 0.5,
                      classes: list[str] | None = None) -> Column:
    """Space-joined names of the classes whose probability is strictly above its threshold.

    ``probabilities`` is an array aligned with ``classes`` (default the
    multi-hot order); ``thresholds`` is one number or an aligned array. A tie
    with the threshold leaves the class out.
    """
    names = F.array(*[F.lit(c) for c in (classes or MULTI_HOT_ORDER)])
    limits = thresholds if isinstance(thresholds, Column) else F.array_repeat(F.lit(float(thresholds)), F.size(names))
    zipped = F.arrays_zip(names.alias("name"), probabilities.alias("p"), limits.alias("t"))
    chosen = F.filter(zipped, lambda x: x["p"] > x["t"])
    return F.array_join(F.transform(chosen, lambda x: x["name"]), " ")
