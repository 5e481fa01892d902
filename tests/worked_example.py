"""A rating matrix small enough to verify by hand, with its expected predictions."""

from starcast import ITEM, USER, NeighborRule

# Star ratings for businesses b1 to b6; a dot marks a missing rating.
RATING_MATRIX = {
    "u1": "534...",
    "u2": "4235..",
    "u3": "15324.",
    "u4": "3333..",
    "u5": "21..5.",
    "u6": "2251..",
    "u7": "..4..2",
}
TRIPLES = [
    (user, f"b{business_no}", float(stars))
    for user, row in RATING_MATRIX.items()
    for business_no, stars in enumerate(row, 1)
    if stars != "."
]

VARIANTS = [
    (USER, NeighborRule()),
    (USER, NeighborRule(direction="forward")),
    (USER, NeighborRule(k=1)),
    (ITEM, NeighborRule()),
    (ITEM, NeighborRule(direction="forward")),
    (ITEM, NeighborRule(k=1)),
]

# One prediction per variant.
EXPECTED_PREDICTIONS = {
    ("u1", "b4"): (5.250000, 5.250000, 5.500000, 3.577570, 2.750000, 4.916667),
    ("u1", "b5"): (4.666667, 4.666667, 4.000000, 5.416667, 4.500000, 6.666667),
    ("u1", "b6"): (4.000000, 4.000000, 4.000000, 2.000000, 2.000000, 2.000000),
    ("u2", "b1"): (4.177085, 4.035378, 4.500000, 4.737884, 4.737884, 2.833333),
    ("u4", "b5"): (3.000000, 3.000000, 3.000000, 4.416667, 4.500000, 4.666667),
    ("u5", "b3"): (2.421384, 2.666667, 2.666667, 5.333333, 3.666667, 5.333333),
    ("u6", "b5"): (3.500000, 2.500000, 3.500000, 4.416667, 4.500000, 3.666667),
    ("u7", "b1"): (3.000000, 3.000000, 3.000000, 2.833333, 2.833333, 2.833333),
    ("u9", "b1"): (2.833333,) * 6,
    ("u1", "b9"): (4.000000,) * 6,
    ("u9", "b9"): (2.750000,) * 6,
}
