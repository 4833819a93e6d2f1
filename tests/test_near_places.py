"""Links between nearby points connect what a comparison of all pairs connects."""

import math
import random

from storeline.config import COUNTRY_BOX, EARTH_RADIUS_M
from storeline.operators.components import component_labels
from storeline.operators.geo import _near_pairs


def metres(a, b):
    p, q, half = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1]) / 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(half) ** 2))


def test_small_cells_connect_the_same_points(spark):
    # Points made up for the test, at both ends of the country's latitudes.
    draw = random.Random(4)
    points = [(lat + draw.random() * 0.003, 4 + draw.random() * 0.005) for lat in (49.451, 51.547) for _ in range(130)]
    label = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if metres(a, points[j]) <= 25 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lon double")
    found = {r.id: r.label for r in component_labels(_near_pairs(table, 25.0, COUNTRY_BOX)).collect()}
    assert [found.get(i, i) for i in range(len(points))] == label
    assert 20 < len(set(label)) < 250
