import random

from storeline.operators.components import component_labels


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(130)] + [(200, i) for i in range(201, 260)] + [(draw.randint(300, 500), draw.randint(300, 500)) for _ in range(90)]
    least = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    found = component_labels(spark.createDataFrame(links + [(None, 1), (5, 5)], "src long, dst long")).collect()
    assert sorted((r.id, r.label) for r in found) == sorted((n, low) for n, low in least.items() if n != low)
