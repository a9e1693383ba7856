"""Pairs that decide which components belong together, against all pairs of small made-up sets."""

import itertools
import random

import pytest

from quarry.llm.set_differences import crossing_pairs


def merged(components, sets, pairs, percent):
    """The components after joining those pairs that are similar enough."""
    group = dict(components)
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_pairs_join_the_same_components_as_all_pairs(spark, percent):
    draw = random.Random(percent)
    base = range(60)
    sets = {0: set(base)}
    for i in range(1, 150):
        origin = sets[draw.randrange(i)] if i % 3 else set(base)
        gone = draw.sample(sorted(origin), min(len(origin) - 1, draw.randrange(12)))
        sets[i] = (origin - set(gone)) | {draw.randrange(60, 110) for _ in range(draw.randrange(12))}
    sets |= {150: {1}, 151: {1}, 152: {1, 2}, 153: set(range(900, 990)), 154: set(range(900, 989))}
    components = {i: i for i in sets}
    near = [i for i in sets if merged(components, sets, [(0, i)], percent)[i] == 0]
    components |= dict.fromkeys(near, 0)
    groups = spark.createDataFrame([(0, i, c) for i, c in components.items()], "hub long, id long, component long")
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, shingles array<long>")
    found = [(r.a, r.b) for r in crossing_pairs(groups, rows, percent).collect()]
    assert len(found) == len(set(found)) and all(a < b for a, b in found)
    everything = merged(components, sets, itertools.combinations(sets, 2), percent)
    assert merged(components, sets, found, percent) == everything
    assert len(set(everything.values())) < len(set(components.values())) or percent == 100


def test_edited_copies_do_not_yield_all_their_pairs(spark):
    # 300 made-up copies close to a hub and 100 just too far from it, all edited at random places.
    draw = random.Random(1)
    sets = {0: set(range(150))}
    for i in range(1, 401):
        edits = draw.randrange(1, 8) if i <= 300 else draw.randrange(18, 24)
        sets[i] = set(range(150)) - set(draw.sample(range(150), edits)) | {1000 * i + k for k in range(edits)}
    groups = spark.createDataFrame([(0, i, 0 if i <= 300 else i) for i in sets], "hub long, id long, component long")
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, shingles array<long>")
    assert crossing_pairs(groups, rows, 80).count() < 1000
