"""Product families reach the modularity of a plain search, and bestsellers don't merge them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from boutique import jobs
from boutique.operators.families import product_families
from boutique.plans.layers import Layers


def weights(baskets):
    return Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))


def modularity(links, family):
    whole, inside, total = sum(links.values()), Counter(), Counter()
    for (a, b), weight in links.items():
        inside[family[a]] += weight * (family[a] == family[b])
        total[family[a]] += weight
        total[family[b]] += weight
    return sum(inside[f] / whole - (total[f] / 2 / whole) ** 2 for f in total)


def plain_families(links):
    """Start alone; one product after another moves where modularity rises most, until no move raises it."""
    near, strength = defaultdict(Counter), Counter()
    for (a, b), weight in links.items():
        near[a][b] = near[b][a] = weight
        strength.update({a: weight, b: weight})
    family, total, whole, moved = {n: n for n in near}, Counter(strength), sum(links.values()), True
    while moved:
        moved = False
        for node in sorted(near):
            bonds = Counter({family[node]: 0})
            for other, weight in near[node].items():
                bonds[family[other]] += weight
            total[family[node]] -= strength[node]
            best = max(bonds, key=lambda f: (bonds[f] - strength[node] * total[f] / 2 / whole, f == family[node]))
            moved |= best != family[node]
            family[node] = best
            total[best] += strength[node]
    return family


def test_modularity_is_near_that_of_a_plain_search(spark, odd):
    layers = Layers(spark, odd)
    delivered = {str(row.id) for row in layers.raw.orders.collect() if row.status == "Delivered"}
    baskets = defaultdict(set)
    for row in layers.stg.order_items.collect():
        if row.order_id in delivered and row.product_id is not None and row.item_status not in (None, "Cancelled"):
            baskets[row.order_id].add(row.product_id)
    found = jobs.product_families(spark, odd).collect()
    family = {row.product_id: row.family_id for row in found}
    assert len(found) == len(family) and set(family) == set().union(*baskets.values())
    members = defaultdict(set)
    for product, name in family.items():
        members[name].add(product)
    assert all(min(products) == name for name, products in members.items())
    assert all(row.family_size == len(members[row.family_id]) for row in found)
    links = weights(baskets.values())
    assert modularity(links, family) >= 0.75 * modularity(links, plain_families(links))


def test_planted_families_are_found_despite_gift_wrapping(spark):
    draw = random.Random(14)
    # Made-up baskets: three products of one family of ten each, often with wrapping.
    baskets = []
    for _ in range(3000):
        group = draw.randrange(8)
        basket = {f"{group}-{draw.randrange(10)}" for _ in range(3)} | ({"wrapping"} if draw.random() < 0.4 else set())
        baskets.append((sorted(basket),))
    table = spark.createDataFrame([*baskets, (["alone"],)], "items array<string>")
    family = {row.product_id: (row.family_id, row.family_size) for row in product_families(table).collect()}
    assert family.pop("alone") == ("alone", 1)
    del family["wrapping"]
    assert len({(product[0], name) for product, (name, _) in family.items()}) == 8
    assert len({name for name, _ in family.values()}) == 8


def test_no_baskets(spark):
    assert product_families(spark.createDataFrame([], "items array<string>")).collect() == []
