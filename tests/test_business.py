"""Businesses with several ids, and better matches of places, against plain restatements."""

import datetime as dt
from itertools import product

import pytest
from placetier.operators.directory import tiered_directory
from placetier.operators.lookups import search_hit_candidates
from placetier.sources import tables

D = "2024-01-02"


def overlap(a, b):
    a, b = set((a or "").lower().split()), set((b or "").lower().split())
    return len(a & b) / len(a | b) if a | b else 0.0


def plain_wrong_hits(ratings, names, hits):
    links = {}
    for provider_id, place in ratings:
        if provider_id is not None and place is not None:
            links[place, provider_id] = links.get((place, provider_id), 0) + 1
    score = {
        (g, p): max((overlap(a, b) for a, b in product([n for h, n in hits if h == g], [n for i, n in names if i == p])), default=0.0) for g, p in links
    }
    found = set()
    for (g, p), rows in links.items():
        best = min((-score[h, q], q) for h, q in links if h == g)
        if score[g, p] < -best[0]:
            found.add((g, p, rows, round(score[g, p], 9), best[1], round(-best[0], 9)))
    return found


def test_bodies_are_parsed_once_for_their_hits(spark, sf0001):
    plan = search_hit_candidates(tables.search_responses(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line.lstrip(" :+-") for line in plan.splitlines() if "parsejson" in line.lower()]
    assert parsing and not any(line.startswith("Filter") for line in parsing)
