"""Check the operators that avoid all-pairs comparison against brute-force implementations."""

import re
from datetime import date, timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import col

from chartspark.functions.text import matches_pattern
from chartspark.operators.components import connected_components
from chartspark.operators.similar_names import link_similar_names
from chartspark.operators.text_match import find_containing
from chartspark.operators.timeline import with_nearest_events


def reference_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {frozenset(members) for members in components.values() if len(members) > 1}


def reference_edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def generate_random_texts(
    rng: Random, alphabet: str, lengths: range, count: int
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)]


def test_matches_pattern_agrees_with_regex_fullmatch(spark):
    rng = Random(7)
    texts = generate_random_texts(rng, "aaAb$\\\n", range(7), 60)
    patterns = generate_random_texts(rng, "aab%%%__$\\[.", range(7), 200)
    pairs_df = spark.createDataFrame(
        product(texts, patterns), "text string, pattern string"
    )
    result_df = pairs_df.select("*", matches_pattern(col("text"), col("pattern")))
    for text, pattern, is_match in result_df.collect():
        regex = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern)
        assert is_match == bool(re.fullmatch(regex, text, re.S | re.I)), (text, pattern)


def test_matches_pattern_avoids_catastrophic_backtracking(spark):
    cases = [
        ("x" * 39, "_%" * 40, False),
        ("x" * 80, "_%" * 40 + "y", False),
        ("a" * 50_000, "%a" * 30 + "b", False),
        ("a" * 50_000 + "b", "%a" * 30 + "b", True),
        ("a name", "a_%" * 20_000, False),
    ]
    cases_df = spark.createDataFrame(
        cases, "text string, pattern string, expected boolean"
    )
    is_match = matches_pattern(col("text"), col("pattern"))
    assert cases_df.where(is_match == col("expected")).count() == len(cases)


@pytest.mark.parametrize("wildcards", [True, False])
def test_pattern_search_finds_every_match(spark, wildcards):
    rng = Random(1)
    texts = generate_random_texts(rng, "aaaabbbb \\.%é😀\n", range(25), 150)
    patterns = generate_random_texts(rng, "aaabbb%_\\.😀", range(1, 11), 150)
    patterns += ["%", "_" * 20, *(text[2:14] for text in texts[:30])]

    def contains(text: str, pattern: str) -> bool:
        wildcard_map = {"%": ".*", "_": "."} if wildcards else {}
        return bool(
            re.search(
                "".join(wildcard_map.get(c, re.escape(c)) for c in pattern), text, re.S
            )
        )

    matches_df = find_containing(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        spark.createDataFrame(
            [(pattern,) for pattern in [*patterns, None]], "pattern string"
        ),
        wildcards=wildcards,
    )
    expected = {pair for pair in product(texts, patterns) if contains(*pair)}
    assert sorted(matches_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "crowded_above", [0, 1, 500], ids=["deletions", "mixed", "comparisons"]
)
def test_similar_name_clusters_match_brute_force_for_each_strategy(
    spark, crowded_above
):
    rng = Random(2)
    names = set()
    for block, name in enumerate(generate_random_texts(rng, "abé ", range(5, 13), 400)):
        for _ in range(3):
            names.add((block, name))
            for _ in range(rng.randint(1, 4)):
                pos = rng.randrange(len(name) + 1)
                name = (
                    name[:pos]
                    + rng.choice(["", "a", "😀"])
                    + name[pos + rng.randint(0, 1) :]
                )
    rows = [
        (node, *record)
        for node, record in enumerate(sorted(names))
        if len(record[1]) >= 5
    ]
    expected = [
        (a, b)
        for (a, block, name), (b, other_block, other_name) in combinations(rows, 2)
        if block == other_block and reference_edit_distance(name, other_name) <= 2
    ]
    names_df = spark.createDataFrame(rows, "node long, block long, name string")
    assert reference_connected_components(
        link_similar_names(names_df, crowded_above).collect()
    ) == reference_connected_components(expected)


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = Random(3)
    edges = [
        *((n + 1, n) for n in range(300)),
        *((2**62 + 1, 1_000 + n) for n in range(300)),
        *(
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(200)
        ),
        *[(-1, -2), (-2, -1), (-3, -3)] * 2,
    ]
    edges_df = spark.createDataFrame([*edges, (-4, None)], "a long, b long")
    labels = connected_components(edges_df, edges_per_task).collect()
    members = {}
    for node, component in labels:
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("forward", [True, False])
def test_nearest_events_match_brute_force(spark, forward):
    rng = Random(4)

    def generate_rows(count: int) -> list[tuple]:
        days = [None, *(date(2026, 1, 1) + timedelta(n) for n in range(12))]
        keys = [rng.choice([None, 1, 1, 1, 2, n]) for n in range(count)]
        return [(key, rng.choice(days), n) for n, key in enumerate(keys)]

    rows = generate_rows(150)
    events = generate_rows(60)
    actual = with_nearest_events(
        spark.createDataFrame(rows, "key long, day date, row long"),
        spark.createDataFrame(events, "key long, happened date, id long"),
        "key",
        "day",
        forward=forward,
    ).collect()
    assert len(actual) == len(rows)
    for key, day, _, *nearest in actual:
        key_events = [
            (event_day, n)
            for event_key, event_day, n in events
            if None not in (key, day, event_day) and event_key == key
        ]
        candidates = [
            event
            for event in key_events
            if (event[0] >= day if forward else event[0] <= day)
        ]
        assert nearest == [*sorted(candidates, reverse=not forward), None, None][:2]
