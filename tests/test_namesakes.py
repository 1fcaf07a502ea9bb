"""Fuzzy product name matching, checked against a brute-force comparison. The names are synthetic."""

import re
import unicodedata
from itertools import combinations
from random import Random

from stocklens.operators.namesakes import candidate_pairs, duplicate_product_groups
from stocklens.schemas import PRODUCTS_SCHEMA
from tests.helpers import assert_rows_equal, make_df, make_product, collect_tuples


def find_duplicate_groups(spark, names: list[str | None]):
    rows = (make_product(f"P{i:05}", product_name=name) for i, name in enumerate(names))
    return duplicate_product_groups(make_df(spark, rows, PRODUCTS_SCHEMA)).orderBy(
        "product_id"
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    while a and a[:1] == b[:1]:
        a, b = a[1:], b[1:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(*rest, max_edits - 1)
        for rest in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def apply_random_edits(rng: Random, name: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "a", "é", "Z"])
            + name[pos + rng.randrange(2) :]
        )
    return name


def make_spellings_df(spark, names: list[str], dose_fn):
    rows = [(i, [str(dose_fn(i))], name) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, ["spelling", "doses", "name_key"])


def test_groups_match_brute_force_connected_components(spark):
    rng, names = Random(0), [None, "", " - "]
    for _ in range(150):
        stem = "".join(rng.choices("abcé", k=rng.choice([1, 2, 3, 5, 9, 14, 30, 120])))
        dose = rng.choice(["", " 5 mg", " 50 mg", " 5,0 mg"])
        names += [
            apply_random_edits(rng, stem, rng.randrange(4)) + dose for _ in range(3)
        ]
    normalized = (unicodedata.normalize("NFD", (name or "").lower()) for name in names)
    keys = ["".join(filter(str.isalnum, name)) or None for name in normalized]
    labels = list(range(len(names)))
    for i, j in combinations((i for i, key in enumerate(keys) if key), 2):
        same_doses = re.findall("[0-9]+", names[i]) == re.findall("[0-9]+", names[j])
        if same_doses and is_within_edit_distance(keys[i], keys[j], 2):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    expected = [
        (f"P{i:05}", keys[i], f"P{g:05}", labels.count(g)) for i, g in enumerate(labels)
    ]
    assert_rows_equal(find_duplicate_groups(spark, names), expected)


def test_names_within_two_edits_share_a_signature(spark):
    rng, names = Random(1), []
    for length in [*range(3, 60)] * 30 + [2100] * 10:
        name = "".join(rng.choices("bcdfghjklmnp", k=length))
        names += [name, apply_random_edits(rng, name, 2)]
    candidates = candidate_pairs(make_spellings_df(spark, names, lambda i: i // 2))
    assert_rows_equal(candidates, [(i + 1, i) for i in range(0, len(names), 2)])


def test_common_suffixes_do_not_inflate_candidate_pairs(spark):
    rng = Random(2)
    stems = ["".join(rng.choices("abcdefghijklmnop", k=11)) for _ in range(1200)]
    suffixes = ["500mgcomprime"] * 1000 + ["500mg" + "agarderausec" * 170] * 200
    assert (
        candidate_pairs(
            make_spellings_df(spark, [*map(str.__add__, stems, suffixes)], bool)
        ).count()
        < 20
    )


def test_groups_spelling_variants_and_duplicates_but_not_different_doses(spark):
    variants = [
        " Ébrilumène 5 mg ",
        "ÉBRILUMÈNE 5MG",
        "Ebrilumen 5 mg",
        "Ebrillumin 5 mg",
    ]
    singletons = ["Ébrilumène 50 mg", "Ébrilumène 5,0 mg", None, None, "😀"]
    actual = collect_tuples(
        find_duplicate_groups(spark, [*singletons, *variants * 5000]).select(
            "group_id", "group_size"
        )
    )
    assert actual == [(f"P{i:05}", 1) for i in range(5)] + [("P00005", 20_000)] * 20_000
