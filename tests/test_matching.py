"""Test name matching and graph algorithms against brute force. All names are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import isqrt

import numpy as np
import pytest

from labledger.definitions import expand_sql
from labledger.matching import graph, persons, physicians, queries, spellings
from labledger.matching.edits import generate_candidate_pairs, explode_two_thirds_keys
from labledger.matching.page_rank import page_rank
from labledger.session import temporary_settings
from labledger.sources.tables import TableCatalog
from labledger.storage.scratch import materialize
from tests.awkward_tables import write_tables
from tests.helpers import (
    PHYSICIAN_SCHEMA,
    make_dump,
    edits,
    order,
    collect_rows,
    run_sql,
    shuffled_rows,
    table,
)


def loose(name):
    return " ".join(name.lower().split())


def add_typos(rng, name, n_slips, alphabet="abé😀"):
    for _ in range(n_slips):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the sets of members."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("links_per_task", [8, 1000])
def test_connected_components_of_long_chain_star_and_cycle(
    spark, at_scale, links_per_task
):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((100, n) for n in range(101, 160)),
        (200, 201),
        (201, 200),
        (7, 7),
    ]
    components_df = graph.connected_components(
        table(spark, edges, "left long, right long"), links_per_task
    )
    expected = [range(60), range(100, 160), [200, 201]]
    assert group_by_label(components_df.collect()) == set(map(frozenset, expected))


def test_name_clusters_match_brute_force(spark):
    rng = random.Random(2)
    base_names = ["a", "Ravi Rao", "ravi  rao", "Mira Sen", "x" * 300]
    names = {
        (rng.choice("HK"), add_typos(rng, rng.choice(base_names[:4]), 2))
        for _ in range(150)
    }
    names |= {("H", base_names[4]), ("H", base_names[4] + "y"), ("H", " ")}
    clusters = {name: {name} for name in names if loose(name[1])}
    for a, b in combinations(clusters, 2):
        if a[0] == b[0] and edits(loose(a[1]), loose(b[1])) <= 1:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (*name, min(c)[1], len(c)) for name, c in clusters.items() if len(c) > 1
    ]

    rows = [*names, *names, (None, "a"), ("H", None)]
    dump = make_dump(spark, *(order(facility_name=f, patient_name=p) for f, p in rows))
    assert collect_rows(spellings.patient_name_clusters(dump)) == Counter(expected)


@pytest.mark.parametrize("crowd", [16, 1])
def test_similar_names_match_brute_force_at_any_length(
    spark, at_scale, monkeypatch, crowd
):
    monkeypatch.setattr("labledger.matching.edits._CROWDED", crowd)
    rng = random.Random(3)
    base_names = [
        "".join(rng.choices("abcDE", k=n)) for n in (1, 4, 18, 62, 64, 65, 67, 130)
    ]
    dump_names, lookup_names = (
        [add_typos(rng, base, n) for base in base_names for n in (0, 1, 1, 2, 3)]
        for _ in range(2)
    )
    dump_names += [" ", f" {base_names[2].upper()}\xa0"]
    distances = {
        (a, b): edits(loose(a), loose(b))
        for a in set(dump_names) - set(lookup_names)
        for b in lookup_names
        if loose(a) and loose(b) and abs(len(loose(a)) - len(loose(b))) <= 2
    }
    dump = make_dump(
        spark, *(order(physician_name=name) for name in [None, *dump_names])
    )
    lookup_df = table(
        spark,
        [(name,) for name in [None, *lookup_names, *lookup_names]],
        "physician_name string",
    )
    actual = collect_rows(spellings.similar_physician_names(dump, lookup_df))
    assert actual == Counter((*pair, n) for pair, n in distances.items() if n <= 2)


def test_blocking_keeps_matches_and_limits_candidates_for_long_shared_prefix(spark):
    rng = random.Random(5)
    prefix = "department of clinical pathology and laboratory medicine, central hospital, dr "
    names = [prefix + "".join(rng.choices("abcdefghij", k=12)) for _ in range(2000)]
    input_dfs = (
        table(spark, [(form,) for form in forms], "form string")
        for forms in ([add_typos(rng, name, 2) for name in names], names)
    )
    candidates_df = generate_candidate_pairs(*input_dfs).selectExpr(
        "*", "levenshtein(left_form, right_form, 2)"
    )
    candidates = candidates_df.collect()
    assert {right for _, right, distance in candidates if distance >= 0} == set(names)
    assert len(candidates) < 200 * len(names)


def test_regions_propagate_over_any_number_of_hops(spark):
    chain = [(f"D{n}", f"H{n + offset}") for n in range(9) for offset in (0, 1)]
    edge_cases = [
        ("Self Referral", "H0"),
        ("Self Referral", "H4"),
        ("D0", None),
        ("alone", None),
    ]
    dump = make_dump(
        spark,
        *(order(physician_name=p, facility_name=f) for p, f in chain + edge_cases),
    )
    rows = [(1, "D0", None, None), (2, "D0", None, "West"), (3, "D0", None, "Central")]
    lookup_df = table(spark, [*rows, (4, "D8", None, "East")], PHYSICIAN_SCHEMA)
    assert set(collect_rows(physicians.propagate_regions(dump, lookup_df))) == {
        *((f"D{n}", "West", n) for n in (1, 2, 3)),
        *((f"D{n}", "East", 8 - n) for n in (4, 5, 6, 7)),
        ("alone", None, None),
    }


def exact_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    transition = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    n = len(nodes)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n)),
        )
    )


def test_page_rank_with_cycle_and_dangling_node(spark, at_scale):
    weights = {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1, ("c", "d"): 2}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        table(spark, edges, "source string, target string, weight long")
    )
    assert dict(scores_df.collect()) == pytest.approx(
        exact_page_rank(weights), abs=1e-9
    )


def test_referral_rank_matches_exact_page_rank(spark, data_root):
    data_dir = data_root / "sf0.001"
    visits = """
        SELECT DISTINCT patient_name, order_ts, physician_name FROM $timed_dump
        WHERE patient_name <> 'Anonymous Patient' AND physician_name <> 'Self Referral'
            AND order_ts NOTNULL"""
    visits = sorted(
        tuple(row.values()) for row in run_sql(expand_sql(visits), data_dir).to_pylist()
    )
    referrals = [
        (a[2], b[2]) for a, b in pairwise(visits) if a[0] == b[0] and a[2] != b[2]
    ]
    ranked = queries.physician_referral_rank(spark, str(data_dir)).collect()
    scores = {name: score for name, _, score in ranked}
    assert scores == pytest.approx(exact_page_rank(Counter(referrals)), abs=1e-9)
    assert {name: n for name, n, _ in ranked if n} == Counter(
        target for _, target in referrals
    )


@pytest.fixture(
    scope="module", params=[(4, 6), (5, 2), (6, 1)], ids=["few", "half", "all"]
)
def linked(spark, request):
    """Return linked visits for a population in which few, half or all people have common names.

    The order number prefix is the ground-truth person ID.
    """
    seed, common_name_interval = request.param
    rng = random.Random(seed)

    def random_name():
        return "".join(
            rng.choice("bdgklmnprstv") + rng.choice("aeiou") for _ in range(4)
        ).title()

    common_first, common_last = (
        [random_name() for _ in range(isqrt(216 // common_name_interval))]
        for _ in range(2)
    )
    orders = []
    for person in range(900):
        has_common_name = person % common_name_interval == 0
        parts = (
            map(rng.choice, [common_first, common_last])
            if has_common_name
            else [random_name(), random_name()]
        )
        name = " ".join(parts)
        primary_physician = rng.randrange(600)
        for visit in range(rng.randint(1, 5)):
            physician = primary_physician if rng.random() < 0.85 else rng.randrange(600)
            variants = [
                name.upper(),
                name.replace("e", "é"),
                add_typos(rng, name, 1, "aeh"),
            ]
            orders.append(
                order(
                    order_number=f"{person}-{visit}",
                    patient_name=rng.choice([name] * 15 + variants),
                    physician_name=rng.choice(
                        [f"D{physician}"] * 18 + [None, "Self Referral"]
                    ),
                    facility_name=f"H{physician // 3}",
                    order_created_raw=f"{rng.randint(1, 29)}-{1 + (person + visit) % 12}-2025",
                )
            )
    for n in range(600):
        name = rng.choice(["Anonymous Patient", "walk-in", None, " "])
        orders.append(
            order(
                order_number=f"x{n}-0", patient_name=name, facility_name=f"H{n % 200}"
            )
        )
    return persons.link_patient_records(
        make_dump(spark, *orders, *orders[:50])
    ).collect()


def test_record_linkage_outperforms_exact_name_matching(request, linked):
    def get_matched_pairs(key_func):
        named_rows = (row for row in linked if not row.order_number.startswith("x"))
        groups = group_by_label((row.order_number, key_func(row)) for row in named_rows)
        return {pair for group in groups for pair in combinations(sorted(group), 2)}

    true_pairs = get_matched_pairs(lambda row: row.order_number.split("-")[0])
    linked_pairs = get_matched_pairs(lambda row: row.person_id)
    name_pairs = get_matched_pairs(lambda row: row.patient_name)
    assert (
        len(linked_pairs & true_pairs) / len(linked_pairs)
        > 0.95
        > len(name_pairs & true_pairs) / len(name_pairs)
    )
    assert len(linked_pairs ^ true_pairs) < len(name_pairs ^ true_pairs)
    # A visit to a different physician cannot be linked when the patient has a common name.
    min_recall = {"few": 0.88, "half": 0.8, "all": 0.5}[request.node.callspec.id]
    assert len(linked_pairs & true_pairs) / len(true_pairs) > min_recall
    assert len(name_pairs & true_pairs) / len(true_pairs) < 0.88


def test_known_and_inferred_placeholder_names_are_not_linked(linked):
    assert len({row.order_number for row in linked}) == len(linked)
    for row in linked:
        assert row.is_placeholder == row.order_number.startswith("x")
        assert row.n_visits == 1 or not row.is_placeholder


def returning_patients(n_people, n_slips):
    """Generate two orders per patient on different days, with some shared, misspelt or null names."""
    rng, orders = random.Random(7), []
    for person in range(n_people):
        name = " ".join("".join(rng.choices("abcdefghijklm", k=n)) for n in (9, 12))
        name = "Mira Sen" if person % 20 == 0 else name
        for visit in range(2):
            variants = [add_typos(rng, name, n_slips, "xy"), None]
            orders.append(
                order(
                    order_number=f"{person}-{visit}",
                    patient_name=rng.choice([name] * 30 + variants),
                    physician_name=rng.choice([f"D{person % 70}"] * 9 + [None]),
                    facility_name=f"H{max(person % 70, 30)}",
                    order_created_raw=f"{1 + visit + person // 12 * 2 % 26}-{1 + person % 12}-2025",
                )
            )
    return orders


def test_names_without_typos_are_not_shuffled_once_per_character(spark, at_scale):
    orders = returning_patients(500, n_slips=0)
    with shuffled_rows(spark) as shuffle_counts:
        assert len(
            persons.link_patient_records(make_dump(spark, *orders)).collect()
        ) == len(orders)
    assert sum(shuffle_counts) < 20 * len(orders)
    assert max(shuffle_counts) < 6 * len(orders)


def test_skew_handling_does_not_change_linkage_results(spark, monkeypatch):
    dump = make_dump(spark, *returning_patients(150, n_slips=1))
    expected = collect_rows(persons.link_patient_records(dump))
    monkeypatch.setattr("labledger.operators.joins._HARMLESS_ROWS", 2)
    monkeypatch.setattr("labledger.operators.joins._PARTS_PER_TASK", 1000)
    assert collect_rows(persons.link_patient_records(dump)) == expected


def test_strings_one_edit_apart_share_a_blocking_key(spark):
    base_strings = ["abcdefghijk😀"[-n:] for n in range(1, 13)]
    pairs = [
        (base, base[:pos] + replacement + base[pos + 1 :])
        for base in base_strings
        for pos in range(len(base))
        for replacement in ("", "x")
    ]
    blocking_keys = defaultdict(set)
    forms_df = table(spark, [(form,) for pair in pairs for form in pair], "form string")
    for form, key in explode_two_thirds_keys(forms_df).collect():
        blocking_keys[form].add(key)
    assert all(blocking_keys[a] & blocking_keys[b] for a, b in pairs)


def test_person_ids_match_health_cards_better_than_exact_names(spark, data_root):
    tables = TableCatalog(spark, str(data_root / "sf0.1"))
    cards_df = (
        tables.read("card_scans")
        .select("order_number", "card_number")
        .dropna()
        .distinct()
    )
    linked_df = persons.link_patient_records(tables.read("clinic_orders")).where(
        "NOT is_placeholder"
    )
    visits = linked_df.join(cards_df, "order_number").toPandas()

    def count_pairs(*columns):
        sizes = visits.groupby(list(columns)).size()
        return (sizes * (sizes - 1)).sum()

    def precision_and_recall(label_col):
        return count_pairs(label_col, "card_number") / np.array(
            [count_pairs(label_col), count_pairs("card_number")]
        )

    assert (precision_and_recall("person_id") > 0.85).all()
    assert (precision_and_recall("patient_name") < 0.85).all()


def test_person_level_audits_merge_name_variants_but_not_placeholders(spark, tmp_path):
    unrelated_orders = [
        order(
            patient_name=f"F{n}{n} L{n}{n}",
            physician_name=f"D{n}",
            facility_name=f"H{n}",
        )
        for n in range(10, 60)
    ]
    visits = [
        order(patient_name="Mira Sen", accession_status="Accessioned", amount=1),
        order(patient_name="MIRA  SÉN", order_number="002", amount=2),
        *(
            order(patient_name="Anonymous Patient", order_number=n, amount=10)
            for n in "345"
        ),
    ]
    tables = {
        "order_dump": unrelated_orders + visits + visits,
        "cancelled_patients": [("Mira Sen",)],
    }
    write_tables(tmp_path, tables)
    summary = queries.person_revenue_summary(spark, str(tmp_path)).first()
    assert tuple(summary) == (1, 5032, 3, 2, 0, 5, 5027)


def test_visits_are_filtered_by_order_date_before_shuffle(spark):
    visits_df = spark.range(20_000).selectExpr(
        *(f"md5(string(id)) AS {name}" for name in persons.VISIT_KEY[:-1]),
        "date_add(DATE '2025-01-01', nullif(int(id % 200), 1)) AS order_date",
        "string(id) AS person_id",
    )
    linked_df = materialize(visits_df, "linked")
    orders_df = linked_df.where("int(person_id) % 200 < 2").withColumnRenamed(
        "person_id", "expected"
    )
    orders_df = orders_df.withColumnRenamed("order_date", "order_ts")
    broadcast_dates_only_conf = {"spark.sql.autoBroadcastJoinThreshold": "4000"}
    with temporary_settings(spark, broadcast_dates_only_conf), shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = persons.replace_patient_with_person_id(orders_df, linked_df).collect()
    assert len(actual) == 200 and all(
        row.patient_name == row.expected for row in actual
    )
    assert sum(shuffle_counts) < 2000
