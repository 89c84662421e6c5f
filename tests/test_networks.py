"""Compare network analyses that are hard to express in SQL with brute-force reference implementations."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tallyhouse.networks import identities, queries
from tallyhouse.statements import load_sql
from tests.support import (
    to_multiset,
    collect_dicts,
    find_components,
    rows,
    run_sql,
    read_stored_rows,
    table,
)

CONTRIBUTIONS_SQL = f"({load_sql('tallyhouse.sources', 'contribution_rows')})"
NAMES_SQL = f"({load_sql('tallyhouse.networks', 'filer_names')})"
TRANSFERS_SQL = f"({load_sql('tallyhouse.networks', 'committee_transfers')})"
FILER_DONOR_EDGES_SQL = f"SELECT DISTINCT filerid, (donor, zip)::VARCHAR FROM {CONTRIBUTIONS_SQL} WHERE is_cash AND donor IS NOT NULL"


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def reference_donor_groups(contributions: list[dict]) -> list[tuple]:
    donors = {}
    ids_by_blocking_key = defaultdict(list)
    for row in contributions:
        name = " ".join(
            sorted(
                word
                for word in re.split("[ ,.]", (row["contributor"] or "").upper())
                if len(word) > 1
            )
        )
        if name and row["section"] in ("IB", "ID"):
            street = (row["address1"] or "").strip(" ").upper()
            donors[row["row_id"]] = name, street, (row["zipcode"] or "")[:5]
            ids_by_blocking_key[name].append(row["row_id"])
            ids_by_blocking_key[street].append(row["row_id"])

    def is_match(left: tuple, right: tuple) -> bool:
        address_matches = [
            bool(a) and a == b for a, b in zip(left[1:], right[1:], strict=True)
        ]
        return (left[0] == right[0] and any(address_matches)) or (
            all(address_matches) and one_edit_apart(left[0], right[0])
        )

    candidate_pairs = (
        pair
        for row_ids in ids_by_blocking_key.values()
        for pair in itertools.combinations(row_ids, 2)
    )
    groups = find_components(
        (pair for pair in candidate_pairs if is_match(*map(donors.get, pair))), donors
    )
    sizes = Counter(groups.values())
    return [(row_id, group, sizes[group]) for row_id, group in groups.items()]


def test_resolve_donors_matches_reference_on_sample_archive(spark, archive):
    assert rows(queries.resolve_donors(spark, archive)) == to_multiset(
        reference_donor_groups(read_stored_rows(archive, "contrib"))
    )


def test_resolve_donors_links_single_edit_typos_and_transitive_matches(spark):
    # Synthetic donors.
    donors = [
        ("Ann Lee", "1 Elm", "11111"),
        ("LEE, Ann B.", "2 Oak", "11111-2222"),
        ("Ann Lee", " 2 oak", "33333"),
        ("Anna Lee", "2 Oak", "33333"),
        ("Anna Léé", "2 Oak", "33333"),
        ("Ann Ele", "1 Elm", "11111"),
        ("Ann Lea", "1 Elm", "99999"),
        ("Ann Lee", None, ""),
        ("Ann Lee", None, ""),
        ("Bob Ray", "", "11111"),
        ("Bob Ray", "", "11111"),
        ("A. B.", "1 Elm", "11111"),
        (None, "1 Elm", "11111"),
    ]
    contrib_df = table(
        spark,
        "contrib",
        "contributor address1 zipcode section",
        *((*donor, "IB") for donor in donors),
    )
    resolved = rows(identities.resolve_donors(contrib_df))
    assert resolved == to_multiset(reference_donor_groups(collect_dicts(contrib_df)))
    assert {(4, 1, 4), (9, 9, 1), (11, 10, 2)} <= set(resolved)


def test_similar_payee_names_matches_brute_force(spark, archive):
    names = {
        (row["expname"] or "").strip(" ").upper()
        for row in read_stored_rows(archive, "expense")
    }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in sorted(names)
        if len(name) > 2
    }
    pairs = (
        (a, b, len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b))
        for (a, trigrams_a), (b, trigrams_b) in itertools.combinations(
            trigrams.items(), 2
        )
    )
    assert rows(queries.similar_payee_names(spark, archive)) == to_multiset(
        pair for pair in pairs if pair[2] >= 0.75
    )


def test_transfer_influence_matches_twenty_pagerank_iterations(spark, archive):
    _, edges = run_sql(
        archive,
        f"SELECT giver, recipient, sum(amount)::DOUBLE FROM {TRANSFERS_SQL} GROUP BY ALL",
    )
    filers = {filer for edge in edges for filer in edge[:2]}
    out_weights = {
        filer: sum(amount for giver, _, amount in edges if giver == filer)
        for filer in filers
    }
    scores = dict.fromkeys(filers, 1 / len(filers))
    for _ in range(20):
        incoming_rank = dict.fromkeys(
            filers,
            sum(scores[filer] for filer in filers if not out_weights[filer])
            / len(filers),
        )
        for giver, recipient, amount in edges:
            incoming_rank[recipient] += scores[giver] * amount / out_weights[giver]
        scores = {
            filer: 0.15 / len(filers) + 0.85 * incoming_rank[filer] for filer in filers
        }
    result = queries.transfer_influence(spark, archive).collect()
    assert {row.filerid: row.score for row in result} == pytest.approx(
        scores, abs=1e-12
    )
    in_degrees = Counter(edge[1] for edge in edges)
    out_degrees = Counter(edge[0] for edge in edges)
    assert all(
        (row.givers, row.recipients)
        == (in_degrees[row.filerid], out_degrees[row.filerid])
        for row in result
    )


def test_outside_money_is_traced_through_ten_hops(spark, archive):
    _, contributions = run_sql(
        archive,
        f"""SELECT filerid, named, upper(trim(state)) NOT IN ('', 'XH'), amount::DOUBLE FROM {CONTRIBUTIONS_SQL}
            LEFT JOIN {NAMES_SQL} ON name = donor AND named <> filerid AND section IN ('IA', 'IC')
            WHERE is_cash AND amount > 0""",
    )
    raised = Counter()
    shares_by_iteration = [Counter()]
    for filer, *_, amount in contributions:
        raised[filer] += amount
    for _ in range(10):
        shares = Counter()
        for filer, giver, is_out_of_state, amount in contributions:
            shares[filer] += (
                amount
                * (shares_by_iteration[-1][giver] if giver else bool(is_out_of_state))
                / raised[filer]
            )
        shares_by_iteration.append(shares)
    result = queries.trace_outside_money(spark, archive).collect()
    assert {row.filerid: float(row.raised) for row in result} == pytest.approx(
        dict(raised)
    )
    assert {row.filerid: row.direct_share for row in result} == pytest.approx(
        dict(shares_by_iteration[1]), abs=1e-12
    )
    assert {row.filerid: row.traced_share for row in result} == pytest.approx(
        dict(shares_by_iteration[10]), abs=1e-12
    )
    assert all(row.direct_share <= row.traced_share <= 1 for row in result)


def test_partisan_lean_matches_ten_label_propagation_iterations(spark, archive):
    parties = {
        row["filerid"]: row["party"]
        for row in sorted(
            read_stored_rows(archive, "filer"), key=lambda row: row["row_id"]
        )
    }
    anchors = {
        filer: float(party == "SLT")
        for filer, party in parties.items()
        if party in ("AMB", "SLT")
    }
    donors_by_filer = defaultdict(list)
    filers_by_donor = defaultdict(list)
    for filer, donor in run_sql(archive, FILER_DONOR_EDGES_SQL)[1]:
        donors_by_filer[filer].append(donor)
        filers_by_donor[donor].append(filer)
    filer_leans = {filer: anchors.get(filer, 0.5) for filer in donors_by_filer}
    for _ in range(10):
        donor_leans = {
            donor: fmean(map(filer_leans.get, filers))
            for donor, filers in filers_by_donor.items()
        }
        filer_leans = {
            filer: anchors.get(filer, fmean(map(donor_leans.get, donors)))
            for filer, donors in donors_by_filer.items()
        }
    result = queries.partisan_lean(spark, archive).collect()
    assert {row.filerid: row.lean for row in result} == pytest.approx(
        filer_leans, abs=1e-12
    )
    assert all(
        (row.donors, row.anchored)
        == (len(donors_by_filer[row.filerid]), row.filerid in anchors)
        for row in result
    )


def test_filer_communities_exceed_modularity_threshold_on_donor_and_transfer_graphs(
    spark, archive
):
    result = queries.filer_communities(spark, archive).collect()
    bloc_by_filer = {row.filerid: row.bloc_id for row in result}
    assert len(bloc_by_filer) == len(result) and {
        row["filerid"] for row in read_stored_rows(archive, "filer")
    } - {None} <= set(bloc_by_filer)
    assert all(
        row.bloc_size == Counter(bloc_by_filer.values())[row.bloc_id]
        and row.bloc_id <= row.filerid
        for row in result
    )

    def compute_modularity(edges: list[tuple]) -> float:
        degree_sums = Counter(bloc_by_filer[filer] for edge in edges for filer in edge)
        return fmean(bloc_by_filer[a] == bloc_by_filer[b] for a, b in edges) - sum(
            (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
        )

    shared_donor_sql = f"SELECT a, b FROM ({FILER_DONOR_EDGES_SQL}) one(a, donor) JOIN ({FILER_DONOR_EDGES_SQL}) two(b, donor) USING (donor) WHERE a < b"
    assert compute_modularity(run_sql(archive, shared_donor_sql)[1]) > 0.15
    assert (
        compute_modularity(
            run_sql(archive, f"SELECT giver, recipient FROM {TRANSFERS_SQL}")[1]
        )
        > 0.15
    )
