"""Tests for graph jobs using Python reference implementations and graphs with known results."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_rows_equal,
    reference_parse_date,
    collect_records,
    collect_rows,
    read_table_rows,
)
from tillstream.operators.page_rank import page_rank
from tillstream.operators.reachability import earliest_arrivals
from tillstream.plans.network import money_flow
from tillstream.plans.network.households import household_groups


def make_transfer(payer, payee, date="010101"):
    return {
        "account_id": payer,
        "account": str(payee),
        "bank": "OWN",
        "type": "debit",
        "amount": 1,
        "date": date,
    }


def read_transfers(data_dir):
    for row in read_table_rows(data_dir, "trans_history"):
        is_internal = (
            row["type"] == "debit" and row["bank"] == "OWN" and (row["amount"] or 0) > 0
        )
        if is_internal and re.fullmatch(r" *[+-]?\d{1,18} *", row["account"] or ""):
            if row["account_id"] not in (None, int(row["account"])):
                yield row["account_id"], int(row["account"]), float(row["amount"])


def test_long_chain_of_shared_accounts_forms_one_household(spark, make_bank):
    client_ids = random.Random(4).sample(range(10, 100_000), 600)
    edges = [
        (client_id, account_id)
        for account_id, pair in enumerate(itertools.pairwise(client_ids))
        for client_id in pair
    ]
    data_dir = make_bank(
        bank_clients=[{"client_id": client_id} for client_id in [*client_ids, 1]],
        dispositions=[
            (disp_id, client_id, account_id, None)
            for disp_id, (client_id, account_id) in enumerate(edges)
        ],
    )
    expected = [(client_id, min(client_ids), 600, 599) for client_id in client_ids] + [
        (1, 1, 1, 0)
    ]
    assert_rows_equal(household_groups(spark, data_dir), expected)


def test_transfer_rank_matches_reference_page_rank(spark, odd_dir):
    out_weights = defaultdict(Counter)
    for payer, payee, amount in read_transfers(odd_dir):
        out_weights[payer][payee] += amount
    nodes = {*out_weights, *itertools.chain(*out_weights.values())}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for payer in nodes:
            payee_weights = out_weights[payer] or Counter(nodes)
            for payee, amount in payee_weights.items():
                next_scores[payee] += (
                    0.85 * scores[payer] * amount / payee_weights.total()
                )
        scores = next_scores
    expected = [
        (
            node,
            scores[node],
            sum(node in out_weights[payer] for payer in nodes),
            len(out_weights[node]),
        )
        for node in nodes
    ]
    assert_rows_equal(money_flow.transfer_rank(spark, odd_dir), expected)


def test_trace_funds_follows_long_paths_in_chronological_order(spark, make_bank):
    dates = ["010301"] * 150 + ["010302"] * 150
    history = [
        make_transfer(account_id, account_id + 1, date)
        for account_id, date in enumerate(dates)
    ]
    history += [
        make_transfer(300, 0, "010401"),
        make_transfer(200, 900, "010301"),
        make_transfer(0, 250, "010501"),
    ]
    loan = {"loan_id": 1, "account_id": 0, "date": "010301", "status": "B"}
    traced_df = money_flow.trace_funds(
        spark, make_bank(trans_history=history, loans=[loan])
    )
    assert_rows_equal(
        traced_df,
        [
            (account_id, reference_parse_date(date), account_id == 0)
            for account_id, date in enumerate(["010301", *dates])
        ],
    )


def test_earliest_arrivals_with_shortcut_edges_matches_reference(spark):
    rng = random.Random(5)
    edges = [
        (src, src + rng.randrange(-2, 4), src // 8 + rng.randrange(3))
        for src in [*range(60)] * 9
    ]
    expected_arrivals = {0: 0, 1: 0}
    for _, (src, dst, day) in itertools.product(range(70), edges):
        if expected_arrivals.get(src, 99) <= day < expected_arrivals.get(dst, 99):
            expected_arrivals[dst] = day
    assert len(expected_arrivals) > 30
    sources_df = spark.createDataFrame([(0, 0), (1, 0), (1, 3)], "node long, day long")
    arrivals_df = earliest_arrivals(
        sources_df,
        spark.createDataFrame(edges, "src long, dst long, day long"),
        plain_steps=0,
    )
    assert_rows_equal(arrivals_df, expected_arrivals.items())


def test_splitting_high_degree_node_preserves_page_rank(spark):
    edges_df = spark.range(1, 30).selectExpr(
        "if(id % 3 = 0, id - 1, 0) AS src", "id AS dst", "id AS weight"
    )
    assert_rows_equal(
        page_rank(edges_df, iterations=3, edges_per_task=5),
        page_rank(edges_df, iterations=3),
    )


def test_communities_are_detected_despite_shared_hub(spark, make_bank):
    cliques = [range(start, start + 6) for start in range(10, 90, 10)]
    history = [
        make_transfer(*pair)
        for clique in cliques
        for pair in itertools.combinations(clique, 2)
    ] * 2
    history += [make_transfer(member, 999) for clique in cliques for member in clique]
    community_rows = collect_records(
        money_flow.transfer_communities(spark, make_bank(trans_history=history))
    )
    member_rows = [row for row in community_rows if row["account_id"] != 999]
    assert {row["account_id"]: row["community_id"] for row in member_rows} == {
        member: clique[0] for clique in cliques for member in clique
    }
    assert all(
        row["transfer_count"] == 11 and row["internal_share"] >= 10 / 11
        for row in member_rows
    )


def test_sample_communities_have_high_modularity(spark, sample_dir):
    community_by_account = dict(
        collect_rows(
            money_flow.transfer_communities(spark, sample_dir),
            "account_id",
            "community_id",
        )
    )
    edges = [
        (community_by_account[payer], community_by_account[payee])
        for payer, payee, _ in read_transfers(sample_dir)
    ]
    expected_internal_share = sum(
        (degree / 2 / len(edges)) ** 2
        for degree in Counter(itertools.chain(*edges)).values()
    )
    assert (
        sum(src == dst for src, dst in edges) / len(edges) - expected_internal_share
        > 0.7
    )


@pytest.mark.parametrize(
    "job", [money_flow.transfer_rank, money_flow.transfer_communities]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
