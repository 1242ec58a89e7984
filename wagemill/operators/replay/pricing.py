"""Compute pay for payroll requests using the job title, contract and rules in effect at each request."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wagemill.functions.money import RATE_SUM_TYPE
from wagemill.functions.values import cast_to_field
from wagemill.operators.gross_to_net import (
    GROSS,
    with_pay_figures,
    with_requested_pay_items,
)
from wagemill.operators.pay_rules import with_statutory_rate, with_tax_slab
from wagemill.operators.requests import BEFORE_FEED_SEQ, filter_pending
from wagemill.operators.salaries import CONTRACT_SALARY, CONTRACT_TERMS
from wagemill.relational.keyed import summarize, union_all
from wagemill.relational.ordered import RunningAggregate, with_running_aggregates
from wagemill.relational.timeline import as_of
from wagemill.schema import (
    CONTRACTS,
    DEFINITIONS,
    PAY_COLUMNS,
    PERIOD,
    RATES,
    SLABS,
    Tables,
)
from wagemill.sources.scratch import materialize


class SalaryHistory(NamedTuple):
    """Contract lifetimes, accepted job changes (``moves``) and accepted salary changes (``raises``)."""

    contracts: DataFrame
    moves: DataFrame
    raises: DataFrame


def _with_base_salary_as_of(
    runs: DataFrame, histories: Tables, salaries: SalaryHistory, max_group_size: int
) -> DataFrame:
    job_change_expr = "struct(request_seq, job_title_id) AS move"
    job_changes = salaries.moves.selectExpr(
        "employee_id", "request_seq", job_change_expr
    )
    title_id_expr = "if(move.request_seq > employer.since, move.job_title_id, employer.fk_job_title_id)"
    titles = histories[DEFINITIONS.name].filter("kind = 'job_title'")
    titles = titles.selectExpr("definition_id AS title_id", "since", "min_base_salary")
    return (
        as_of(runs, job_changes, largest_group=max_group_size)
        .selectExpr("*", f"{title_id_expr} AS title_id")
        .join(titles, "title_id", "left")
        .selectExpr(
            *runs.columns,
            "if(since < request_seq, min_base_salary, NULL) AS base_salary",
        )
    )


def _with_contract_as_of(
    runs: DataFrame, salaries: SalaryHistory, max_group_size: int
) -> DataFrame:
    # An employee's contracts all end at once, so the greatest `until` identifies the current ones.
    sort_fields = "until, ~contract_id AS seniority"
    contract_fields = f"contract_id, since, fk_company_id, {', '.join(CONTRACT_TERMS)}"
    contracts = summarize(
        salaries.contracts.filter("is_active = 1"),
        ["fk_employee_id AS employee_id", "since AS request_seq"],
        f"max(struct({sort_fields}, {contract_fields})) AS contract",
    )
    rounded_terms = [
        f"{cast_to_field(term, CONTRACTS.field(term))} AS {term}"
        for term in CONTRACT_TERMS
    ]
    new_terms = f"struct(request_seq, {', '.join(rounded_terms)}) AS raise"
    salary_changes = salaries.raises.selectExpr(
        "employee_id", "company_id AS payer", "request_seq", new_terms
    )

    with_contract = as_of(runs, contracts, largest_group=max_group_size)
    with_contract = with_contract.selectExpr("*", "contract.fk_company_id AS payer")
    has_salary_change = "raise.request_seq > contract.since"
    return as_of(
        with_contract, salary_changes, largest_group=max_group_size
    ).selectExpr(
        *runs.columns,
        "if(contract.until > request_seq, contract.contract_id, NULL) AS contract_id",
        *(
            f"if({has_salary_change}, raise.{term}, contract.{term}) AS {term}"
            for term in CONTRACT_TERMS
        ),
    )


def _rule_set_key_expr(level: str, position: str) -> str:
    return f"struct(fk_company_id AS company, {level} AS level, {position} AS place)"


def _assign_rule_sets(runs: DataFrame, histories: Tables) -> DataFrame:
    """Group rules into sets (the ``book`` column) and map each run to the sets of rules preceding it.

    Stored rules form one set per company, plus one for global rules. Added rules are numbered
    in request order and assigned to every dyadic range (aligned block of size 1, 2, 4, ...) that
    contains their number. As in a Fenwick tree, the first n rules are covered by one range per
    set bit of n, so a run reads only O(log n) rule sets.
    """
    rules = union_all([histories[SLABS.name], histories[RATES.name]])
    stored = rules.filter(f"since = {BEFORE_FEED_SEQ}")
    added = rules.filter(f"since > {BEFORE_FEED_SEQ}")
    rule_scopes = "explode(array(company_id, NULL)) AS fk_company_id"
    probes = runs.selectExpr(
        "request_seq AS since", "true AS is_run", "gross", *PERIOD, rule_scopes
    )
    prior_rule_count = {"n": RunningAggregate("sum", "int(is_run IS NULL)")}
    numbered = with_running_aggregates(
        union_all([probes, added]), ["fk_company_id"], ["since"], prior_rule_count
    )

    levels = f"sequence(0, {added.count().bit_length()})"
    stored_set = _rule_set_key_expr("-1", "0L")
    containing_sets = f"transform({levels}, k -> {_rule_set_key_expr('k', 'shiftright(coalesce(n, 0), k)')})"
    one_bits = f"filter({levels}, k -> bit_get(n, k) = 1)"
    preceding_sets = (
        f"transform({one_bits}, k -> {_rule_set_key_expr('k', 'shiftright(n, k) - 1')})"
    )
    rule_sets = (
        f"if(is_run, array_append({preceding_sets}, {stored_set}), {containing_sets})"
    )
    assignments = [
        numbered.selectExpr("*", f"explode({rule_sets}) AS book"),
        stored.selectExpr("*", f"{stored_set} AS book"),
    ]
    return materialize(union_all(assignments).drop("fk_company_id"))


def _lookup_rates_as_of(runs: DataFrame, histories: Tables) -> DataFrame:
    """Return each run's ``tax_rate`` and ``statutory_rate``, using the rule set key as the company id."""
    assignments = _assign_rule_sets(runs, histories)
    rules = assignments.withColumnRenamed("book", "fk_company_id")
    probes = assignments.filter("is_run").selectExpr(
        "since", "gross", *PERIOD, "book AS company_id"
    )
    probes = with_statutory_rate(probes, rules.filter("param_id IS NOT NULL"))
    probes = with_tax_slab(probes, rules.filter("slab_id IS NOT NULL"), "gross")
    slab_expr = "if(slab_id IS NULL, NULL, struct(company_id.company IS NULL, slab_id, tax_rate))"
    return summarize(
        probes,
        ["since AS request_seq"],
        f"min({slab_expr}).tax_rate AS tax_rate",
        f"CAST(sum(statutory_rate) AS {RATE_SUM_TYPE}) AS statutory_rate",
    )


def compute_pay_as_of(
    runs: DataFrame, histories: Tables, salaries: SalaryHistory, max_group_size: int
) -> DataFrame:
    """Add the pay columns to payroll requests, which must carry the employee's lifetime as ``employer``.

    ``histories`` holds the table histories of definitions and rules.
    """
    df = _with_base_salary_as_of(
        with_requested_pay_items(runs), histories, salaries, max_group_size
    )
    df = _with_contract_as_of(df, salaries, max_group_size).selectExpr(
        "*", CONTRACT_SALARY
    )
    df = materialize(df.selectExpr("*", GROSS))
    rates = _lookup_rates_as_of(filter_pending(df), histories)
    return with_pay_figures(df.join(rates, "request_seq", "left")).selectExpr(
        *runs.columns, *PAY_COLUMNS
    )
