"""Pairs of accounts on made-up people."""

import datetime as dt

from staffgrid.operators import people

SCHEMA = "users_id string, first_name string, last_name string, phone string, department string, manager_id string, hire_date date"


def test_same_person_is_found_and_namesakes_are_not(spark):
    day = dt.date(2020, 1, 1)
    crowd = [(f"u{i:03}", f"N{chr(97 + i % 26)}{i}", f"L{i}", f"55-{i}", f"D{i % 5}", f"m{i % 40}", day + dt.timedelta(i)) for i in range(300)]
    again = [(f"x{i:03}", f[:-1] + "q", name.upper() + " ", phone, d, m, None) for i, (_, f, name, phone, d, m, _) in enumerate(crowd[:30])]
    namesake = [("y1", crowd[40][1], crowd[40][2], "77-1", crowd[40][4], "m99", day), ("z1", None, None, None, None, None, None)]
    pairs, weights = people.duplicate_people(spark.createDataFrame(crowd + again + namesake, SCHEMA))
    assert {r[:2] for r in pairs.collect()} == {(f"u{i:03}", f"x{i:03}") for i in range(30)}
    w = {r.column: r for r in weights.collect()}
    assert w["phone"].agrees > w["department"].agrees > 0 > w["phone"].differs


def test_no_accounts_and_no_pairs(spark):
    for rows in ([], [("a", "Ann", "Lee", None, None, None, None), ("b", None, None, None, None, None, None)]):
        pairs, weights = people.duplicate_people(spark.createDataFrame(rows, SCHEMA))
        assert pairs.count() == 0 and weights.count() == 0
