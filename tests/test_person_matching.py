"""Accounts of one person, on records made up for the test."""

from __future__ import annotations

from starloom.plans.person_matching import match_persons

SCHEMA = "account_id long, first_name string, last_name string, email string, address string, postal_code string, phone string"


def persons(spark, *rows):
    return {r.account_id: r.person_id for r in match_persons(spark.createDataFrame(list(rows), SCHEMA)).collect()}


def test_one_person_despite_damage(spark):
    found = persons(
        spark,
        (1, " Ana", "Lindt", "ana@x.org", "1 Main St", "00501", "555 1"),
        (2, "ANA", "LNDT", None, "1 MAIN ST", "00501", "555 1"),
        (3, "A", "Lindt", "ANA@X.ORG ", "1 Main St", "00501", None),
        (4, "Ana", "Lindt", "ana@x.org", None, None, None),
        (5, "Lindt", "Ana", None, "1 Main St", "00501", "555 1"),
        (6, "Lindt", "Ana", "ana@x.org", "9 New Rd", None, "777 7"))
    assert found == dict.fromkeys(range(1, 7), 6)


def test_others_stay_apart(spark):
    """A family at one address with one phone, people of one name, and accounts without any details."""
    found = persons(
        spark,
        (1, "Ana", "Lindt", None, "1 Main St", "00501", "555 1"),
        (2, "Bo", "Lindt", None, "1 Main St", "00501", "555 1"),
        (3, "Ana", "Lindt", "other@x.org", "5 Side St", "", "555 9"),
        (4, None, None, None, None, None, None), (5, None, None, None, None, None, None),
        (6, "", " ", "", " ", "", ""), (7, "", "", "", "", "", ""))
    assert found == {i: i for i in range(1, 8)}


def test_links_reach_through_others(spark):
    """Each account shares an e-mail with the one before it or a phone with the one after it, at one address."""
    rows = [(i, "Ana", "Lindt", f"{i // 2}@x.org", "1 Main St", None, f"555 {(i + 1) // 2}") for i in range(20)]
    assert set(persons(spark, *rows).values()) == {19}


def test_no_accounts(spark):
    assert persons(spark) == {}
