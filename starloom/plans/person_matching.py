"""Find accounts that belong to one person, although names are mistyped or swapped and details are missing.

Two accounts are one person's if two of e-mail, phone and address agree and so do the names' initials, or if e-mail and full names agree.
The order of the names does not count, nor do case and outer blanks.  Each of these rules is a key, so accounts that meet a rule
meet at its value: no pairs of accounts are compared, and a value that many share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize


def _plain(column: str) -> Column:
    """The value in lower case without outer blanks; null if nothing is left."""
    value = F.lower(F.trim(column))
    return F.when(value != "", value)


def match_keys() -> Column:
    """The values by which an account meets others of the same person."""
    first, last = _plain("first_name"), _plain("last_name")
    email, phone, address = _plain("email"), _plain("phone"), F.concat_ws(", ", _plain("address"), _plain("postal_code"))
    address = F.when(_plain("address").isNotNull(), address)
    initials = F.array_join(F.array_sort(F.array(F.substring(first, 1, 1), F.substring(last, 1, 1))), "")
    names = F.array_join(F.array_sort(F.array(first, last)), "\n")
    rules = {"phone, address": (phone, address, initials), "email, address": (email, address, initials),
             "email, phone": (email, phone, initials), "email, names": (email, names)}
    values = [F.when(F.forall(F.array(*parts), lambda p: p.isNotNull()), F.concat_ws("\n", F.lit(rule), *parts)) for rule, parts in rules.items()]
    return F.filter(F.array(*values), lambda v: v.isNotNull())


def match_persons(accounts: DataFrame) -> DataFrame:
    """``account_id`` with ``person_id``, the greatest account id among the accounts of one person.

    ``accounts`` has ``account_id``, ``first_name``, ``last_name``, ``email``, ``address``, ``postal_code`` and ``phone``.  Accounts linked by others count as
    one person.
    """
    links = materialize(accounts.select("account_id", F.explode(match_keys()).alias("key")))
    persons = materialize(accounts.select("account_id", F.col("account_id").alias("person_id")).distinct())
    while True:
        # The greatest id goes to all accounts that share a key, and on from there until nothing changes.
        greatest = links.join(persons, "account_id").groupBy("key").agg(F.max("person_id").alias("person_id"))
        reached = links.join(greatest, "key").groupBy("account_id").agg(F.max("person_id").alias("greater"))
        moved = materialize(persons.join(reached, "account_id", "left").select(
            "account_id", F.greatest("person_id", "greater").alias("person_id"), (F.col("greater") > F.col("person_id")).alias("changed")))
        persons = moved.select("account_id", "person_id")
        if moved.where("changed").isEmpty():
            return persons
