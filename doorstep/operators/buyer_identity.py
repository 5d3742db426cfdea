"""Buyer accounts that belong to one person, because they share a phone number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.components import connected_components


def phone_digits(phone: Column | str) -> Column:
    """The digits that tell phones apart: of 11 digits, a leading 8 equals a leading 7; NULL without digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    national = F.length(digits).eqNullSafe(11) & digits.startswith("8")
    return F.when(digits != "", F.when(national, F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits))


def buyer_identities(accounts: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user: the person's smallest account, and the accounts, phones and orders that belong to the person.

    ``accounts`` has every ``user_id`` with every ``user_phone`` it ever had.  All
    accounts of a phone link to its smallest one instead of to each other, so a
    number that thousands share costs thousands of links, not millions.
    """
    used = accounts.select("user_id", phone_digits("user_phone").alias("phone")).where("phone is not null and user_id is not null").distinct()
    phones = used.groupBy("phone").agg(F.min("user_id").alias("first"))
    links = used.join(phones, "phone").where("first != user_id").select(F.col("first").alias("a"), F.col("user_id").alias("b"))
    persons = connected_components(links).select(F.col("node").alias("user_id"), F.col("label").alias("person_id"))

    def of_person(rows: DataFrame, user: str, value: Column, name: str) -> DataFrame:
        """Sums by person of a table that has one row for each user or phone."""
        named = rows.join(persons.withColumnRenamed("user_id", user), user, "left")
        return named.groupBy(F.coalesce("person_id", user).alias("person_id")).agg(F.sum(value).cast("long").alias(name))

    bought = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    known = users.select("user_id").join(persons, "user_id", "left").select("user_id", F.coalesce("person_id", "user_id").alias("person_id"))
    return (
        known.join(of_person(users.select("user_id"), "user_id", F.lit(1), "accounts"), "person_id")
        .join(of_person(phones, "first", F.lit(1), "phones"), "person_id", "left")
        .join(of_person(bought, "user_id", F.col("n"), "orders"), "person_id", "left")
        .select(
            "user_id",
            F.col("person_id").cast("int").alias("person_id"),
            "accounts",
            F.coalesce("phones", F.lit(0)).alias("phones"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
        )
    )
