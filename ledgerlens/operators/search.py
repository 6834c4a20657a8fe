"""Merchant search over spending descriptions.

A term is used trimmed and lower-cased, read as a Java regular expression and
matched anywhere in the lower-cased raw description. An empty term matches
every row; a null description never matches a non-empty term.

The batch form answers every logged search. Users repeat each other's searches, so each
different question -- a ledger, pattern and period -- is tried once on the ledger's rows
of the period, and its answer given to all searches that asked it.
Invalid patterns are found on the JVM before matching and reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import (is_plain, matches_lowered, matches_term, normalize_term, normalize_term_text,
                                       term_is_valid)
from ledgerlens.operators.rankings import TOP_K, accounts_by_group, first_rows, rank_by_total
from ledgerlens.operators.summary import MONEY
from ledgerlens.operators.views import filter_period, spending_rows


def search_transactions(ledger: DataFrame, term: str, regex: bool = True) -> DataFrame:
    """Spending rows whose description matches ``term`` (plain text with ``regex=False``)."""
    pattern = F.lit(normalize_term_text(term))
    rows = spending_rows(ledger).filter(matches_term(F.col("description"), pattern, regex))
    return rows.select("upload_id", "line_no", "ledger_id", "txn_date", "account",
                       "description", "value")


def _rank_accounts(matches: DataFrame, keys: list[str]) -> DataFrame:
    """First matching row per account, and the accounts numbered in that order."""
    firsts = first_rows(matches.filter(F.col("account").isNotNull()), [*keys, "account"])
    w = Window.partitionBy(*keys).orderBy("first")
    return firsts.withColumn("first_seen_rank", F.row_number().over(w).cast("int"))


def search_accounts(ledger: DataFrame, term: str, year: int | None = None, month: int = 0,
                    regex: bool = True) -> DataFrame:
    """Accounts with a matching transaction -- over all time, or in one year or
    month -- under every spending group in which the name occurs in the
    ledger over all time."""
    matches = search_transactions(ledger, term, regex)
    if year is not None:
        matches = filter_period(matches, year, month)
    ranked = _rank_accounts(matches, ["ledger_id"])
    return (ranked.join(accounts_by_group(ledger), ["ledger_id", "account"])
            .select("ledger_id", "spend_group", "account", "first_seen_rank"))


ALL_TIME = -1
QUESTION = ["ledger_id", "pattern", "asked_year", "asked_month"]
#: A ledger's month is split into a part for so many rows.
ROWS = 10_000


def prepared_searches(searches: DataFrame) -> DataFrame:
    """Logged searches with the normalised term and whether it is a valid pattern.

    ``asked_year`` is ALL_TIME for searches without a year, ``asked_month`` 0 for a whole year.
    """
    return (searches.select("search_id", "ledger_id", normalize_term(F.col("term")).alias("pattern"),
                            F.coalesce("year", F.lit(ALL_TIME)).alias("asked_year"),
                            F.when(F.col("year").isNull(), 0).otherwise(F.coalesce("month", F.lit(0))).alias("asked_month"))
            .withColumn("invalid_term", ~term_is_valid(F.col("pattern"))))


def search_matches(ledger: DataFrame, searches: DataFrame) -> DataFrame:
    """Matching spending rows of each different question.

    ``searches`` comes from ``prepared_searches``; invalid terms are skipped. Questions go
    to the months of their ledger that they ask about, and large months are split, so a
    ledger with a large share of all rows is no single task. The list of large months is
    sent to all tasks: it has less than one row for every ROWS rows. The merge join goes through a month's rows for one pattern
    before the next, so a pattern is compiled once for each month; a broadcast of the
    questions would compile it for every row. Patterns without special characters are
    looked up as text.
    """
    rows = (spending_rows(ledger).withColumn("row_month", F.trunc("txn_date", "month"))
            .select("ledger_id", "row_month", "upload_id", "line_no", "txn_date", "account", "value", F.lower("description").alias("lowered")))
    questions = searches.filter(~F.col("invalid_term")).select(*QUESTION).distinct()
    year, month = F.year("row_month"), F.month("row_month")
    asked = (F.col("asked_year") == ALL_TIME) | ((F.col("asked_year") == year) & F.col("asked_month").isin(0, month))
    months = rows.groupBy("ledger_id", "row_month").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"))
    tried = (questions.join(months, "ledger_id").filter(asked)
             .select(*QUESTION, "row_month", is_plain(F.col("pattern")).alias("plain"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    part = F.pmod(F.xxhash64("upload_id", "line_no"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(months.filter("parts > 1")), ["ledger_id", "row_month"], "left").withColumn("part", part).drop("parts")
    return (tried.join(dealt.hint("merge"), ["ledger_id", "row_month", "part"])
            .filter(matches_lowered(F.col("lowered"), F.col("pattern"), plain=F.col("plain")))
            .select(*QUESTION, "upload_id", "line_no", "txn_date", "account", "value"))


def for_every_search(answers: DataFrame, searches: DataFrame) -> DataFrame:
    """The answers to each question, repeated for every search that asked it."""
    return searches.select("search_id", *QUESTION).join(answers, QUESTION)


def search_accounts_batch(ledger: DataFrame, searches: DataFrame) -> DataFrame:
    """Every logged search's matching accounts, split by all-time spending group.

    An invalid pattern gives one row with ``invalid_term`` true and null
    group, account and rank; a search without matches gives no rows.
    """
    prepared = prepared_searches(searches)
    ranked = _rank_accounts(search_matches(ledger, prepared), QUESTION)
    answers = ranked.join(accounts_by_group(ledger), ["ledger_id", "account"])
    found = for_every_search(answers, prepared).select("search_id", "ledger_id", "spend_group", "account", "first_seen_rank",
                                                       F.lit(False).alias("invalid_term"))
    invalid = prepared.filter(F.col("invalid_term")).select(
        "search_id", "ledger_id", F.lit(None).cast("string").alias("spend_group"),
        F.lit(None).cast("string").alias("account"),
        F.lit(None).cast("int").alias("first_seen_rank"), F.lit(True).alias("invalid_term"))
    return found.unionByName(invalid)


def search_top_accounts(ledger: DataFrame, searches: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k accounts on which each search that names a period matched most spending.

    Accounts are ranked by the sum of their matching rows and listed under every
    spending group in which the name has rows in the period, matching or not.
    """
    prepared = prepared_searches(searches.filter(F.col("year").isNotNull()))
    totals = (search_matches(ledger, prepared).filter(F.col("account").isNotNull())
              .groupBy(*QUESTION, "account").agg(F.sum("value").cast(MONEY).alias("total")))
    top = rank_by_total(totals, QUESTION).filter(F.col("rank") <= k)
    months = (spending_rows(ledger).select("ledger_id", F.year("txn_date").alias("asked_year"), F.month("txn_date").alias("m"), "account", "spend_group").distinct())
    groups = months.withColumn("asked_month", F.explode(F.array("m", F.lit(0)))).drop("m").distinct()
    answers = top.join(groups, ["ledger_id", "asked_year", "asked_month", "account"])
    return for_every_search(answers, prepared).select("search_id", "ledger_id", "spend_group", "account", "rank", "total")
