"""Changes in vote share and seats between consecutive general elections in each state.

Results are aggregated first, so downstream steps operate on one row per state, election and party.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.quality.checks import FIRST_YEAR, LAST_YEAR
from tallyhouse.session import materialize

GENERAL_ELECTION = "General Election (GE)"

_ELECTION_KEY = ["state_name", "year"]
_ELECTION_PARTY_KEY = [*_ELECTION_KEY, "party"]
_TOTAL_COLUMNS = ["candidates", "seats", "votes"]


def party_totals(results: DataFrame) -> DataFrame:
    """Aggregate candidates, seats and votes by state, general election and party, including the null party."""
    is_general_election = (F.col("election_type") == GENERAL_ELECTION) & F.col(
        "year"
    ).between(FIRST_YEAR, LAST_YEAR)
    agg_exprs = [
        F.count("*"),
        F.count_if(F.col("position") == 1),
        F.sum(F.zeroifnull("votes").cast("decimal(38, 0)")),
    ]
    return (
        results.filter(is_general_election & F.isnotnull("state_name"))
        .groupBy(*_ELECTION_PARTY_KEY)
        .agg(*alias_columns(dict(zip(_TOTAL_COLUMNS, agg_exprs))))
    )


def _vote_pct(votes_col: str, total_votes_col: str) -> Column:
    return percentage(F.col(votes_col).cast("double"), F.col(total_votes_col))


def compute_vote_swings(totals: DataFrame, state_lookup: AliasLookup) -> DataFrame:
    """Compute vote swing and seat change for each party that contested an election or the state's previous one."""
    standardized = state_lookup.standardize(totals, "state_name")
    party_stats = materialize(
        standardized.groupBy(*_ELECTION_PARTY_KEY).agg(
            *alias_columns({name: F.sum(name) for name in _TOTAL_COLUMNS})
        )
    )
    state_window = Window.partitionBy("state_name").orderBy("year")
    lag_exprs = {
        f"previous_{name}": F.lag(name).over(state_window)
        for name in ("year", "all_votes")
    }
    elections = (
        party_stats.groupBy(*_ELECTION_KEY)
        .agg(F.sum("votes").alias("all_votes"))
        .withColumns(lag_exprs)
    )

    current = party_stats.filter(F.isnotnull("party"))
    previous = current.withColumnsRenamed(
        {name: f"previous_{name}" for name in ("year", *_TOTAL_COLUMNS)}
    )
    previous_aligned = previous.join(elections, ["state_name", "previous_year"])
    joined = current.join(
        previous_aligned.select(
            *_ELECTION_PARTY_KEY, "previous_seats", "previous_votes"
        ),
        _ELECTION_PARTY_KEY,
        "full",
    )
    vote_share = _vote_pct("votes", "all_votes")
    return (
        joined.fillna(0)
        .join(elections, _ELECTION_KEY)
        .select(
            *_ELECTION_PARTY_KEY,
            "previous_year",
            "candidates",
            "seats",
            F.col("votes").try_cast("bigint").alias("votes"),
            vote_share.alias("vote_pct"),
            (vote_share - _vote_pct("previous_votes", "previous_all_votes")).alias(
                "swing"
            ),
            F.when(
                F.isnotnull("previous_year"), F.col("seats") - F.col("previous_seats")
            ).alias("seat_change"),
        )
    )
