"""Reports on the silver census table and the relationship between literacy and turnout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, alias_columns, make_struct
from tallyhouse.functions.numbers import correlation
from tallyhouse.operators.ranking import with_rank
from tallyhouse.schemas import CENSUS_RATES
from tallyhouse.session import materialize


def rank_districts_by_population(census: DataFrame, top: int) -> DataFrame:
    output_columns = [
        "census_id",
        "state_name",
        "district_name",
        "total_population",
        "literacy_rate",
        "sex_ratio",
    ]
    return with_rank(
        census.select(*output_columns), [F.desc("total_population"), "census_id"], top
    )


def compute_mean_literacy(census: DataFrame) -> DataFrame:
    return (
        census.filter(all_not_null(["state_name", "literacy_rate"]))
        .groupBy("state_name")
        .agg(
            F.count("*").alias("districts"),
            F.avg("literacy_rate").alias("avg_literacy_rate"),
        )
    )


def rank_states_by_literacy(census: DataFrame) -> DataFrame:
    """Rank states by descending mean district literacy and flag the top and bottom five."""
    ranked_states = with_rank(
        compute_mean_literacy(census),
        [F.round("avg_literacy_rate", 6).desc(), "state_name"],
    )
    return ranked_states.selectExpr(
        "*", "rank <= 5 AS top_five", "rank > count(*) OVER () - 5 AS bottom_five"
    )


def aggregate_state_demographics(census: DataFrame) -> DataFrame:
    """Aggregate district rates by state, as both unweighted and population-weighted means."""

    def weighted_mean(rate_col: str) -> Column:
        weight = F.when(F.isnotnull(rate_col), F.col("total_population").cast("double"))
        return F.try_divide(F.sum(F.col(rate_col) * weight), F.sum(weight))

    agg_exprs = {
        "districts": F.count("*"),
        "population": F.sum("total_population"),
        **{f"avg_{rate}": F.avg(rate) for rate in CENSUS_RATES},
        **{f"weighted_{rate}": weighted_mean(rate) for rate in CENSUS_RATES},
    }
    return (
        census.filter(F.isnotnull("state_name"))
        .groupBy("state_name")
        .agg(*alias_columns(agg_exprs))
    )


def _has_variance(mean_col: str) -> Column:
    """Check for variance using a relative tolerance, as means of equal values can differ by floating-point error."""
    return F.max(mean_col) - F.min(mean_col) > 1e-12 * F.max(F.abs(mean_col))


def fit_literacy_turnout_regression(
    census: DataFrame, turnouts: DataFrame
) -> DataFrame:
    """Return literacy and turnout per state, with the correlation and least-squares fit across all states."""
    x, y = "avg_literacy_rate", "avg_turnout"
    state_stats = materialize(
        compute_mean_literacy(census)
        .join(turnouts, "state_name")
        .select("state_name", x, y)
    )
    regression = make_struct(
        r=F.when(_has_variance(y), correlation(x, y)),
        slope=F.regr_slope(y, x),
        intercept=F.regr_intercept(y, x),
    )
    fitted = F.col("line.intercept") + F.col("line.slope") * F.col(x)
    with_regression = state_stats.withColumn(
        "line", state_stats.agg(F.when(_has_variance(x), regression)).scalar()
    )
    return with_regression.select(
        "state_name", x, y, fitted.alias("fitted_turnout"), "line.*"
    )
