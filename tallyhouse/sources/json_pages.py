"""Validate paginated JSON responses from an open-data API and extract their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.groups import keep_last
from tallyhouse.operators.ranking import running_totals

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Captures the text up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


def _page_sizes(responses: DataFrame) -> DataFrame:
    """Summarize the latest response for each page: a validity flag (``good``), its record count (``held``)
    and the expected total for the pull (``announced``), which is read from page 0 only.
    """
    # The parser stops after the first JSON value, so wrap the body to detect trailing content.
    # The checksum depends on the body, which prevents the body from closing the wrapper itself.
    checksum = F.xxhash64("body")
    wrapped = F.concat(
        F.lit('{"page":'), "body", F.lit(',"seal":'), checksum, F.lit("}")
    )
    schema = "page struct<total: variant, records: array<string>>, seal bigint, broken string"
    # Wrap in a generator so Spark doesn't re-parse the body for every referenced field.
    parsed = responses.select(
        "*", F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )
    is_intact = (F.col("seal") == checksum) & (F.size(F.json_object_keys(wrapped)) == 2)
    is_valid = (
        F.expr(
            "page_no >= 0 AND status = 200 AND broken IS NULL AND page.records IS NOT NULL"
        )
        & is_intact
    )
    record_count = F.when(is_valid, F.size("page.records")).otherwise(0).cast("bigint")
    total = F.when(
        F.schema_of_variant("page.total") == "BIGINT",
        F.col("page.total").try_cast("bigint"),
    )
    sizes = parsed.select(
        "pull_id",
        "page_no",
        "response_id",
        (record_count > 0).cast("int").alias("good"),
        record_count.alias("held"),
        F.when(F.col("page_no") == 0, F.coalesce(total, record_count))
        .otherwise(0)
        .alias("announced"),
    )
    return keep_last(sizes, ["pull_id", "page_no"], "response_id")


def _page_progress(responses: DataFrame) -> DataFrame:
    """Return the page sizes with an ``accepted`` flag and each page's record offset (``before``).

    Pages are accepted in order from 0 until one is missing, empty or invalid, or the expected total is reached.
    """
    pages = running_totals(
        _page_sizes(responses), "pull_id", "page_no", "good", "held", "announced"
    )
    page_no = F.col("page_no")
    offset = F.col("running_held") - F.col("held")
    is_contiguous = (F.col("good") == 1) & (F.col("running_good") - 1 == page_no)
    is_needed = (page_no == 0) | (offset < F.col("total_announced"))
    return pages.withColumns({"before": offset, "accepted": is_contiguous & is_needed})


def pull_completeness(responses: DataFrame) -> DataFrame:
    """Report each pull's accepted page and record counts, and whether it reached the expected total."""
    is_accepted = F.col("accepted")
    return (
        _page_progress(responses)
        .groupBy("pull_id")
        .agg(
            F.max(F.when(is_accepted, F.col("total_announced"))).alias("total"),
            F.count_if(is_accepted).alias("pages"),
            sum_or_zero(F.when(is_accepted, F.col("held"))).alias("records"),
        )
        .withColumn("complete", F.expr("coalesce(records >= total, false)"))
    )


def _to_map_keep_last(entries: Column) -> Column:
    """Build a map from an array of entries, keeping the last value for duplicate keys."""
    keys = entries["key"]

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(entries)), entry["key"]
        )

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(entries)
    return F.map_from_entries(
        F.when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        )
    )


def accepted_records(responses: DataFrame) -> DataFrame:
    """Return the records of accepted pages, numbered within each pull, with their values in a ``fields`` string map."""
    # The bodies compress so well that Spark could mistake them for the smaller side and broadcast them.
    accepted_pages = (
        _page_progress(responses)
        .filter("accepted")
        .select("response_id", "before")
        .hint("shuffle_hash")
    )
    # Quote numbers first to preserve their formatting; parsing would turn 1.50 into 1.5.
    quoted_body = F.regexp_replace("body", _NEXT_NUMBER, '$1"$2"')
    records = F.from_json(quoted_body, "records array<string>")["records"]
    lineage_columns = ["pull_id", "page_no", "dataset", "resource_id"]
    record_no = (F.col("before") + F.col("place") + 1).cast("int")
    return (
        responses.join(accepted_pages, "response_id")
        .select(
            *lineage_columns, "before", F.posexplode(records).alias("place", "record")
        )
        .withColumn(
            "entries", F.map_entries(F.from_json("record", "map<string, string>"))
        )
        .select(
            *lineage_columns,
            record_no.alias("record_no"),
            _to_map_keep_last(F.col("entries")).alias("fields")
        )
    )
