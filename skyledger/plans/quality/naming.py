"""Audits of the corrections and errors that curation introduces in country and site names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    endswith,
    isnull,
    lit,
    when,
)

from skyledger.functions.text import empty_as_null, equals_ignore_case
from skyledger.operators.cleaning import clean
from skyledger.operators.curation import (
    correct_names,
    format_site_name,
    valid_reports,
    with_country,
)
from skyledger.operators.validation import filter_valid_rows
from skyledger.preset import CODE, SOURCE_FIELDS
from skyledger.workspace import materialize


def country_corrections(
    observations: DataFrame, region_countries: DataFrame
) -> DataFrame:
    """Classify the outcome of the country lookup for each region and supplied country."""
    supplied_countries = (
        correct_names(valid_reports(observations))
        .select(
            "report_id",
            CODE,
            empty_as_null("region").alias("region"),
            empty_as_null("country").alias("supplied_country"),
        )
        .distinct()
        .groupBy("region", "supplied_country")
        .agg(count("*").alias("reports"), count_distinct(CODE).alias("stations"))
    )
    outcome = (
        when(isnull("supplied_country") & isnull("country"), "unknown")
        .when(isnull("supplied_country"), "filled")
        .when(isnull("country"), "lost")
        .when(equals_ignore_case("supplied_country", "country"), "confirmed")
        .otherwise("corrected")
    )
    return with_country(supplied_countries, region_countries).select(
        "region",
        "supplied_country",
        col("country").alias("derived_country"),
        outcome.alias("outcome"),
        "reports",
        "stations",
    )


def audit_site_names(observations: DataFrame) -> DataFrame:
    """Check each raw site name's code suffix and count the codes that share its curated name."""
    fields = [field for field in SOURCE_FIELDS if field.name in (CODE, "site_name")]
    site_names = materialize(
        filter_valid_rows(clean(observations, fields), fields)
        .groupBy(CODE, col("site_name").alias("raw_name"))
        .agg(count_distinct("report_id").alias("reports"))
        .withColumn("site_name", format_site_name("raw_name"))
    )
    code_counts = site_names.groupBy("site_name").agg(
        count_distinct(CODE).alias("codes_with_name")
    )
    suffix_ok = endswith("raw_name", concat(lit(" ("), CODE, lit(")")))
    return site_names.join(code_counts, "site_name").select(
        CODE,
        "raw_name",
        "site_name",
        suffix_ok.alias("suffix_ok"),
        "reports",
        "codes_with_name",
    )
