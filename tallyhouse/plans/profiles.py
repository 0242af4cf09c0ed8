"""Data profiling queries for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marketplace.schema import KEYS, FOREIGN_KEYS, TYPED_COLUMNS
from tallyhouse.operators import formats, keys, profiling, sketches
from tallyhouse.operators.cells import list_source_columns
from tallyhouse.sources.warehouse import read_raw, read_raw_for_columns

AMOUNT_COLUMNS = [
    ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "payment_value"),
    ("products", "product_weight_g"),
    ("geolocation", "geolocation_lat"),
    ("geolocation", "geolocation_lng"),
]
JOIN_COLUMNS = [
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("customers", "customer_unique_id"),
    ("customers", "customer_zip_code_prefix"),
    ("geolocation", "geolocation_zip_code_prefix"),
]
# Functional dependencies as (table, determinant column, dependent column).
EXPECTED_DEPENDENCIES = [
    ("customers", "customer_id", "customer_unique_id"),
    ("customers", "customer_zip_code_prefix", "customer_state"),
    ("geolocation", "geolocation_zip_code_prefix", "geolocation_city"),
    ("geolocation", "geolocation_zip_code_prefix", "geolocation_state"),
    ("order_items", "product_id", "seller_id"),
    ("order_reviews", "review_id", "review_score"),
    ("orders", "order_id", "customer_id"),
    ("products", "product_id", "product_category_name"),
]
IDENTIFIER_SUFFIXES = ("_id", "_zip_code_prefix")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and source columns of every existing raw table."""
    return profiling.profile_tables(read_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, min/max strings and lengths of every raw column."""
    return profiling.profile_columns(read_raw(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column."""
    return profiling.estimate_distinct(read_raw(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of every raw column with at most 50 distinct values."""
    return profiling.profile_values(read_raw(spark, data_dir))


def type_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values of each typed column parse, and the range of the parsed values."""
    return profiling.profile_types(
        read_raw_for_columns(spark, data_dir, TYPED_COLUMNS), TYPED_COLUMNS
    )


def type_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the proposed casts by number of failing values, in descending order."""
    ranking = profiling.rank_type_risks(type_compatibility(spark, data_dir))
    return ranking.drop("valid_count", "minimum_value", "maximum_value")


def missingness_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 raw columns with the highest rate of null or blank values."""
    missing_counts = profiling.profile_columns(
        read_raw(spark, data_dir), profiling.MISSING_METRICS
    )
    return profiling.rank_missingness(missing_counts).drop("row_count")


def missing_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each raw table by combination of missing columns."""
    return profiling.profile_missingness_patterns(read_raw(spark, data_dir))


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the string formats in each typed column and count the parseable values per format."""
    return formats.profile_patterns(
        read_raw_for_columns(spark, data_dir, TYPED_COLUMNS), TYPED_COLUMNS
    )


def type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a staging type for every raw column from its values alone."""
    return formats.suggest_types(read_raw(spark, data_dir))


def duplicate_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and duplicate keys with conflicting values, per raw table."""
    return keys.profile_duplicates(read_raw(spark, data_dir), KEYS)


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a join on each foreign key would match, drop and fan out."""
    return keys.profile_fanout(read_raw(spark, data_dir, *KEYS), FOREIGN_KEYS)


def orphan_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest parent keys for orphan foreign keys that differ only in padding or case."""
    return keys.suggest_foreign_key_repairs(
        read_raw(spark, data_dir, *KEYS), FOREIGN_KEYS
    )


def dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure violations of the expected functional dependencies, such as zip prefix -> state."""
    tables = read_raw(
        spark, data_dir, *(table for table, _, _ in EXPECTED_DEPENDENCIES)
    )
    return keys.measure_functional_dependencies(tables, EXPECTED_DEPENDENCIES)


def key_overlap_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cross-table containment of ID and zip columns; near 1 suggests a foreign key."""
    tables = read_raw(spark, data_dir)
    id_columns = [
        (table, column)
        for table, column in list_source_columns(tables)
        if column.endswith(IDENTIFIER_SUFFIXES) and (table, column) not in TYPED_COLUMNS
    ]
    return keys.measure_containment(tables, id_columns)


def numeric_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of money, weight and coordinates, where min/max are uninformative."""
    column_types = {ref: TYPED_COLUMNS[ref] for ref in AMOUNT_COLUMNS}
    return sketches.estimate_quantiles(
        read_raw_for_columns(spark, data_dir, column_types), column_types
    )


def heavy_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join key values that account for about 1% or more of rows and would cause skew."""
    return sketches.find_heavy_hitters(
        read_raw_for_columns(spark, data_dir, JOIN_COLUMNS), JOIN_COLUMNS
    )
