"""Named queries over the fire calls, each paired with its DuckDB reference SQL."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.fire import archive, intake, models, response, star, typed, volumes
from tallyhouse.functions.queries import CALL_DAY_SQL, DATED_CALLS_SQL
from tallyhouse.operators.aggregates import count_row_occurrences
from tallyhouse.operators.profiling import profile_columns
from tallyhouse.sources.files import load_table, write_parquet
from tallyhouse.sources.lines_sql import build_csv_records_sql
from tallyhouse.workspace import create_database, make_temp_path, run_concurrently

CALLS_OF_2018_SQL = f"{DATED_CALLS_SQL} WHERE year(call_day) = 2018"
INCOMING_CALLS_SQL = build_csv_records_sql("fire_lines", schemas.FIRE_CALLS)


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fire_calls")


FIRE_CALL_TYPES_SQL = f"SELECT DISTINCT call_type FROM ({CALLS_OF_2018_SQL})"


def fire_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct call types in 2018."""
    return volumes.get_distinct_call_types(_calls(spark, data_dir))


FIRE_CALLS_BY_MONTH_SQL = f"""
SELECT month(call_day)::INT AS call_month, count(*) AS calls FROM ({CALLS_OF_2018_SQL}) GROUP BY ALL
"""


def fire_calls_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per month of 2018, busiest first."""
    return volumes.count_by_month(_calls(spark, data_dir))


FIRE_CALLS_BY_WEEK_SQL = f"""
SELECT week(call_day)::INT AS call_week, count(*) AS calls FROM ({CALLS_OF_2018_SQL}) GROUP BY ALL
"""


def fire_calls_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per ISO week of 2018, busiest first."""
    return volumes.count_by_week(_calls(spark, data_dir))


FIRE_CALLS_BY_NEIGHBORHOOD_SQL = f"""
SELECT neighborhood, count(*) AS calls
FROM ({CALLS_OF_2018_SQL})
WHERE city = 'San Francisco'
GROUP BY ALL
"""


def fire_calls_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per neighborhood of San Francisco in 2018, busiest first."""
    return volumes.count_by_neighborhood(_calls(spark, data_dir))


FIRE_CALLS_BY_NEIGHBORHOOD_ZIP_SQL = """
SELECT neighborhood, zipcode, count(*) AS calls FROM fire_calls GROUP BY ALL
"""


def fire_calls_by_neighborhood_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per neighborhood and zip code across all years, busiest first."""
    return volumes.count_by_neighborhood_zip(_calls(spark, data_dir))


FIRE_RESPONSE_TIMES_SQL = f"""
SELECT neighborhood, avg(delay) AS response_time FROM ({CALLS_OF_2018_SQL}) GROUP BY ALL
"""


def fire_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean response time per neighborhood in 2018, slowest first."""
    return response.compute_mean_response_times(_calls(spark, data_dir)).drop("calls")


FIRE_PARQUET_ROUNDTRIP_SQL = "SELECT * FROM fire_calls"


def fire_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all calls to Parquet and read them back."""
    return write_parquet(_calls(spark, data_dir), make_temp_path(spark, "fire_calls"))


FIRE_TOP_NEIGHBORHOODS_SQL = """
SELECT neighborhood, count(*) AS number_of_calls
FROM fire_calls
GROUP BY ALL
ORDER BY number_of_calls DESC, neighborhood NULLS LAST
LIMIT 10
"""


def fire_top_neighborhoods_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a managed table and query it with SQL for the top ten neighborhoods by call count."""
    table = f"{create_database(spark, 'fire')}.fire_calls"
    return volumes.get_top_neighborhoods(_calls(spark, data_dir), table)


FIRE_CSV_QUARANTINE_SQL = f"""
SELECT file_name,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN NOT is_record THEN 'blank'
            WHEN bad_shape THEN 'bad_shape'
            WHEN bad_value THEN 'bad_value'
            WHEN {CALL_DAY_SQL} IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM ({INCOMING_CALLS_SQL})
GROUP BY ALL
"""


def fire_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a raw batch, quarantine invalid lines and return line counts per file and verdict."""
    lines = load_table(spark, data_dir, "fire_lines")
    table = f"{create_database(spark, 'fire')}.accepted_calls"
    return intake.ingest_batch(
        lines, table, make_temp_path(spark, "fire_intake")
    ).verdicts


FIRE_CALLS_UPSERT_SQL = f"""
WITH latest AS (
    SELECT row_id, call_number, call_final_disposition, delay
    FROM ({INCOMING_CALLS_SQL})
    WHERE is_record AND row_id IS NOT NULL AND call_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, if(row_id IN (SELECT row_id FROM fire_calls), 'updated', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT row_id, call_number, call_final_disposition, delay, 'kept'
FROM fire_calls ANTI JOIN latest USING (row_id)
"""


def fire_calls_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of new and corrected records and return all calls with their outcomes."""
    output_dir = make_temp_path(spark, "fire_merge")
    calls = _calls(spark, data_dir)
    lines = load_table(spark, data_dir, "fire_lines")
    call_archive, incoming = run_concurrently(
        spark,
        lambda: archive.create_archive(calls, f"{output_dir}/archive"),
        lambda: archive.get_latest_records(lines, f"{output_dir}/set_aside"),
    )
    outcomes = archive.upsert_records(call_archive, incoming)
    output_columns = [
        "row_id",
        "call_number",
        "call_final_disposition",
        "delay",
        "outcome",
    ]
    return archive.with_merge_outcomes(call_archive, outcomes).select(output_columns)


FIRE_YEARLY_ARCHIVE_SQL = f"""
WITH archived AS (
    SELECT DISTINCT * FROM ({CALLS_OF_2018_SQL})
    UNION ALL
    SELECT * FROM ({DATED_CALLS_SQL}) WHERE year(call_day) IS DISTINCT FROM 2018
)
SELECT year(call_day)::INT AS call_year, count(*) AS calls,
       min(call_day) AS first_date, max(call_day) AS last_date
FROM archived
GROUP BY ALL
"""


def fire_yearly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the calls, deduplicate only the 2018 partition and summarize by year."""
    call_archive = archive.create_archive(
        _calls(spark, data_dir), make_temp_path(spark, "fire_archive")
    )
    archive.deduplicate_year(call_archive)
    return archive.summarize_by_year(call_archive)


TYPED_CALLS_SQL = rf"""
SELECT row_id, call_day AS call_date,
       {CALL_DAY_SQL.replace("call_date", "watch_date")} AS watch_date,
       CASE WHEN regexp_full_match(
                available_dt_tm, '\d\d/\d\d/\d{{4}} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
            THEN try_strptime(available_dt_tm, '%m/%d/%Y %I:%M:%S %p') END AS available_dt_tm,
       year(call_day)::INT AS call_year, month(call_day)::INT AS call_month,
       week(call_day)::INT AS call_week
FROM ({DATED_CALLS_SQL})
"""


def fire_typed_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calls to a typed table and read back their date and time columns."""
    table = f"{create_database(spark, 'fire')}.typed_calls"
    return typed.run(_calls(spark, data_dir), table=table).calendar()


# Surrogate key values are arbitrary, so the reference SQL omits them.
REBUILT_CALLS_SQL = f"""
SELECT row_id, delay, {", ".join(chain(*star.DIMENSIONS.values()))} FROM fire_calls
"""


def fire_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the denormalized calls with their three surrogate keys."""
    denormalized = star.build_star_schema(
        _calls(spark, data_dir), make_temp_path(spark, "fire_star")
    ).rebuilt()
    keys = (f"{name}_key" for name in star.DIMENSIONS)
    return denormalized.select(
        "row_id", "delay", *keys, *chain(*star.DIMENSIONS.values())
    )


FIRE_CALLS_DISTINCT_SQL = "SELECT *, count(*) AS copies FROM fire_calls GROUP BY ALL"


def fire_calls_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct row with its occurrence count."""
    return count_row_occurrences(_calls(spark, data_dir))


TEXT_PROFILE_SQL = """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count, count(*) FILTER (trim({0}, ' ') = '') AS blank_count,
       max(length({0}))::INT AS max_length
FROM fire_calls
"""
VALUE_PROFILE_SQL = """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count, NULL::BIGINT AS blank_count, NULL::INT AS max_length
FROM fire_calls
"""
FIRE_COLUMN_PROFILE_SQL = "UNION ALL".join(
    (
        TEXT_PROFILE_SQL if field.dataType == schemas.STRING else VALUE_PROFILE_SQL
    ).format(field.name)
    for field in schemas.FIRE_CALLS
)


def fire_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum string length per column."""
    return profile_columns(_calls(spark, data_dir))


FIRE_NEIGHBORHOOD_ZIP_ASSOCIATION_SQL = """
WITH cells AS (
    SELECT neighborhood, zipcode, count(*) AS observed,
           sum(count(*)) OVER (PARTITION BY neighborhood) AS in_neighborhood,
           sum(count(*)) OVER (PARTITION BY zipcode) AS in_zipcode
    FROM fire_calls
    WHERE neighborhood IS NOT NULL AND zipcode IS NOT NULL
    GROUP BY neighborhood, zipcode
),
summed AS (
    SELECT coalesce(sum(observed), 0)::BIGINT AS calls,
           count(DISTINCT neighborhood) AS neighborhoods, count(DISTINCT zipcode) AS zipcodes,
           sum(observed / in_neighborhood * observed / in_zipcode) - 1 AS phi_square
    FROM cells
)
SELECT calls, neighborhoods, zipcodes,
       CASE WHEN least(neighborhoods, zipcodes) > 1 THEN calls * phi_square END AS chi_square,
       sqrt(chi_square / calls / (least(neighborhoods, zipcodes) - 1)) AS cramers_v
FROM summed
"""


def fire_neighborhood_zip_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between neighborhood and zip code (chi-square and Cramer's V)."""
    return volumes.compute_neighborhood_zip_association(_calls(spark, data_dir))


FIRE_RESPONSE_PERCENTILES_SQL = """
SELECT neighborhood, count(*) AS responses,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM fire_calls
WHERE NOT isnan(delay)
GROUP BY neighborhood
"""


def fire_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th-percentile response time per neighborhood."""
    return response.compute_delay_percentiles(_calls(spark, data_dir))


FIRE_CALL_SUMMARY_SQL = """
SELECT call_number, count(*) AS row_count, count(DISTINCT unit_id) AS units,
       min(delay) FILTER (NOT isnan(delay)) AS first_delay,
       max(delay) FILTER (NOT isnan(delay)) AS last_delay,
       first(unit_id ORDER BY delay, unit_id NULLS LAST) FILTER (NOT isnan(delay)) AS first_unit
FROM fire_calls
WHERE call_number IS NOT NULL
GROUP BY call_number
"""


def fire_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per call with its unit count and the first unit to arrive."""
    return response.summarize_calls(_calls(spark, data_dir))


FIRE_RESPONSE_COMPLIANCE_SQL = f"""
WITH units AS (
    SELECT *, CASE WHEN isfinite(delay) AND delay >= 0 THEN delay END AS minutes
    FROM ({DATED_CALLS_SQL})
    WHERE call_number IS NOT NULL
),
urgent AS (
    SELECT any_value(battalion ORDER BY minutes NULLS LAST, battalion) AS battalion,
           year(min(call_day))::INT AS call_year, bool_or(minutes <= 5) AS in_time
    FROM units
    GROUP BY call_number
    HAVING bool_or(final_priority = 3) AND count(minutes) > 0
)
SELECT battalion, call_year, count(*) AS urgent_calls, avg(in_time::INT) AS in_time_share
FROM urgent
GROUP BY ALL
"""


def fire_response_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of urgent calls reached within five minutes, per battalion and year."""
    return response.compute_target_compliance(_calls(spark, data_dir))


FIRE_CALLS_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(call_year, neighborhood, call_type)))::INT AS depth,
       call_year, neighborhood, call_type,
       count(*) AS calls, avg(delay) FILTER (isfinite(delay)) AS mean_delay
FROM (SELECT *, year(call_day)::INT AS call_year FROM ({DATED_CALLS_SQL}))
GROUP BY ROLLUP (call_year, neighborhood, call_type)
"""


def fire_calls_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up call counts and mean response time by year, neighborhood and type."""
    return response.build_call_rollup(_calls(spark, data_dir))


FIRE_DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT neighborhood, call_day, count(*) AS calls FROM ({DATED_CALLS_SQL}) GROUP BY ALL
)
SELECT today.neighborhood, today.call_day, today.calls,
       sum(if(past.call_day > today.call_day - 7, past.calls, 0))::BIGINT AS calls_7d,
       sum(if(past.call_day = today.call_day - 7, past.calls, 0))::BIGINT AS calls_week_before
FROM days today
JOIN days past ON past.neighborhood IS NOT DISTINCT FROM today.neighborhood
              AND past.call_day BETWEEN today.call_day - 7 AND today.call_day
GROUP BY ALL
"""


def fire_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily call counts per neighborhood with a trailing seven-day total."""
    return volumes.compute_daily_trend(_calls(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for at least 0.1% of all dispatches."""
    return volumes.find_frequent_addresses(_calls(spark, data_dir))


def fire_call_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each neighborhood's monthly call counts for 2018 from earlier years."""
    return models.forecast_calls(_calls(spark, data_dir))


def fire_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict response times from 2018 onward with a model trained on earlier years."""
    return models.predict_delays(_calls(spark, data_dir))
