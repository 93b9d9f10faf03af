from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallyhouse import schemas
from tallyhouse.flights import delays, job, lake, models, reports, storage
from tallyhouse.operators import joins
from tallyhouse.sources.files import load_table
from tallyhouse.sources.object_store import Bucket
from tests.support import assert_rows_equal, collect_rows, write_lines

CSV_LINES = [
    "date,delay,distance,origin,destination",
    "02282359,1,10,ORD,SFO",
    "02291200,2,10,ORD,SFO",
    "03010000,4,10,ORD,SFO",
    "03152460,8,10,ORD,SFO",
    "03160000,121,10,SFO,ORD",
]


@pytest.fixture
def sample_flights(spark, sample_dir):
    return load_table(spark, str(sample_dir), "flights")


def make_single_route_flights(frame, delay_minutes):
    return frame(
        schemas.FLIGHTS,
        [("01010000", delay, 1, "SFO", "ORD") for delay in delay_minutes],
    )


@pytest.mark.parametrize("ask", [delays.route_delays, delays.route_delays_in_sql])
def test_route_delays_exceed_threshold_and_are_sorted_descending(frame, ask):
    flights = make_single_route_flights(frame, [121, 120, None, 500, 121])
    assert [row.delay for row in ask(flights).collect()] == [500, 121, 121]
    assert ask(flights, origin="sfo").isEmpty()


@pytest.mark.parametrize("ask", [delays.delay_classes, delays.delay_classes_in_sql])
def test_delay_class_boundaries_with_and_without_gaps(frame, ask):
    delay_minutes = [361, 360, 359, 121, 120, 119, 61, 60, 59, 1, 0, -1, None]
    flights = make_single_route_flights(frame, delay_minutes[::-1])
    for classes, label_initials in [
        (delays.DELAY_CLASSES, "VELLESSETTNEE"),
        (delays.CONTIGUOUS_DELAY_CLASSES, "VLLLSSSTTTNEE"),
    ]:
        actual = [
            (row.delay, row.flight_delays[0]) for row in ask(flights, classes).collect()
        ]
        assert actual == list(zip(delay_minutes, label_initials))


def test_job_publishes_all_outputs_and_is_idempotent(spark, tmp_path, table_name):
    path = write_lines(tmp_path / "flights.csv", CSV_LINES)
    for _ in range(2):
        outputs = job.run(spark, path, str(tmp_path / "out"), table=table_name)

    assert_rows_equal(
        outputs.view.select("flight_date"), [("03010000",), ("03152460",)]
    )
    assert collect_rows(outputs.table_columns)[0] == (1, "flight_date", "string")
    expected_dates = [(date(1970, 2, 28),), (None,), (date(1970, 3, 1),), (None,)]
    assert_rows_equal(outputs.files["extract"].select("flight_date"), expected_dates)
    assert all(name.endswith(".lz4") for name in outputs.files["json_lz4"].inputFiles())
    summary_df = outputs.summary().where("dated IS NOT NULL").drop("label")
    full_export_totals = [(name, 5, 136, 3) for name in ("json", "json_lz4", "parquet")]
    assert_rows_equal(summary_df, [*full_export_totals, ("extract", 4, 15, 2)])


def test_lake_jobs_preserve_all_flights(spark, tmp_path):
    """Use a Hadoop ViewFS mount table to map a fake S3 bucket to a local directory."""
    write_lines(tmp_path / "raw" / "flights.csv", CSV_LINES)
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set("fs.viewfs.mounttable.flights.link./data", tmp_path.as_uri())
    session.conf.set("mapreduce.outputcommitter.factory.scheme.s3a", "")

    outputs = lake.run(
        session, "data/raw", "data/lake", bucket=Bucket("flights", "store.example")
    )

    assert_rows_equal(
        outputs.summary(), [(name, 5, 136) for name in ("curated", "export", "monthly")]
    )
    assert (tmp_path / "lake" / "curated" / "flight_month=2").is_dir()


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_ranking_files_sorted_by_name_preserve_global_order(
    sample_flights, tmp_path, many_partitions, settings, monkeypatch, limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    storage.write_ranking(sample_flights, str(tmp_path), rows_per_folder=700)

    files = sorted(tmp_path.rglob("*.parquet"))
    row_numbers = [
        n for path in files for n in pq.read_table(path)["listing_no"].to_pylist()
    ]
    assert len(files) > len({path.parent for path in files}) > 10
    assert row_numbers == list(range(1, sample_flights.count() + 1))


def test_ranking_files_stay_in_order_beyond_five_digit_partition_ids(
    sample_flights, tmp_path, many_partitions, monkeypatch
):
    """Offset partition IDs by 99,996 to simulate crossing from five to six digits."""
    partition_id = spark_partition_id()
    offset = 99_996
    monkeypatch.setattr(F, "spark_partition_id", lambda: partition_id + offset)
    storage.write_ranking(sample_flights, str(tmp_path))

    def build_offset_path(path):
        return f"{path.parent}/part-{int(path.name.split('-')[1]) + offset}-"

    files = sorted(tmp_path.rglob("*.parquet"), key=build_offset_path)
    first_row_numbers = [pq.read_table(path)["listing_no"][0].as_py() for path in files]
    assert len(first_row_numbers) > 4 and first_row_numbers == sorted(first_row_numbers)


def test_scorecard_weights_flights_equally_and_breaks_max_delay_ties_by_date(frame):
    rows = [("0202", 121, "A", "B"), ("0101", 121, "A", "B"), (None, 121, "A", "B")]
    rows += [("0001", 120, "A", "B"), (None, -3, "A", "C"), ("0101", None, "A", "C")]
    flights = frame(
        "flight_date string, delay int, origin string, destination string", rows
    )
    assert_rows_equal(
        reports.build_route_scorecard(flights),
        [
            ("A", "B", 4, 120.75, 121, 0.75, "0101", 96),
            ("A", "C", 1, -3, -3, 0, None, 96),
        ],
    )


def test_delay_class_matrix_counts_each_flight_once(frame):
    rows = [
        ("02290000", delay) for delay in (-1, 0, 1, 60, 61, 120, 121, 360, 361, None)
    ]
    flights = frame(schemas.FLIGHTS, [*rows, ("02292460", 0), ("2290000", 0)])
    assert_rows_equal(
        reports.build_delay_class_matrix(flights),
        [(None, 2, 1, 1, 2, 2, 2, 1, 1), (None, None, 0, 2, 0, 0, 0, 0, 0)],
    )


def test_delay_quantiles_are_exact(frame):
    quantiles = reports.compute_delay_quantiles(
        make_single_route_flights(frame, [*range(-99, 101), None])
    )
    assert_rows_equal(quantiles, [("SFO", 200, 0, 80, 98)])


def test_late_flight_model_meets_auc_threshold_without_label_leakage(sample_flights):
    scored_df = models.score_late_flights(sample_flights)
    scores = scored_df.toPandas()
    n_late = scores.late.sum()
    n_on_time = (~scores.late).sum()
    auc = (scores.probability.rank()[scores.late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )
    assert auc > 0.65

    masked_delay = when(col("flight_date") >= "10", col("delay") * 0).otherwise(
        col("delay")
    )
    masked_scores = models.score_late_flights(
        sample_flights.withColumn("delay", masked_delay)
    ).toPandas()
    assert sorted(masked_scores.probability) == pytest.approx(
        sorted(scores.probability), rel=1e-4
    )
