from tallyhouse import schemas
from tallyhouse.candy import job, reports
from tests.support import assert_rows_equal, collect_rows, write_lines


def test_job_reports_totals_in_descending_order_with_group_counts(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv",
        ["State,Color,Count", "CA,Red,5", "NV,Red,2000000000", ",Red,"],
    )
    write_lines(
        tmp_path / "b.csv",
        ["State,Color,Count", "NV,Red,2000000000", 'CA,"Tan, dark",9'],
    )
    assert collect_rows(job.run(spark, str(tmp_path)).summary()) == [
        ("all", "NV", "Red", 4_000_000_000, 4),
        ("all", "CA", "Tan, dark", 9, 4),
        ("all", "CA", "Red", 5, 4),
        ("all", None, "Red", None, 4),
        ("state", "CA", "Tan, dark", 9, 2),
        ("state", "CA", "Red", 5, 2),
    ]


def test_job_resolves_columns_by_name_and_keeps_numeric_labels_as_strings(
    spark, tmp_path
):
    lines = ["bag,candy_count,color,state", "1,5,1.50,06", "2,4,1.5,6"]
    path = write_lines(tmp_path / "a.csv", lines)
    assert collect_rows(job.run(spark, path, state="06").one_state) == [
        ("06", "1.50", 5)
    ]


def test_color_shares_rank_ties_equally_and_are_null_for_zero_total(frame):
    rows = [("a", "x", 2), ("a", "y", 2), ("a", "z", 1), ("b", "x", 3), ("b", "y", -3)]
    shares_df = reports.compute_color_shares(
        frame(schemas.CANDY_COUNTS, [*rows, ("c", "x", None)])
    )
    expected_metrics = [(0.4, 1), (0.4, 1), (0.2, 3), (None, 1), (None, 2)]
    assert_rows_equal(
        shares_df, [row + metrics for row, metrics in zip(rows, expected_metrics)]
    )


def test_invalid_count_is_excluded_from_total(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", ["State,Color,Count", "CA,Red,n/a", "CA,Red,5"]
    )
    assert collect_rows(job.run(spark, path).all_states) == [("CA", "Red", 5)]
