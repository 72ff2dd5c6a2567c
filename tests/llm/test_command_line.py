from ledgerlake.llm.__main__ import JOBS, main
from ledgerlake.plans.inputs import read
from tests.comparison import collect_column


def test_cli_writes_job_output(spark, small_tables, tmp_path):
    main(["license_mentions", "--data", small_tables, "--output", f"{tmp_path}/result"])
    expected = collect_column(read(spark, small_tables, "documents"), "doc_id")
    assert (
        collect_column(spark.read.parquet(f"{tmp_path}/result"), "doc_id") == expected
    )
    assert len(JOBS) == 10
