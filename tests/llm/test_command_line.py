from snapsight.llm import jobs_sql
from snapsight.llm.__main__ import main
from snapsight.llm.archives import read_warc
from tests.helpers import assert_same_rows, run_sql, values


def test_cli_writes_job_output(spark, tiny_dir, tmp_path):
    output_dir = str(tmp_path / "copies")
    main(["exact_duplicates", tiny_dir, output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), run_sql(jobs_sql.EXACT_DUPLICATES, tiny_dir)
    )


def test_cli_converts_arc_to_warc(spark, tmp_path):
    arc_path = tmp_path / "old.arc"
    output_dir = str(tmp_path / "warc")
    arc_path.write_bytes(
        b"ftp://a.test/ 192.0.2.1 20010101000000 text/plain 5\nhello\n"
    )
    main(["arc_to_warc", str(arc_path), output_dir])
    assert values(read_warc(spark, output_dir), "url", "payload") == [
        ("ftp://a.test/", b"hello")
    ]
