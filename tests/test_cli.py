"""Test the command-line interface."""

from pathlib import Path

from askmart.catalog import get_all_jobs
from askmart.cli import main
from askmart.schemas import QUESTION
from tests.support import assert_rows_equal, at


def test_update_merges_daily_files_with_custom_csv_dialect(cluster_like, tmp_path):
    header = QUESTION.with_id_header("ID").header
    store_args = ["--store", str(tmp_path / "star")]
    input_args = [
        "--questions",
        str(tmp_path / "q.csv"),
        "--tags",
        str(tmp_path / "t.csv"),
    ]
    dialect_args = [
        "--id-header",
        "ID",
        "--times",
        "dd/MM/yyyy HH:mm",
        "--pandas-nulls",
    ]
    for score, tags in ((3, "1,old\n1,nan"), (4, "1,new\n1,null")):
        (tmp_path / "q.csv").write_text(f"{header}\n1,01/05/2020 23:30,,,{score},7,N/A")
        (tmp_path / "t.csv").write_text(f"ID,Tag\n{tags}")
        assert (
            main(
                [
                    "update",
                    *input_args,
                    "--source-format",
                    "csv",
                    *dialect_args,
                    *store_args,
                ]
            )
            == 0
        )

    query = """
        SELECT creation_datetime, score, tag_id, tag
        FROM factQuestion JOIN factQuestionTag ON id = question_id JOIN dimTag USING (tag_id)
    """
    output_path = str(tmp_path / "answer")
    created_at = at("2020-05-01T23:30")
    assert main(["sql", *store_args, "--save", output_path, query]) == 0
    assert_rows_equal(
        cluster_like.read.parquet(output_path),
        [(created_at, 4, 1, None), (created_at, 4, 2, "new")],
    )


def test_jobs_md_documents_every_job():
    listing = (Path(__file__).parent.parent / "JOBS.md").read_text()
    for name, job in get_all_jobs().items():
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in listing


def test_lists_and_runs_jobs_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in get_all_jobs())
    assert (
        main(["run", "build_dim_date", "--data", small_dir, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "dimDate")).count() > 0
