"""Tests for reading ZIP archives and CSV sources."""

import io
import zipfile
from unittest.mock import Mock

import pytest

from askmart.jobs import ingest
from askmart.jobs.quality import check_row_counts
from askmart.model.star import dim_tag
from askmart.schemas import LANDED_SCHEMAS, QUESTION, QUESTION_TAG
from askmart.session import create_small_dataframe
from askmart.sources import archives, landed_files
from askmart.sources.archives import read_archives
from askmart.sources.delivery import from_archives, open_delivery
from askmart.sources.tables import read_table
from tests import brute_force
from tests.awkward import downloads_with_verdicts
from tests.support import (
    assert_rows_equal,
    at,
    collect_rows,
    settings,
    write_data_folder,
    build_zip_archive,
)


@pytest.mark.parametrize(
    ("job", "table", "dataset"),
    [
        (ingest.ingest_question_archives, "question_archives", QUESTION),
        (ingest.ingest_tag_archives, "tag_archives", QUESTION_TAG),
    ],
)
def test_archive_ingest_assigns_one_hash_per_distinct_record(
    spark, data_dir, job, table, dataset
):
    rows = collect_rows(job(spark, data_dir))
    assert_rows_equal(
        [row[:-1] for row in rows], brute_force.read_archives(data_dir, table, dataset)
    )
    records = {row[2:-1] for row in rows}
    hashes = {row[-1] for row in rows}
    assert len(records) == len(hashes) == len({row[2:] for row in rows})


def test_block_boundaries_do_not_affect_parsed_rows(spark, awkward_dir):
    archives_df = read_table(spark, awkward_dir, "tag_archives")
    df = read_archives(archives_df, QUESTION_TAG, block_bytes=7)
    assert_rows_equal(
        df, brute_force.read_archives(awkward_dir, "tag_archives", QUESTION_TAG)
    )


def test_reading_stops_at_row_limit(spark):
    # The last line of b.zip is intentionally malformed.
    payloads = [
        ("b.zip", build_zip_archive("Id,Tag\n2,b\n3,c\nbroken")),
        ("a.zip", build_zip_archive("Id,Tag\n1,a")),
    ]
    archives_df = create_small_dataframe(
        spark, payloads, LANDED_SCHEMAS["tag_archives"]
    )
    capped_delivery = from_archives(archives_df, QUESTION_TAG).capped(2)
    assert_rows_equal(capped_delivery.rows.select("id", "tag"), [(1, "a"), (2, "b")])
    assert capped_delivery.count_source() == 2


# These payloads are intentionally invalid.
@pytest.mark.parametrize(
    "payload",
    [
        b"not a zip",
        build_zip_archive(),
        build_zip_archive("Id,Tag", "Id,Tag"),
        build_zip_archive("Key,Tag\n1,a"),
        build_zip_archive("Id,Tag\nx,a"),
    ],
    ids=["unreadable", "no member", "two members", "wrong header", "malformed line"],
)
def test_invalid_archive_fails_count_with_file_name_in_error(spark, payload):
    archive_rows = [
        ("good.zip", build_zip_archive("Id,Tag\n1,a")),
        ("culprit.zip", payload),
    ]
    df = read_archives(
        create_small_dataframe(spark, archive_rows, LANDED_SCHEMAS["tag_archives"]),
        QUESTION_TAG,
    )
    with pytest.raises(Exception, match="culprit.zip"):
        df.count()


def test_question_lines_are_parsed_or_quarantined(spark, data_dir):
    valid_rows, invalid_rows = brute_force.read_lines(
        data_dir, "question_lines", QUESTION
    )
    assert_rows_equal(ingest.ingest_question_csv(spark, data_dir), valid_rows)
    assert_rows_equal(ingest.quarantine_question_lines(spark, data_dir), invalid_rows)


def test_tag_lines_are_parsed_or_quarantined(spark, data_dir, tmp_path):
    valid_rows, invalid_rows = brute_force.read_lines(
        data_dir, "tag_lines", QUESTION_TAG
    )
    assert_rows_equal(ingest.ingest_tag_csv(spark, data_dir, str(tmp_path)), valid_rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "question_tag_quarantine")), invalid_rows
    )


@pytest.mark.parametrize("job", [ingest.ingest_question_csv, ingest.ingest_tag_csv])
def test_strict_mode_fails_on_malformed_line(spark, awkward_dir, job):
    with pytest.raises(Exception, match="malformed .* line"):
        job(spark, awkward_dir, strict=True).count()


def test_download_validation_quarantines_rejects_with_full_payload(
    spark, awkward_dir, tmp_path
):
    cases = list(enumerate(downloads_with_verdicts()))
    verdicts_df = ingest.validate_downloads(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        verdicts_df, [(download_id, *case[2:]) for download_id, case in cases]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "download_quarantine"))
    rejects = [
        (download_id, payload, verdict)
        for download_id, (_, payload, verdict, _) in cases
        if verdict != "ok"
    ]
    assert_rows_equal(
        quarantine_df.select("download_id", "payload", "verdict"), rejects
    )


def test_selects_latest_valid_download_per_day(spark, tmp_path):
    # The truncated payload is intentionally corrupt.
    old = build_zip_archive("Id,Tag\n1,a")
    new = build_zip_archive("Id,Tag\n1,a\n2,b")
    truncated = b"PK\3\4"
    payloads = [("01T01", new), ("01T02", old), ("01T03", truncated), ("02T23", None)]
    repackaged = build_zip_archive("Id,Tag\r\n1,a\r\n", method=zipfile.ZIP_STORED)
    payloads += [
        ("03T00", repackaged),
        ("05T01", old),
        ("05T01", new),
        ("06T00", build_zip_archive("Id,Tag")),
    ]
    downloads = [
        (download_id, "question_tag", at(f"2024-01-{time}"), payload)
        for download_id, (time, payload) in enumerate(payloads)
    ]
    downloads.append((8, "question", at("2024-01-01"), old))
    selected_df = ingest.choose_daily_downloads(
        spark, write_data_folder(tmp_path, downloads=downloads)
    )
    assert_rows_equal(
        [
            (dataset, day.day, *rest)
            for dataset, day, *rest in collect_rows(selected_df)
        ],
        [
            ("question", 1, 1, 1, None, None, "keep_previous"),
            ("question_tag", 1, 3, 1, 1, 1, "load"),
            ("question_tag", 2, 1, 1, None, None, "keep_previous"),
            ("question_tag", 3, 1, 0, 4, 1, "skip_unchanged"),
            ("question_tag", 5, 2, 0, 6, 2, "load"),
            ("question_tag", 6, 1, 1, None, None, "keep_previous"),
        ],
    )


def test_repairs_only_unambiguous_format_errors(spark, tmp_path):
    # All lines except the first are intentionally malformed.
    lines = [
        "1,2020-01-01T00:00:00Z,,,5,,",
        "+2,2020-01-01 01:00:00+01:00, NA ,,\t-5.00,7 ,",
        '3,2020-01-01T00:00:00Z,,," 5",,2.0',
        "4,2020-01-01T00:00:00Z,,,5.5,,",
        "5,2020-01-01T00:00:00Z,,,+-5,,",
        "6,2020-01-01T00:00:00Z,,,1 000,,",
        "7,2020-01-01 00:00:00,,,5,,",
        "8,01/02/2020 00:00,,, 5,,",
        " ,2020-01-01T00:00:00Z,,,5,,",
    ]
    rows = [(position, "f", line) for position, line in enumerate(lines)]
    repaired_df = ingest.repair_question_lines(
        spark, write_data_folder(tmp_path, question_lines=rows)
    )
    assert_rows_equal(
        repaired_df,
        [
            (1, "f", "bad_integer in Id", 2, at("2020-01-01"), None, None, -5, 7, None),
            (
                2,
                "f",
                "bad_integer in Score",
                3,
                at("2020-01-01"),
                None,
                None,
                5,
                None,
                2,
            ),
        ],
    )


def test_hashed_csv_copies_preserve_row_counts(spark, data_dir):
    expected = []
    for table, dataset in (
        ("question_archives", QUESTION),
        ("tag_archives", QUESTION_TAG),
    ):
        n_rows = len(brute_force.read_archives(data_dir, table, dataset))
        expected.append((dataset.name, n_rows, n_rows, True))
    assert_rows_equal(check_row_counts(spark, data_dir), expected)


@pytest.mark.parametrize("source_format", ["zip", "csv"])
def test_source_order_is_preserved_across_partitions(spark, tmp_path, source_format):
    tags = [f"tag{i * 7919 % 1000}" for i in range(1000)]
    for name, file_tags in (("a 100%", tags[:100]), ("b", tags[100:])):
        text = "Id,Tag\r\n" + "".join(f"1,{tag}\r\n" for tag in file_tags)
        content = build_zip_archive(text) if source_format == "zip" else text.encode()
        (tmp_path / f"{name}.{source_format}").write_bytes(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        delivery = open_delivery(spark, str(tmp_path), QUESTION_TAG, source_format)
        assert_rows_equal(dim_tag(delivery.rows, delivery.order), enumerate(tags))
        assert delivery.count_source() == len(tags)


def test_non_hidden_files_are_read_as_archives_regardless_of_extension(spark, tmp_path):
    (tmp_path / "late").mkdir()
    for question_id, name in enumerate(
        ["A.ZIP", "b.zip.1", "late/c", "_SUCCESS", ".hidden"]
    ):
        (tmp_path / name).write_bytes(build_zip_archive(f"Id,Tag\n{question_id},a"))
    delivery = open_delivery(spark, str(tmp_path), QUESTION_TAG, "zip")
    assert_rows_equal(delivery.rows.select("id"), zip(range(3)))


@pytest.mark.parametrize("source_format", ["zip", "csv"])
def test_rejects_empty_directory_and_empty_files(spark, tmp_path, source_format):
    with pytest.raises(landed_files.EmptyDelivery, match="no files"):
        open_delivery(spark, str(tmp_path), QUESTION_TAG, source_format)
    (tmp_path / "a full one").write_bytes(build_zip_archive("Id,Tag"))
    (tmp_path / "cut off").touch()
    with pytest.raises(landed_files.EmptyDelivery, match="cut off is empty"):
        open_delivery(spark, str(tmp_path), QUESTION_TAG, source_format)


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(build_zip_archive("Id,Tag\n1,a"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.inbox.link./in", tmp_path.as_uri()
    )
    delivery = open_delivery(spark, "viewfs://inbox/in", QUESTION_TAG, "zip")
    assert_rows_equal(delivery.rows.select("id", "tag"), [(1, "a")])


def test_open_file_uses_session_storage_config(spark, monkeypatch):
    # The credentials and endpoint are dummy values.
    s3_conf = {
        "fs.s3a.access.key": "me",
        "fs.s3a.secret.key": "general",
        "fs.s3a.endpoint": "store",
    }
    with settings(spark, s3_conf | {"fs.s3a.bucket.landed.secret.key": "special"}):
        storage_conf = landed_files.storage_settings(spark)
    monkeypatch.setattr(landed_files.fs, "S3FileSystem", mock_s3 := Mock())
    landed_files.open_file("s3a://landed/day 1/a.zip", storage_conf)
    mock_s3.assert_called_once_with(
        access_key="me", secret_key="special", endpoint_override="store"
    )
    mock_s3.return_value.open_input_file.assert_called_once_with("landed/day 1/a.zip")


def test_io_error_is_not_reported_as_invalid_archive(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise ConnectionResetError("try again")

    monkeypatch.setattr(landed_files.fs, "S3FileSystem", mock_s3 := Mock())
    mock_s3.return_value.open_input_file.return_value = FailingStream(
        build_zip_archive("Id,Tag")
    )
    with pytest.raises(landed_files.StorageFailure, match="a.zip failed: try again"):
        list(
            archives._iter_member_text(
                landed_files.open_file("s3a://landed/a.zip", {}), 100
            )
        )
