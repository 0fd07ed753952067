"""Test export file parsing against Python's ``csv`` module. The malformed files are synthetic."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealdesk.functions.text import NULL_TOKENS
from dealdesk.plans.ingestion import (
    audit_export_files,
    ingest_export_files,
    upsert_order_lines,
)
from dealdesk.sources.export_files import (
    EXPORT_COLUMNS,
    parse_files,
    read_export_folder,
)
from dealdesk.sources.outputs import Outputs
from dealdesk.sources.tables import read_table
from tests import made_up

HEADER = ",".join(EXPORT_COLUMNS)
RECORD = ",".join(map(str, range(25)))
RECORD_TAIL = RECORD.partition(",")[2]
EDGE_CASE_FILES = [
    "",
    "\r\n\n",
    HEADER,
    f"{HEADER}\n{RECORD}",
    f"{HEADER}\n{RECORD}",
    f"\n\r\n{HEADER.upper()}\r\n\r\n{RECORD}\r\n{RECORD}\r\n{RECORD},\r\n{RECORD_TAIL}\r\n \r\n",
    ",".join(f'"\xa0{name} "' for name in reversed(EXPORT_COLUMNS)) + f"\n{RECORD}\n",
    f"{HEADER.replace('state,', '')}\n{RECORD_TAIL}\n",
    f"{HEADER.replace('msrp,', '').replace('city', 'town')}\n{RECORD_TAIL}\n",
    f"{HEADER}, CITY\n{RECORD},x\n",
    f'{HEADER},"Zone, ""É""",\n{RECORD},x,\n',
    f'{HEADER}\n"a,""b""\r\n\nc\\",{RECORD_TAIL}\n"",{RECORD_TAIL}\n"NA",{RECORD_TAIL}\n"""",{RECORD_TAIL}\n ÿ\x85 ,{RECORD_TAIL}\n",",{RECORD_TAIL}\n',
    f'{HEADER}\n5" wheel,{RECORD_TAIL}\n6" wheel,{RECORD_TAIL}\n',
    f"{HEADER}\n{',' * 24}\n{','.join(['NA'] * 25)}\n",
    f'{HEADER}\n"'
    + 'long, ""note""\n' * 8_000
    + f'",{RECORD_TAIL}\n'
    + f"{RECORD}\n" * 3_000,
]


def write_export_files(data_dir, file_contents):
    metadata = {"file_name": "export.csv", "received_at": made_up.START}
    rows = [
        {"file_id": file_id, "file_bytes": text.encode("latin-1"), **metadata}
        for file_id, text in enumerate(file_contents)
    ]
    return made_up.write_tables(data_dir, {"export_files": rows})


def reference_parse_files(data_dir):
    """Return counters of the expected audit rows, accepted records and ``(file_id, reason)`` rejections."""
    audits = []
    accepted = []
    rejected = []
    first_id_by_content = {}
    for file in (
        pq.read_table(f"{data_dir}/export_files.parquet").sort_by("file_id").to_pylist()
    ):
        file_id, text = file["file_id"], file["file_bytes"].decode("latin-1")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        columns = [name.strip().lower() for name in header]
        missing, unknown = set(EXPORT_COLUMNS) - {"state", *columns}, set(
            columns
        ) - set(EXPORT_COLUMNS)
        header_errors = {
            "empty": not columns,
            "repeated_column": len(set(columns)) < len(columns),
            "missing_column": missing,
        }
        header_status = next(
            (reason for reason, failed in header_errors.items() if failed), "ok"
        )
        column_diffs = [",".join(sorted(group)) for group in (missing, unknown)]
        audits.append(
            (
                file_id,
                header_status,
                *column_diffs,
                "state" in columns,
                first_id_by_content.setdefault(text, file_id),
            )
        )
        if header_status != "ok":
            rejected.append((file_id, header_status))
            continue
        for record in records:
            if len(record) != len(columns):
                rejected.append((file_id, "field_count"))
                continue
            fields = zip(columns, record)
            non_null_fields = dict(
                field
                for field in fields
                if field[1] not in NULL_TOKENS or field == ("territory", "NA")
            )
            accepted.append((file_id, *map(non_null_fields.get, EXPORT_COLUMNS)))
    return Counter(audits), Counter(accepted), Counter(rejected)


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_parsing_matches_csv_module(spark, small_dir, tmp_path, source):
    data_dir = (
        small_dir
        if source == "sample"
        else write_export_files(tmp_path / "in", EDGE_CASE_FILES)
    )
    audits, accepted, rejected = reference_parse_files(data_dir)
    assert collect_row_counts(audit_export_files(spark, data_dir)) == audits
    assert (
        collect_row_counts(ingest_export_files(spark, data_dir, tmp_path)) == accepted
    )
    quarantine_df = (
        Outputs(spark, tmp_path)
        .appended_table("export_records", "outcome")
        .read(["rejected"])
    )
    assert collect_row_counts(quarantine_df.select("file_id", "reason")) == rejected


def test_rerun_ingests_only_new_files(spark, tmp_path):
    ingest_export_files(
        spark, write_export_files(tmp_path / "monday", EDGE_CASE_FILES[:4]), tmp_path
    )
    data_dir = write_export_files(tmp_path / "tuesday", EDGE_CASE_FILES[:9])
    for _ in range(2):
        assert (
            collect_row_counts(ingest_export_files(spark, data_dir, tmp_path))
            == reference_parse_files(data_dir)[1]
        )
    assert len(list((tmp_path / "export_records").iterdir())) == 2


def test_empty_input_returns_no_records(spark, tmp_path):
    assert ingest_export_files(spark, write_export_files(tmp_path, [])).count() == 0


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    (tmp_path / "broken.csv").write_text(f'{HEADER}\n"never closed,x\n1,2"3"4\n')
    (tmp_path / "good.csv").write_text(f"{HEADER}\n{RECORD}\n")
    accepted_df = parse_files(read_export_folder(spark, str(tmp_path))).filter(
        "outcome = 'accepted'"
    )
    assert [",".join(row) for row in accepted_df.select(*EXPORT_COLUMNS).collect()] == [
        RECORD
    ]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "raw_order_lines.csv").write_text(
        "\n".join([HEADER, *[RECORD] * 40_000])
    )
    partition_counts = (
        read_table(spark, str(tmp_path), "raw_order_lines")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 1
        and sum(row["count"] for row in partition_counts) == 40_000
    )
