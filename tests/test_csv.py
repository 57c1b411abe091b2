"""Reading and writing real CSV files. The damaged files are made up for the tests."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest

from stockflow.errors import ValidationError
from stockflow.functions.csv_text import ends_inside_quotes
from stockflow.schema import UPLOADS_SCHEMA
from stockflow.sinks.csv_export import CsvExporter
from stockflow.sources import order_files
from stockflow.sources.csv_files import open_csv_files, parse_uploads, read_folder
from stockflow.sources.folders import scan_folder
from stockflow.sources.records import assemble_records, materialise_lines
from tests.awkward import CSV_HEADER
from tests.support import column, read_csv_rows, frame, settings, to_sorted_tuples

CELL_FRAGMENTS = ["a", "é", "😀", " ", ",", '"', "\n", "\r\n", "\\", "#", "\t"]


def generate_random_records(count: int) -> list[list[str]]:
    rng = random.Random(0)

    def random_cell():
        return "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(6)))

    return [[str(n), random_cell(), random_cell()] for n in range(count)]


def test_folder_read_maps_columns_by_header_and_skips_subfolders(spark, tmp_path):
    files = {
        "a b+é%41.csv": "quantity,numero_commande\n5,A\n",
        "z.csv": 'numero_commande,commentaire\nB,15" screen\nNA,"x"\n',
        "notes.txt": f"{CSV_HEADER}\nC\n",
        "loud.CSV": f"{CSV_HEADER}\nC\n",
        "year=2024/old.csv": f"{CSV_HEADER}\nC\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    df = order_files.to_text_table(open_csv_files(spark, str(tmp_path)))
    assert to_sorted_tuples(
        df.select(
            "source_file", "record_no", "numero_commande", "quantity", "commentaire"
        )
    ) == [
        ("a b+é%41.csv", 1, "A", "5", None),
        ("z.csv", 1, "B", None, '15" screen'),
        ("z.csv", 2, None, None, "x"),
    ]
    assert open_csv_files(spark, str(tmp_path / "notes.txt")).records.count() == 1


def override_split_size(spark, size):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.maxPartitionNum": 8,
        },
    )


@pytest.fixture(params=[10**6, 100, 7])
def any_split_size(request, spark):
    with override_split_size(spark, request.param):
        yield


def test_records_are_independent_of_split_size(spark, tmp_path, any_split_size):
    records = generate_random_records(400)
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [[], ["n", "a", "b"], *records[:200], [], *records[200:]]
    )
    unquoted = [
        [str(n), '15" screen' if n % 7 == 0 else "plain"] for n in range(40)
    ] + [["\ufeff", "end"]]
    files = {
        "quoted.csv": "\ufeff" + buffer.getvalue(),
        "inches.csv": "\n" * 20 + "\n".join(map(",".join, [["n", "a"], *unquoted])),
        "returns.csv": "\r".join(map(",".join, [["n", "a"], *unquoted]))
        + '\r1,"x\ry"\r',
        "tiny.csv": "n\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    result = read_folder(spark, str(tmp_path))
    expected = {
        "inches.csv": unquoted,
        "quoted.csv": records,
        "returns.csv": [*unquoted, ["1", "x\ry"]],
    }
    assert to_sorted_tuples(
        result.records.select("file_path", "record_no", "cells")
    ) == [
        (name, record_no, cells)
        for name, rows in expected.items()
        for record_no, cells in enumerate(rows, start=1)
    ]
    expected_counts = [
        (["n"], 0),
        (["n", "a"], 41),
        (["n", "a"], 42),
        (["n", "a", "b"], 400),
    ]
    assert (
        to_sorted_tuples(result.files.select("header", "record_count"))
        == expected_counts
    )


def test_preserves_accents_in_utf8_cp1252_and_gzip_files(spark, tmp_path):
    text = 'numéro,note\r\nCMD-é,"cœur\r\n5 €"\r\nCMD-è,l’été\rCMD-e,\r\n'
    records = list(csv.reader(io.StringIO(text, newline="")))
    for encoding in ("utf-8", "cp1252"):
        (tmp_path / f"{encoding}.csv").write_bytes(text.encode(encoding))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode("cp1252")))
    expected = [
        (record_no, records[0], cells)
        for record_no, cells in enumerate(records[1:], start=1)
    ]
    for path, file_count in [(tmp_path, 2), (tmp_path / "packed.csv.gz", 1)]:
        with override_split_size(spark, 7):
            records_df = read_folder(spark, str(path)).records
        assert to_sorted_tuples(
            records_df.select("record_no", "header", "cells")
        ) == sorted(expected * file_count)


def test_unclosed_quote_raises_at_any_split_size(spark, tmp_path, any_split_size):
    (tmp_path / "broken.csv").write_text('a\n"open\n' + 'line ""\n' * 50)
    with pytest.raises(ValidationError, match="unclosed quote in broken.csv"):
        read_folder(spark, str(tmp_path))


def test_file_scan_matches_upload_parsing_with_random_quoting(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(['"', '"', ",", "\n", "\n", "\r", "a", "\ufeff"], k=60))
        for _ in range(120)
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text, newline="")
    uploads_df = frame(
        spark,
        UPLOADS_SCHEMA,
        [(n, f"{n}.csv", None, text) for n, text in enumerate(texts)],
    )
    with override_split_size(spark, 9):
        result = assemble_records(
            materialise_lines(scan_folder(spark, str(tmp_path), "*.csv"))
        )
    valid_df = uploads_df.filter(~ends_inside_quotes(uploads_df.file_text))
    assert to_sorted_tuples(
        result.files.filter("NOT unclosed").select("file_path")
    ) == to_sorted_tuples(valid_df.select("file_path"))
    expected_df = parse_uploads(valid_df).records.select(*result.records.columns)
    assert (
        to_sorted_tuples(result.records.filter("record_no > 0"))
        == to_sorted_tuples(expected_df)
        and 20 < valid_df.count() < 110
    )


def test_digests_depend_on_content_but_not_split_size(spark, tmp_path):
    texts = [
        "a\nb\nc\n",
        "a\nb\nc\n",
        "a\nc\nb\n",
        "a\nb\nc",
        "\ufeffa\nb\nc\n",
        "a\rb\nc\n",
        "",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text, newline="")

    def read_digests():
        return column(read_folder(spark, str(tmp_path)).files, "digest")

    baseline = read_digests()
    with override_split_size(spark, 4):
        assert (
            read_digests() == baseline
            and baseline[0] == baseline[1]
            and len(set(baseline)) == len(texts) - 1
        )


def test_regular_files_use_native_readers_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "n,note\n" + "".join(f'{n},"a, b"\r\n' for n in range(1, 5001))
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./orders", tmp_path.as_uri()
    )
    with override_split_size(spark, 4096):
        records_df = read_folder(spark, "viewfs://remote/orders").records.select(
            "record_no", "cells"
        )
    assert sorted(records_df.collect()) == [
        (n, [str(n), "a, b"]) for n in range(1, 5001)
    ]
    for df in (records_df, scan_folder(spark, str(tmp_path), "*.csv")):
        df.explain()
    assert not re.search("Python|Arrow|Exchange (hash|range)", capsys.readouterr().out)


def test_reads_special_file_names_by_file_or_folder_path(spark, tmp_path):
    folder = tmp_path / "_in [1] é+%41"
    names = ["[a]{b}*.csv", "at 10:30.csv", "_x=1.csv", ".hidden.csv"]
    folder.mkdir()
    for name in names:
        (folder / name).write_text(f"n\n{name}\n")
    for path, expected in [
        (folder, names),
        (folder / names[0], names[:1]),
        (folder / names[3], names[3:]),
    ]:
        records_df = read_folder(spark, str(path)).records.select(
            "file_path", "record_text"
        )
        assert to_sorted_tuples(records_df) == sorted(zip(expected, expected))


def test_reads_hidden_files_and_rejects_empty_files(spark, tmp_path):
    for name in ("a.csv", "_b.csv", ".c.csv"):
        (tmp_path / name).write_text(f"{CSV_HEADER}\n{name}\n")
    (tmp_path / "empty.csv").touch()
    files = open_csv_files(spark, str(tmp_path))
    assert column(order_files.to_text_table(files), "numero_commande") == [
        ".c.csv",
        "_b.csv",
        "a.csv",
    ]
    rejected_df = (
        order_files.check_headers(files)
        .filter("NOT accepted")
        .select("file_path", "missing_columns")
    )
    assert to_sorted_tuples(rejected_df) == [
        ("empty.csv", ",".join(order_files.REQUIRED_COLUMNS))
    ]


def test_infers_schema_from_header_and_values(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        "n,prix.ht,n,,N\n 007 ,007,007,NA,1\n-1,1e3,inf\n"
    )
    df = order_files.to_inferred_table(open_csv_files(spark, str(tmp_path / "any.csv")))
    assert dict(df.dtypes) == {
        "n": "bigint",
        "prix.ht": "double",
        "n_": "string",
        "_": "string",
        "N__": "bigint",
    }
    assert to_sorted_tuples(df) == [
        (-1, 1000.0, "inf", None, None),
        (7, 7.0, "007", None, 1),
    ]


def test_long_cell_is_not_truncated(spark, tmp_path):
    (tmp_path / "long.csv").write_text('a,b\n"' + 'x"",\n' * 100_000 + '",end\n')
    with override_split_size(spark, 4096):
        assert read_folder(spark, str(tmp_path)).records.first().cells == [
            'x",\n' * 100_000,
            "end",
        ]


def test_multipart_export_round_trips_in_order(spark, tmp_path):
    records = generate_random_records(300)
    report_df = frame(
        spark, {"n": "bigint", "a": "string", "b": "string"}, records[::-1]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        path = CsvExporter(str(tmp_path)).write(report_df, "report", ["n"]).path
    assert re.fullmatch(r"report_\d{8}_\d{6}", Path(path).name)
    assert len(list(Path(path).glob("*.csv"))) > 1
    assert read_csv_rows(path) == [["n", "a", "b"], *records]


def test_single_file_export_replaces_and_archives_previous_export(spark, tmp_path):
    exporter = CsvExporter(str(tmp_path), stamp="none", single_file=True)
    exporter.write(spark.range(3, 0, -1), "report", ["id"])
    assert (tmp_path / "report.csv").read_text() == "id\n1\n2\n3\n"
    exporter.write(spark.range(0), "report", ["id"])
    assert (tmp_path / "report.csv").read_text() == "id\n"
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/report.csv")] == [
        "id\n1\n2\n3\n"
    ]
