"""Test seed files, document files and folder utilities."""

import pytest
from py4j.protocol import Py4JJavaError

from parcelhouse.sources.documents import export_documents, read_documents
from parcelhouse.sources.folders import Folder, check_no_path_overlap
from parcelhouse.sources.seeds import export_seed, load_seed
from tests.support import assert_rows

SEED_SCHEMA = "name string, rate double"


def test_seed_round_trip(spark, table, folder):
    rows = [
        ('a, "b"', 0.1),
        ("", None),
        (None, 1e-7),
        (" Đà\\ ", 0.0),
        ("two\nlines", 1.0),
        (None, None),
    ]
    export_seed(table(SEED_SCHEMA, *rows), folder)
    assert_rows(load_seed(spark, folder, SEED_SCHEMA), rows)


@pytest.mark.parametrize("text", ["rate,name\n1,2\n", "name,rate\na,high\n"])
def test_load_seed_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises(Py4JJavaError):
        load_seed(spark, str(tmp_path), SEED_SCHEMA).collect()


def test_document_round_trip(spark, table, folder):
    rows = [('{\n"a": "Đ"\r\n}',), ("{}",), ("{}",)]
    export_documents(table("document string", *rows).coalesce(1), folder)
    assert_rows(read_documents(spark, folder), rows)


@pytest.mark.parametrize(
    "destination",
    ["/data/in", "file:/data/in/", "/data/in/sub", "/data", "/data/x/../in"],
)
def test_destination_must_not_overlap_the_input(spark, destination):
    check_no_path_overlap(spark, "/data/in", "/data/in2")
    with pytest.raises(ValueError, match="overlaps"):
        check_no_path_overlap(spark, "/data/in", destination)


def test_write_text_creates_and_overwrites_file(spark, folder):
    notes_dir = Folder(spark, folder)
    assert notes_dir.entries() == []
    for text in ("the first text", "Đông"):
        notes_dir.write_text("note", text)
        assert (notes_dir.entries(), notes_dir.read_text("note")) == (["note"], text)
