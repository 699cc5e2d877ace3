"""Tests for reading and writing the text archive. The malformed lines are synthetic test data."""

import pytest

from guestlist.operators.archive_quality import number_lines
from guestlist.session import overridden
from guestlist.sources import text_archive
from tests.builders import make_df, to_archive_line, record
from tests.comparing import assert_same_rows


def write_files(root, contents):
    for name, text in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")
    return str(root)


def test_archive_is_read_recursively_with_one_row_per_line(workspace, tmp_path):
    root = write_files(
        tmp_path / "text",
        {
            "rsvps-1/part-00000": 'a\t"quote\t\tnull\t\\N\n\n',
            "rsvps-1/_SUCCESS": "",
            "moved/deeper/rsvps-2/part-00000": to_archive_line(record(1)) + "\textra\n",
        },
    )
    table = text_archive.register_archive(workspace, root)
    assert_same_rows(
        table.select(
            "id", "mtime", "response", "guests", "visibility", "group_country"
        ),
        [
            ("a", '"quote', "", None, None, None),
            ("", None, None, None, None, None),
            ("r1", "2024-01-05T12:00:00Z", "yes", "0", "public", "us"),
        ],
    )


def test_reregistering_archive_discovers_new_files(workspace, tmp_path):
    root = write_files(tmp_path / "the text", {"rsvps-1/part-0": "a\n"})
    assert text_archive.register_archive(workspace, root).count() == 1
    write_files(tmp_path / "the text", {"rsvps-2/part-0": "b\n"})
    assert text_archive.register_archive(workspace, root).count() == 2


def test_register_archive_rejects_missing_or_conflicting_root(workspace, tmp_path):
    with pytest.raises(FileNotFoundError):
        text_archive.register_archive(workspace, str(tmp_path / "missing"))
    text_archive.register_archive(
        workspace, write_files(tmp_path / "first", {"a": "a\n"})
    )
    with pytest.raises(ValueError, match="is registered for"):
        text_archive.register_archive(
            workspace, write_files(tmp_path / "second", {"a": "a\n"})
        )


def test_export_prevents_path_traversal_and_hidden_paths(spark, tmp_path):
    paths = [
        "../outside/part-0",
        "/absolute/part-0",
        "_logs/x",
        "top.txt",
        "a/b/c/part-0",
        "a/part-0",
        "50%=é/x",
    ]
    rows = [
        {"line_seq": seq, "file_path": path, "line": path}
        for seq, path in enumerate(paths)
    ]
    root = str(tmp_path / "text")
    text_archive.export_lines(make_df(spark, "archive_lines", rows), root)
    assert [path.name for path in tmp_path.iterdir()] == ["text"]
    assert (tmp_path / "text/a/b/c").is_dir()
    assert_same_rows(
        text_archive.read_lines(spark, root).select("line"), [(path,) for path in paths]
    )
    with pytest.raises(FileExistsError):
        text_archive.export_lines(make_df(spark, "archive_lines", rows), root)


def test_lines_are_numbered_in_write_order(spark, tmp_path):
    paths = ["old é+/rsvps-9/part-0", "rsvps-10/part-0", "rsvps-10/part-1"]
    expected = [(path, f"line {number}") for path in paths for number in range(200)]
    text = "".join(f"line {number}\n" for number in range(200))
    root = write_files(tmp_path / "the text", dict.fromkeys(paths, text))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = number_lines(text_archive.read_lines(spark, root))
    assert_same_rows(lines, [(seq, *line) for seq, line in enumerate(expected)])


@pytest.mark.usefixtures("small_limits")
def test_export_files_preserves_line_order_and_splits_only_large_files(spark, tmp_path):
    file_names = {seq: "small" if seq % 100 == 0 else "huge" for seq in range(300)}
    rows = [
        {"line_seq": seq, "file_path": f"rsvps-1/{name}", "line": str(seq)}
        for seq, name in file_names.items()
    ]
    text_archive.export_files(
        make_df(spark, "archive_lines", reversed(rows)), str(tmp_path / "new")
    )
    parts = sorted(tmp_path.glob("new/rsvps-1/huge.*"))
    assert len(parts) > 1
    assert "".join(part.read_text() for part in parts).split() == [
        str(seq) for seq in range(300) if seq % 100
    ]
    assert (tmp_path / "new/rsvps-1/small").read_text() == "0\n100\n200\n"
    with pytest.raises(FileExistsError):
        text_archive.export_files(
            make_df(spark, "archive_lines", rows),
            write_files(tmp_path / "other", {"a": "a"}),
        )
