"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from recordflow import __main__ as command_line
from tests.made_up import (
    RATINGS_HEADER,
    make_catalog_csv,
    make_catalog_row,
    make_film_page,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


@pytest.mark.parametrize("command", ["load", "load-deliveries"])
def test_load_commands_populate_warehouse(command, tmp_path, warehouse):
    contents = (
        json.dumps([make_film_page(1)]),
        make_catalog_csv([make_catalog_row(1)]),
        f"{RATINGS_HEADER}\n1,1,4,1",
    )
    files = [tmp_path / f"{index}.txt" for index in range(3)]
    for file, content in zip(files, contents, strict=True):
        file.write_text(content)
    command_line.main([command, *map(str, files), warehouse.path])
    assert warehouse.table("movies").count() == warehouse.table("ratings").count() == 1


def test_listed_query_writes_parquet_output(spark, awkward_dir, tmp_path, capsys):
    command_line.main(["list"])
    assert "column_profile" in capsys.readouterr().out
    command_line.main(
        ["query", "column_profile", awkward_dir, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 29
