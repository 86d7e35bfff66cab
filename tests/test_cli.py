"""End-to-end CLI tests, from ingesting workbooks to querying the warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketworks.cli import main
from basketworks.sources.archives import unpack_files
from basketworks.sources.inputs import read_input


def test_pipeline_runs_from_workbooks_to_basket_pairs(
    spark, sample_dir, tmp_path, capsys
):
    workbooks = unpack_files(
        read_input(spark, sample_dir, "export_workbooks"),
        F.col("file_path"),
        F.col("file_bytes"),
    )
    feeds, warehouse, pairs = (
        str(tmp_path / name) for name in ("feeds", "warehouse", "pairs")
    )
    for command in (
        ["setup", warehouse],
        ["prepare", workbooks, sample_dir, feeds],
        ["load", feeds, warehouse, "--lenient", "--load-date", "2025-01-01"],
        ["step", "bronze", warehouse, "--feeds", feeds, "--lenient"],
        ["step", "silver", warehouse],
        ["step", "gold", warehouse, "--lenient"],
        ["resume", warehouse],
        ["migrate", warehouse],
        ["audit", warehouse],
        ["sql", warehouse, "SELECT * FROM basket_pairs", "--out", pairs],
        ["query", "invoice_formula_check", sample_dir],
    ):
        assert main(command) == 0
    assert main(["intake", feeds, warehouse]) == 1
    assert not spark.read.parquet(pairs).isEmpty()
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "changed: nothing",
            "repeated_keys",
            "formula_match",
            "missing_value",
        )
    )


def test_load_raises_when_folder_has_no_feeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no feed"):
        main(["load", str(tmp_path), str(tmp_path / "warehouse")])


def test_rejected_delivery_returns_nonzero_exit_code(spark, tmp_path):
    delivery = tmp_path / "feeds" / "transactions" / "load_date=2025-01-01"
    delivery.mkdir(parents=True)
    (delivery / "dateless.csv").write_text("header\n" + "," * 8 + "1" + "," * 11)
    assert main(["refresh", str(tmp_path / "feeds"), str(tmp_path / "warehouse")]) == 1
