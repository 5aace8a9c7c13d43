"""The command line: an ingestion run over a landing folder on disk, and its exit status."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import main
from tillroll.session import new_work_folder


def _landing(files):
    folder = tempfile.mkdtemp(prefix="run-cli-")
    for name, body in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    return folder


def test_ingest_exit_status(spark, odd):
    header = b"transaction_id,merchant_id,customer_id,amount,transaction_date,status,payment_method\n"
    merchant = spark.read.parquet(f"{odd}/merchants.parquet").first()["merchant_id"]
    # A made-up drop: one good file, then one whose merchant is unknown.
    good = header + f"cli-t1,{merchant},,12.50,2024-01-02 10:00:00,completed,card\n".encode()
    bad = header + b"cli-t2,m_unknown,,1.00,2024-01-02,completed,card\n"
    ok = _landing({"transactions_good_20240102.csv": good})
    assert main(["ingest", "--landing", ok, "--warehouse", new_work_folder(spark, "cli"), "--base", odd]) == 0
    mixed = _landing({"transactions_good_20240102.csv": good, "transactions_bad_20240103.csv": bad})
    assert main(["ingest", "--landing", mixed, "--warehouse", new_work_folder(spark, "cli"), "--base", odd]) == 1


def test_reset_and_compact(spark, odd, capsys):
    root = new_work_folder(spark, "cli")
    # The seed breaks no rule: the tables are cut to merchants that exist.
    seed = new_work_folder(spark, "cli-seed")
    for name in ("merchants", "customers", "transactions", "refunds"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        (rows.dropDuplicates(["merchant_id"]).limit(5) if name == "merchants" else rows.limit(0)).write.parquet(f"{seed}/{name}.parquet")
    assert main(["reset", "--warehouse", root, "--seed", seed]) == 0
    assert main(["compact", "--warehouse", root]) == 0
    assert "|   merchants|        5|" in capsys.readouterr().out
