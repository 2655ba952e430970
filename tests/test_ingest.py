"""Landing CSV deliveries: names, quoting, drift, manifests, delivery checks and audits."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from touchline.sources import files, seeds


def _write(path, text, encoding="utf-8", bom=False):
    with open(path, "wb") as out:
        if bom:
            out.write("\ufeff".encode("utf-8"))
        out.write(text.encode(encoding))
    return path


def test_manifest_and_delivery_check(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    _write(os.path.join(folder, "games.csv"), "game_id\n1\n")
    _write(os.path.join(folder, "extra.csv"), "x\n1\n")
    open(os.path.join(folder, "transfers.csv"), "wb").close()
    manifest = {r["name"]: r for r in
                files.file_manifest(spark, folder, os.path.join(scratch, "manifest"), "h", "t").collect()}
    assert manifest["games.csv"]["sha256"] == hashlib.sha256(b"game_id\n1\n").hexdigest()
    assert manifest["transfers.csv"]["size_bytes"] == 0
    assert manifest["transfers.csv"]["sha256"] == hashlib.sha256(b"").hexdigest()
    check = files.delivery_check(files.list_files(spark, folder), ["games.csv", "transfers.csv", "clubs.csv"])
    status = {r["name"]: r["status"] for r in check.collect()}
    assert status == {"games.csv": "ok", "transfers.csv": "empty", "clubs.csv": "missing", "extra.csv": "unexpected"}
    with pytest.raises(files.DeliveryError):
        files.assert_deliverable(check)


def test_each_file_is_summed_by_its_own_task(spark, scratch):
    for i in range(12):
        _write(os.path.join(scratch, f"{i}.csv"), f"{i}\n")
    sums = files.checksum_files(files.list_files(spark, scratch)).withColumn("task", F.spark_partition_id()).collect()
    assert {r["name"]: r["sha256"] for r in sums} == {f"{i}.csv": hashlib.sha256(f"{i}\n".encode()).hexdigest() for i in range(12)}
    assert len({r["task"] for r in sums}) == 12


def test_checksums_tell_whether_quoted_values_hold_line_breaks(spark, scratch, monkeypatch):
    # made-up contents, read in pieces of every length so that each border falls everywhere once
    texts = {b'a,b\n1,"x"\n': False, b'a,b\n1,"x\ny"\n': True, b'a\r\n"say ""hi"""\r\n': False, b'a\r\n"x\r\ny"': True,
             b'a\n"x\ry"\n': True, b'a\n"open': True, b'a\n\n1': False, b'a,b\n"1","2"\n"3","4"': False, b'a\n"\n\n"\n': True}
    for text, want in texts.items():
        for size in range(1, len(text) + 1):
            monkeypatch.setattr(files, "PIECE_BYTES", size)
            with open(path := os.path.join(scratch, "pieces"), "wb") as out:
                out.write(text)
            assert files._read_through(path, True) == (hashlib.sha256(text).hexdigest(), want), (text, size)
    os.makedirs(folder := os.path.join(scratch, "delivery"))
    for name, text in [*enumerate(texts), ("empty", b"")]:
        with open(os.path.join(folder, f"{name}.csv"), "wb") as out:
            out.write(text)
    found = {r["name"]: r for r in files.checksum_files(files.list_files(spark, folder), line_breaks=True).collect()}
    assert {n: r["line_breaks"] for n, r in found.items()} == {f"{i}.csv": want for i, want in enumerate(texts.values())} | {"empty.csv": False}
    assert found["1.csv"]["sha256"] == hashlib.sha256(b'a,b\n1,"x\ny"\n').hexdigest()


def test_utf16_work_list(spark, scratch):
    # made-up work list: entries, one without an address, a separator line and a trailing empty line
    text = "10,https://example.test/p/10\nx\n11,https://example.test/p/11\n10,https://example.test/p/10\n12,\n\n"
    path = _write(os.path.join(scratch, "work.csv"), text, encoding="utf-16")
    rows = [tuple(r) for r in seeds.load_work_list(spark, path).collect()]
    assert sorted(rows) == [(10, "https://example.test/p/10"), (10, "https://example.test/p/10"),
                            (11, "https://example.test/p/11"), (12, "")]


def test_override_seed_is_typed(spark, scratch):
    # made-up override rows: one with a country, one without
    text = (
        "competition_id,competition_name,sub_type,competition_type,country_id,country_name,domestic_league_code,"
        "confederation\nX1,Cup One,cup,domestic_cup,7,Land,L1,uefa\nX2,Tour,friendly,other,,,,global\n"
    )
    path = _write(os.path.join(scratch, "overrides.csv"), text)
    rows = {r["competition_id"]: r for r in seeds.load_seed(spark, path, seeds.OVERRIDE_SCHEMA).collect()}
    assert rows["X1"]["country_id"] == 7 and rows["X2"]["country_id"] is None
    assert rows["X2"]["competition_type"] == "other"
