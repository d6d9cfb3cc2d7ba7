"""Shared folder, saved-result keys and code shipping."""

import os
import zipfile

from shelfsense import session


def test_shared_dir_is_the_same_on_every_call(spark):
    assert session.shared_dir(spark) == session.shared_dir(spark)


def test_changed_input_gets_a_new_job_folder(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("id\n1\n")
    first = session.job_dir(spark, "job", str(tmp_path))
    assert session.job_dir(spark, "job", str(tmp_path)) == first
    (tmp_path / "pairs.csv").write_text("id\n1\n2\n")
    assert session.job_dir(spark, "job", str(tmp_path)) != first


def test_package_zip_is_a_driver_file_outside_the_shared_folder(spark, monkeypatch):
    added = []
    sc = spark.sparkContext
    monkeypatch.setattr(sc, "_shelfsense_shipped", False, raising=False)
    monkeypatch.setattr(sc, "addPyFile", added.append)
    monkeypatch.setattr(session, "shared_dir", lambda spark: "hdfs://nowhere/shared")
    session.ship_package(spark)
    assert len(added) == 1 and os.path.isfile(added[0])
    assert "shelfsense/session.py" in zipfile.ZipFile(added[0]).namelist()
