import os
import zipfile

from examlens import session


def test_package_reaches_workers_whatever_the_shared_folder(spark, monkeypatch):
    added = []
    monkeypatch.setattr(session, "_SHIPPED_KEY", "examlens.shipped_in_test")
    monkeypatch.setattr(spark.sparkContext, "addPyFile", added.append, raising=False)
    monkeypatch.setattr(session, "checkpoint_root", lambda _: "hdfs://made-up-for-this-test/shared")
    session.ship_package(spark)
    session.ship_package(spark)
    assert len(added) == 1 and os.path.isfile(added[0])
    assert "examlens/session.py" in zipfile.ZipFile(added[0]).namelist()
    assert not os.path.exists("hdfs:")
