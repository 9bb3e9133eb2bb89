"""Taking in post files as they land."""

import glob
import os
import tempfile
from pathlib import Path

from moodwire.plans import runs
from moodwire.sources import posts as P
from moodwire.streaming.intake import read_intake, run_intake

from .conftest import data_dir


def test_unfit_files_are_set_aside_and_the_rest_taken_in_once(spark, monkeypatch):
    posts = runs.read_posts(spark, data_dir("sf0.001"))
    landing, root = (tempfile.mkdtemp(prefix="moodwire-intake-") for _ in range(2))

    def land(rows):
        before = set(os.listdir(landing))
        rows.coalesce(1).write.mode("append").parquet(landing)
        return next(f"{landing}/{name}" for name in set(os.listdir(landing)) - before if name.endswith(".parquet"))

    def take_in():
        run_intake(spark, landing, root, f"{root}/checkpoint").awaitTermination()
        taken, files = read_intake(spark, root)
        return taken, {r["path"].rsplit("/", 1)[-1]: r["fault"] for r in files.collect()}

    land(posts)
    bad = [land(posts.drop("text")), land(posts.withColumn("id", posts["id"].cast("string")))]
    taken, faults = take_in()
    assert taken.exceptAll(posts).count() == 0 and posts.exceptAll(taken).count() == 0
    assert sorted(bool(f) for f in faults.values()) == [False, True, True]
    assert "text" in faults[os.path.basename(bad[0])] and "id" in faults[os.path.basename(bad[1])]
    # A file that is cut off lands while the job is stopped, and a mended one after it.
    (Path(landing) / "cut.parquet").write_bytes(Path(bad[0]).read_bytes()[:2000])
    land(posts.limit(7))
    taken, faults = take_in()
    assert taken.count() == posts.count() + 7 and faults["cut.parquet"]
    assert sorted(Path(f).read_bytes() for f in glob.glob(f"{root}/unfit/*")) == sorted(Path(f).read_bytes() for f in [*bad, f"{landing}/cut.parquet"])
    monkeypatch.setattr(P, "FEW_FILES", 1)  # as for very many files
    try:
        P.check_files(spark, landing)
        raise AssertionError("unfit files were accepted")
    except ValueError as err:
        assert "does not fit" in str(err) or "can't be read" in str(err)
