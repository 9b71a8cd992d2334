"""Writing point files under their own paths, and explaining flagged rows."""

import os
import tempfile

import pytest

from outlierscope.plans import saved_model


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.startswith("."):
                with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
                    found[os.path.relpath(os.path.join(folder, name), root)] = f.read()
    return found


@pytest.fixture
def out():
    return os.path.join(tempfile.mkdtemp(prefix="point-files-"), "files")


def test_shares_explain_the_whole_distance(spark, sf001):
    flagged = {r["wide_id"]: r for r in saved_model.score_wide_saved_model(spark, sf001).where("is_outlier").collect()}
    centres = {(r["cluster"], r["feature"]): r["value"]
               for r in saved_model.minmax_unscale_centres(spark, sf001).where("model_id = 3").collect()}
    bounds = {r["feature"]: r["hi"] - r["lo"] for r in spark.read.parquet(f"{sf001}/saved_bounds.parquet").where("model_id = 3").collect()}
    rows = {}
    for r in saved_model.explain_wide_outliers(spark, sf001).collect():
        rows.setdefault(r["wide_id"], []).append(r)
    assert rows.keys() == flagged.keys() and rows
    for wide_id, own in rows.items():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5, 6]
        assert own == sorted(own, key=lambda r: (-r["share"], r["measure"]))
        assert sum(r["share"] for r in own) == pytest.approx(1)
        for r in own:
            expected = centres[flagged[wide_id]["cluster"], r["measure"]]
            assert r["expected"] == pytest.approx(expected)
            if bounds[r["measure"]]:
                apart = (r["value"] - expected) / bounds[r["measure"]]
                assert r["share"] == pytest.approx(apart**2 / flagged[wide_id]["score"], abs=1e-9)
