"""Check that the fold checkpoint store fingerprints training rows without unpacking them."""

import json
from dataclasses import asdict

import pytest

from cardloom.model.fold_folder import FoldCheckpointStore
from cardloom.model.inputs import InputLayout, TrainingSet
from cardloom.model.packing import BinPacker
from cardloom.model.settings import QUICK_SETTINGS


@pytest.fixture(scope="module")
def own_and_other(spark):
    """Return two training sets that differ only in their bins."""
    dfs = (
        spark.range(9).selectExpr("id", f"{x} AS x", "1D AS y") for x in ("id", "-id")
    )
    return [TrainingSet.of(df, InputLayout(["x"], {}), "id", "y") for df in dfs]


def assert_resume_requires_same_rows(fold_store, original_set, modified_set):
    fold_store.fit(original_set, 2, QUICK_SETTINGS, only=[])
    with pytest.raises(ValueError, match="cannot resume .* other rows"):
        fold_store.fit(modified_set, 2, QUICK_SETTINGS, only=[])


def test_resume_does_not_unpack_bins(spark, own_and_other, tmp_path, monkeypatch):
    monkeypatch.delattr(BinPacker, "unpacked")
    fold_store = FoldCheckpointStore(spark, str(tmp_path))
    fold_store.fit(own_and_other[0], 2, QUICK_SETTINGS, only=[])
    assert_resume_requires_same_rows(fold_store, *own_and_other)


def test_resume_accepts_checksum_of_unpacked_bins(spark, own_and_other, tmp_path):
    original_set = own_and_other[0]
    fingerprint = original_set.rows.selectExpr(
        "count(*)", "bit_xor(xxhash64(*))"
    ).first()
    manifest = {
        "folds": 2,
        "settings": asdict(QUICK_SETTINGS),
        "inputs": asdict(original_set.layout),
        "rows": fingerprint,
    }
    (tmp_path / "runs").mkdir()
    (tmp_path / "runs" / "1.json").write_text(json.dumps(manifest))
    assert_resume_requires_same_rows(
        FoldCheckpointStore(spark, str(tmp_path)), *own_and_other
    )
