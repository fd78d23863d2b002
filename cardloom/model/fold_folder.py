"""Cross-validation that checkpoints each completed fold, for resuming runs and for scoring."""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom import filesystem
from cardloom.concurrency import map_concurrently
from cardloom.model.boosting import BoostedModel, LearningCurve
from cardloom.model.cross_validation import FoldModels, fit_fold, predict_held_out
from cardloom.model.inputs import TrainingSet
from cardloom.model.settings import TreeSettings
from cardloom.operators.folds import FOLD_COLUMN


@dataclass(frozen=True)
class FoldCheckpointStore:
    """Per-fold checkpoints of one cross-validation.

    Each attempt at a fold writes to a new directory. The fold is complete once a commit marker
    points to that directory, so nothing is overwritten and partial output is never read.
    """

    spark: SparkSession
    folder: str

    def fit(
        self,
        training: TrainingSet,
        num_folds: int,
        settings: TreeSettings,
        only: Collection[int] | None = None,
    ) -> None:
        """Fit and checkpoint the unfinished folds, optionally restricted to those in `only`.

        A resumed run must use the same settings, features and rows as the first run.
        """
        run_number = self._start_run(
            {
                "folds": num_folds,
                "settings": asdict(settings),
                "inputs": asdict(training.layout),
                **self._describe_rows(training),
            }
        )
        pending_folds = [
            fold for fold in self.unfinished() if only is None or fold in only
        ]

        def fit_and_checkpoint(fold: int) -> None:
            model, curve = fit_fold(training, fold, settings, len(pending_folds))
            attempt_dir = f"fold-{fold}-{uuid.uuid4().hex}"
            model.save(self.spark, self._path(attempt_dir, "model"))
            oof_df = predict_held_out(
                {fold: model}, training, f"{FOLD_COLUMN} = {fold}"
            )
            oof_df.withColumn(
                "fitted_in_run", F.lit(run_number).cast("bigint")
            ).write.parquet(self._path(attempt_dir, "scores"))
            marker = {"attempt": attempt_dir, "curve": asdict(curve)}
            filesystem.write_json(self.spark, self._mark(fold), marker)

        map_concurrently(self.spark, fit_and_checkpoint, pending_folds)

    def unfinished(self) -> list[int]:
        """Return the folds that have no commit marker yet."""
        return [
            k for k in self._folds() if not filesystem.exists(self.spark, self._mark(k))
        ]

    def models(self) -> FoldModels:
        """Load the model of every fold."""
        paths = self._finished("model")
        models = map_concurrently(
            self.spark, lambda path: BoostedModel.load(self.spark, path), paths
        )
        return dict(enumerate(models, start=1))

    def input_names(self) -> list[str]:
        """Return the names of the features used to train the fold models."""
        return self._plan()["inputs"]["names"]

    def curves(self) -> dict[int, LearningCurve]:
        """Load the learning curve of every fold."""
        return {
            k: LearningCurve(**marker["curve"])
            for k, marker in enumerate(self._marks(), start=1)
        }

    def out_of_fold(self) -> DataFrame:
        """Read all out-of-fold predictions, with each row's run number in `fitted_in_run`."""
        return self.spark.read.parquet(*self._finished("scores"))

    def _describe_rows(self, training: TrainingSet) -> dict[str, list[int]]:
        """Fingerprint the training rows, unpacking bins only if the store's first run did so."""
        if (
            filesystem.list_names(self.spark, self._path("runs"))
            and "rows" in self._plan()
        ):
            unpacked_df = training.packed.withColumn(
                "bins", training.packing.unpacked()
            )
            return {"rows": _compute_fingerprint(unpacked_df)}
        return {"rows_packed": _compute_fingerprint(training.packed)}

    def _start_run(self, manifest: dict) -> int:
        run_number = len(filesystem.list_names(self.spark, self._path("runs"))) + 1
        if run_number > 1:
            first_manifest = self._plan()
            if changed := [
                key for key in manifest if manifest[key] != first_manifest[key]
            ]:
                raise ValueError(
                    f"cannot resume {self.folder} with other {', '.join(changed)}"
                )
        filesystem.write_json(
            self.spark, self._path("runs", f"{run_number}.json"), manifest
        )
        return run_number

    def _plan(self) -> dict:
        path = self._path("runs", "1.json")
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"no fold models in {self.folder}")
        return filesystem.read_json(self.spark, path)

    def _folds(self) -> range:
        return range(1, self._plan()["folds"] + 1)

    def _finished(self, artifact: str) -> list[str]:
        return [self._path(marker["attempt"], artifact) for marker in self._marks()]

    def _marks(self) -> list[dict]:
        if unfinished := self.unfinished():
            raise ValueError(f"folds {unfinished} in {self.folder} are not finished")
        return [
            filesystem.read_json(self.spark, self._mark(fold)) for fold in self._folds()
        ]

    def _mark(self, fold: int) -> str:
        return self._path(f"fold-{fold}.json")

    def _path(self, *parts: str) -> str:
        return filesystem.join(self.folder, *parts)


def _compute_fingerprint(df: DataFrame) -> list[int]:
    """Return the row count and an order-independent checksum of keys, folds, labels and bins."""
    return list(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())
