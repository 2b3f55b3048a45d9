"""Store named models as Parquet tables and cache their expensive attributions."""

from __future__ import annotations

import itertools
import logging
import posixpath
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from wardlens.models.lstm import SequenceModel, Weights
from wardlens.session import create_small_dataframe
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.storage.files import Location, join_path, list_names, qualify_path
from wardlens.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

MODEL_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


class Background(NamedTuple):
    """Representative inputs, one per row, with weights that sum to 1."""

    points: np.ndarray
    weights: np.ndarray


class SavedModel(NamedTuple):
    """A sequence model and the background dataset used for its attributions."""

    model: SequenceModel
    background: Background


def find_sequence_model(
    models: DataFrame, name: str, features: Sequence[str]
) -> SavedModel:
    """Load a model by name from a table of models."""
    row = models.filter(col("model") == name).first()
    if row is None:
        raise LookupError(f"There is no sequence model named {name!r}")
    return to_sequence_model(row, features)


def to_sequence_model(row: Row, features: Sequence[str]) -> SavedModel:
    """Deserialize a `sequence_models` row and check that the model takes exactly `features`."""
    weights = Weights(*(np.array(row[field]) for field in Weights._fields))
    model = SequenceModel(tuple(row.features), row.activation, weights)
    model.require_features(features)
    points = np.reshape(row.background, (-1, len(features)))
    return SavedModel(model, Background(points, np.array(row.background_weight)))


class ModelStore:
    """A folder with one subfolder per model. A saved model is never overwritten."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = path

    def holds(self, name: str) -> bool:
        """Return whether a model with this name has been fully saved."""
        return self._table(name, "model").exists()

    def keeps(self, folder: Location) -> bool:
        """Return whether a model folder is directly under this store's path."""
        return posixpath.dirname(qualify_path(self.spark, folder)) == qualify_path(
            self.spark, self.path
        )

    def unused_name(self, prefix: str) -> str:
        """Return the first unused name among `<prefix>-1`, `<prefix>-2` and so on."""
        existing_names = set(list_names(self.spark, self.path))
        return next(
            name
            for n in itertools.count(1)
            if (name := f"{prefix}-{n}") not in existing_names
        )

    def save(self, name: str, table: DataFrame) -> None:
        """Save a model that is already a table, such as boosted trees."""
        if self.holds(name):
            raise FileExistsError(
                f"A model named {name!r} is already saved in {self.path}"
            )
        self._table(name, "model").replace(table)
        log.info("Saved the model %s in %s", name, self.path)

    def load(self, name: str) -> DataFrame:
        """Load the model table saved under this name."""
        return self._table(name, "model").read()

    def save_sequence_model(self, name: str, saved_model: SavedModel) -> None:
        """Save a sequence model losslessly, using the `sequence_models` schema."""
        model, background = saved_model
        if not all(np.isfinite(array).all() for array in model.weights):
            raise ValueError(
                f"The model {name!r} has weights that are not finite, so it is not saved"
            )
        weights = (array.tolist() for array in model.weights)
        row = (name, model.features, model.units, *weights, model.activation)
        row += (background.points.tolist(), background.weights.tolist())
        self.save(
            name,
            create_small_dataframe(
                self.spark, [row], TABLE_SCHEMAS["sequence_models"].ddl
            ),
        )

    def load_sequence_model(self, name: str, features: Sequence[str]) -> SavedModel:
        """Load the sequence model saved under this name."""
        return find_sequence_model(self.load(name), name, features)

    def attributions(
        self,
        name: str,
        method: str,
        background: Background,
        explain: Callable[[], DataFrame],
        refresh: bool = False,
    ) -> DataFrame:
        """Return cached attributions for `method`, calling `explain` on a cache miss or refresh.

        Each method has its own table, stored next to its background. Incomplete writes are ignored.
        """

        def build() -> DataFrame:
            points = zip(
                itertools.count(),
                background.points.tolist(),
                background.weights.tolist(),
            )
            background_df = create_small_dataframe(
                self.spark, points, "point int, features array<double>, weight double"
            )
            self._table(name, method, "background").replace(background_df.coalesce(1))
            return explain()

        return self._table(name, method, "attributions").read_or_build(build, refresh)

    def background(self, name: str, method: str) -> DataFrame:
        """Load the weighted background points used to compute the cached attributions."""
        return self._table(name, method, "background").read()

    def _table(self, *names: str) -> VersionedTable:
        for name in names:
            if not MODEL_NAME_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} cannot be used as a folder name")
        return VersionedTable(self.spark, join_path(self.path, *names))


def load_from_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Load a model table from its folder in a model store."""
    store_path, name = posixpath.split(str(folder).rstrip("/"))
    return ModelStore(spark, store_path).load(name)
