"""Versioned storage for the serving model, written by training and read by the scorer."""

import logging
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewire.functions.binding import collection_literal
from tonewire.ml_pipeline import from_ml_pipeline
from tonewire.model import SentimentModel
from tonewire.schemas import MODEL_WEIGHTS_SCHEMA, SAVED_MODELS_SCHEMA
from tonewire.sources.local_rows import to_arrow_table, create_local_dataframe
from tonewire.sources.model_catalog import FEATURE_COLUMNS, ModelCatalog
from tonewire.sources.storage import Draft, Folder, VersionedFolder

log = logging.getLogger(__name__)

_MODEL_FILE = "model.json"
# Stores the version's model id and the highest id assigned so far.
_IDS_FILE = "ids"
_PIPELINE_STAGES = "stages"
_CATALOG_SCHEMAS = {
    "saved_models": f"{SAVED_MODELS_SCHEMA}, {FEATURE_COLUMNS}",
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}


class ModelStore:
    """A folder of model versions, where the latest version is the serving model.

    Each version contains a model and its :meth:`catalog` rows. It is committed with one atomic
    rename, so readers never see a partial write and an interrupted save leaves the previous model
    serving.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._versions = VersionedFolder(folder)
        self._loaded: dict[str, tuple[int, SentimentModel]] = {}

    def save(self, model: SentimentModel) -> None:
        """Save ``model`` as the serving model under the next available id."""
        self._save(model, Draft(self.folder))

    def save_pipeline(self, pipeline: PipelineModel) -> Folder:
        """Save a Spark ML pipeline as the serving model and return its folder for other tools."""
        staging_dir = Draft(self.folder)
        pipeline.save((staging_dir / "pipeline").path)
        self._save(from_ml_pipeline(pipeline), staging_dir)
        return staging_dir / "pipeline"

    def adopt(self, catalog: ModelCatalog) -> None:
        """Initialize an empty store with a copy of ``catalog`` and serve its latest model."""
        if self._versions.numbers():
            raise FileExistsError(f"{self.folder.path} holds models already")
        model, (latest_entry,) = catalog.load_newest(), catalog.newest(1)
        staging_dir = Draft(self.folder)
        models_df = catalog.models
        if "stop_words" not in models_df.columns:
            models_df = models_df.withColumn(
                "stop_words", collection_literal(catalog.stop_words, "array<string>")
            )
        for name, df in zip(_CATALOG_SCHEMAS, (models_df, catalog.weights)):
            df.write.parquet((staging_dir / name).path)
        (max_id,) = catalog.models.agg(F.max("model_id")).first()
        self._publish(staging_dir, model, latest_entry.model_id, max_id)

    def load(self) -> SentimentModel:
        """Load the serving model. The store's folder may also be a saved Spark ML pipeline."""
        return self.serving()[1]

    def serving(self) -> tuple[int, SentimentModel]:
        """Return the serving ``(model_id, model)``, cached until the version changes."""
        current_version = self._versions.current()
        model_dir = current_version if current_version.exists() else self.folder
        if model_dir.path not in self._loaded:
            self._loaded = {
                model_dir.path: (self._ids(model_dir)[0], _read_model(model_dir))
            }
        return self._loaded[model_dir.path]

    def catalog(self) -> ModelCatalog:
        """Return all saved or imported models, as ``saved_models`` and ``model_weights``."""
        return ModelCatalog(
            *map(self._catalog_table, _CATALOG_SCHEMAS), self.load().stop_words
        )

    def _save(self, model: SentimentModel, staging_dir: Draft) -> None:
        if not model.labels:
            raise ValueError("a model fitted on no rows cannot serve")
        model_id = self._ids(self._versions.current())[1] + 1
        for (name, schema), rows in zip(
            _CATALOG_SCHEMAS.items(), _catalog_rows(model_id, model)
        ):
            buffer = pa.BufferOutputStream()
            pq.write_table(to_arrow_table(rows, schema), buffer)
            (staging_dir / name).write_bytes(
                "rows.parquet", buffer.getvalue().to_pybytes()
            )
        self._publish(staging_dir, model, model_id, model_id)

    def _publish(
        self, staging_dir: Draft, model: SentimentModel, model_id: int, max_id: int
    ) -> None:
        staging_dir.write_text(_MODEL_FILE, model.to_json())
        staging_dir.write_text(_IDS_FILE, f"{model_id} {max_id}")
        staging_dir.publish(self._versions.next())
        log.info(
            "saved model %d with %d labels to %s",
            model_id,
            len(model.labels),
            staging_dir.path,
        )

    def _ids(self, version: Folder) -> list[int]:
        text = version.read_text(_IDS_FILE) if (version / _IDS_FILE).exists() else "0 0"
        return [int(number) for number in text.split()]

    def _catalog_table(self, name: str) -> DataFrame:
        spark = self.folder.spark
        schema = _CATALOG_SCHEMAS[name]
        table_dirs = (
            self._versions[number] / name for number in self._versions.numbers()
        )
        paths = [table_dir.path for table_dir in table_dirs if table_dir.exists()]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], schema)
        )


def _read_model(folder: Folder) -> SentimentModel:
    if (folder / _MODEL_FILE).exists():
        return SentimentModel.from_json(folder.read_text(_MODEL_FILE))
    if (folder / _PIPELINE_STAGES).exists():
        return from_ml_pipeline(PipelineModel.load(folder.path))
    raise FileNotFoundError(f"no model has been saved in {folder.path}")


def _catalog_rows(
    model_id: int, model: SentimentModel
) -> tuple[list[dict], list[dict]]:
    model_row = {
        "model_id": model_id,
        "saved_at": datetime.now(UTC),
        "class_labels": model.labels,
        "intercepts": model.intercepts,
        "n_buckets": model.n_buckets,
        "stop_words": model.stop_words,
    }
    weight_rows = [
        {
            "model_id": model_id,
            "bucket_no": bucket,
            "idf": model.idf[bucket],
            "coefficients": model.coefficients[:, bucket],
        }
        for bucket in np.flatnonzero(model.idf)
    ]
    return [model_row], weight_rows
