"""Save and load fitted quality, language and URL models, so later crawls are scored with the same model.

Each model is serialized to a single JSON file on any file system that Spark can access.
"""

import base64
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from tabrisk.folders import Folder
from tabrisk.llm.language import LanguageProfiles
from tabrisk.llm.quality import QualityModel
from tabrisk.llm.url_filter import UrlModel

Model = TypeVar("Model", QualityModel, LanguageProfiles, UrlModel)
_FILE_NAMES = {
    QualityModel: "quality.json",
    LanguageProfiles: "languages.json",
    UrlModel: "urls.json",
}


def _serialize(value: object) -> object:
    if isinstance(value, bytes):
        return {"base64": base64.b64encode(value).decode()}
    if isinstance(value, np.ndarray):
        return {
            "values": value.ravel().tolist(),
            "type": value.dtype.name,
            "shape": value.shape,
        }
    return value


def _deserialize(value: object) -> object:
    match value:
        case {"base64": text}:
            return base64.b64decode(text)
        case {"values": values, "type": dtype, "shape": shape}:
            return np.array(values, dtype).reshape(shape)
        case list():
            return tuple(value)
    return value


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` to the directory ``path``, which holds one model per type. Never overwrites a saved model."""
    fields = {name: _serialize(value) for name, value in vars(model).items()}
    Folder(spark, path).write_json(_FILE_NAMES[type(model)], fields)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance from the directory ``path``. Its scores match the saved model's exactly."""
    folder = Folder(spark, path)
    file_name = _FILE_NAMES[model_class]
    if not folder.contains(file_name):
        raise FileNotFoundError(f"There is no {file_name} in {path}")
    return model_class(
        **{
            name: _deserialize(value)
            for name, value in folder.read_json(file_name).items()
        }
    )
