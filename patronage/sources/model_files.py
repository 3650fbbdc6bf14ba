"""Save and load fitted models as JSON, so that fitting and scoring can run as separate jobs."""

from pyspark.sql import SparkSession

from patronage.errors import InputError
from patronage.settings import PARAMETER_NAMES, Models, PurchaseModel, SpendModel
from patronage.sources import storage

# File names for individually fitted models within a model directory.
MODEL_FILES = {PurchaseModel: "purchase_model.json", SpendModel: "spend_model.json"}


def save_models(
    spark: SparkSession, path: str, models: Models, **metadata: object
) -> None:
    """Save all seven model parameters with optional provenance ``metadata``."""
    storage.write_json(spark, path, {**metadata, "parameters": models.parameters()})


def save_model(
    spark: SparkSession, model_dir: str, model: PurchaseModel | SpendModel
) -> None:
    """Save a single model to a directory that the purchase and spend models can share."""
    path = f"{model_dir}/{MODEL_FILES[type(model)]}"
    storage.write_json(spark, path, {"parameters": model._asdict()})


def load_models(spark: SparkSession, path: str) -> Models:
    """Load both models from a ``save_models`` file or a directory populated by ``save_model``."""
    is_folder = storage.exists(spark, path) and storage.is_folder(spark, path)
    parameters = {}
    for file in (
        [f"{path}/{name}" for name in MODEL_FILES.values()] if is_folder else [path]
    ):
        parameters |= storage.read_json(spark, file).get("parameters", {})
    models = Models.of(*map(parameters.get, PARAMETER_NAMES))
    if not models.are_valid():
        raise InputError(
            f"{path} does not hold positive parameters {', '.join(PARAMETER_NAMES)}"
        )
    return models
