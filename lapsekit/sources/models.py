"""Saving and loading fitted churn models."""

from __future__ import annotations

from pyspark.ml import PipelineModel

# Sub-folders tried, in order, when a training run's output folder is given instead of a model.
MODEL_NAMES = ["model", "final_model", "best_fold_model"]


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model folder, or the first of model / final_model / best_fold_model below it."""
    try:
        return PipelineModel.load(path)
    except Exception as first_error:
        for name in MODEL_NAMES:
            try:
                return PipelineModel.load(f"{path.rstrip('/')}/{name}")
            except Exception:
                continue
        raise first_error
