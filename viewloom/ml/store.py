"""Persist trained models in the warehouse."""

from pyspark.ml import Model

from viewloom.storage.runs import RunLog


def model_path(run_log: RunLog) -> str:
    """Return the model URI, which is under the run's log so that runs never overwrite each other."""
    return (run_log.location / "_model").uri


def save_and_reload(model: Model, run_log: RunLog) -> Model:
    """Save a model and reload it, so that scoring uses the persisted copy."""
    model.write().save(model_path(run_log))
    run_log.record("model_saved", path=model_path(run_log))
    return type(model).load(model_path(run_log))
