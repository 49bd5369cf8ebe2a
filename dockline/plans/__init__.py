"""The composed build over an input folder and one entry point per job."""

from dockline.plans.pipeline import StationPipeline, forget_pipelines, pipeline

__all__ = ["StationPipeline", "forget_pipelines", "pipeline"]
