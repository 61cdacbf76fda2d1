"""The bundle of input DataFrames a report reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.sources.readers import Sources


@dataclass
class ReportInputs:
    exposure_log: DataFrame
    daily_device: DataFrame
    place: DataFrame
    polygon_event: DataFrame
    household_edge: DataFrame
    project: DataFrame

    @classmethod
    def from_sources(cls, src: Sources, exposure_log: DataFrame | None = None,
                     project: DataFrame | None = None) -> "ReportInputs":
        """The tables of one folder; the log and the projects may come from elsewhere."""
        return cls(
            exposure_log=exposure_log if exposure_log is not None else src.exposure_log(),
            daily_device=src.daily_device(),
            place=src.place(),
            polygon_event=src.polygon_event(),
            household_edge=src.household_edge(),
            project=project if project is not None else src.project(),
        )
