"""Device sets exposed to SQL by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audiences as A


def register_audience_views(exposure_log: DataFrame, panel: DataFrame, tag: str,
                            exposed_view: str, panel_view: str) -> None:
    """Session views: E under ``exposed_view`` and the panel rows under ``panel_view``."""
    A.exposed_devices(exposure_log, tag).createOrReplaceTempView(exposed_view)
    panel.createOrReplaceTempView(panel_view)


def matched_by_sql(spark: SparkSession, exposure_log: DataFrame, panel: DataFrame, tag: str,
                   exposed_view: str = "exposed_devices", panel_view: str = "panel_devices") -> DataFrame:
    """M as a SQL statement over the two views; null ids never match."""
    register_audience_views(exposure_log, panel, tag, exposed_view, panel_view)
    return spark.sql(
        f"SELECT e.id FROM `{exposed_view}` e "
        f"LEFT SEMI JOIN `{panel_view}` p ON e.id = p.advertiser_id"
    )
